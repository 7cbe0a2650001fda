"""Tokens, counts and phrase search on small inline lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealflow.functions.text import tokens
from dealflow.operators import text as ops


def lines(spark, values, file_name="f.txt"):
    return spark.createDataFrame(
        [(file_name, i + 1, v) for i, v in enumerate(values)], "file_name string, line_no int, value string"
    )


def test_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("x\ty",), ("p\nq",), ("r\r\ns",)], "value string")
    got = [r[0] for r in df.select(tokens(F.col("value"))).collect()]
    assert got == [["a", "", "b", ""], [""], ["x\ty"], ["p", "q"], ["r", "s"]]


def test_word_count_laws(spark):
    # Copy lines made up for the test, one of them very long.
    values = ["the deal the", "", "  lead", "Café café CAFÉ", "x" * 50000]
    counts = {r["word"]: r["count"] for r in ops.word_count(lines(spark, values)).collect()}
    assert counts["the"] == 2 and counts[""] == 3
    assert counts["Café"] == 1 and counts["café"] == 1
    spaces = sum(v.count(" ") for v in values)
    assert sum(counts.values()) == len(values) + spaces


def test_count_matching(spark):
    df = lines(spark, ["of the day", "Of the", "of the of the", "", "x"])
    assert ops.count_matching(df, "of the").first()["matching_lines"] == 2
    assert ops.count_matching(df, "").first()["matching_lines"] == 5
    assert ops.count_matching(df, "nothing").first()["matching_lines"] == 0


def test_top_words_ties_by_word(spark):
    df = lines(spark, ["b a", "a b", "c"])
    got = [(r["word"], r["count"], r["rank"]) for r in ops.top_words(df, 2).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2)]


def test_repeated_lines_count_files(spark):
    df = lines(spark, ["fine print", "fine print", "x"], "a.txt").unionByName(lines(spark, ["fine print"], "b.txt"))
    got = [(r["value"], r["count"], r["files"]) for r in ops.repeated_lines(df).collect()]
    assert got == [("fine print", 3, 2)]


def test_text_size_and_estimate(spark):
    df = lines(spark, ["a b", "b c ", ""])
    row = ops.text_size(df).first()
    assert (row["lines"], row["tokens"], row["distinct_words"]) == (3, 6, 4)
    assert ops.approx_distinct_words(df).first()[0] == 4


def test_frequent_words_threshold(spark):
    df = lines(spark, ["a a a a b", "a c"])
    got = {r["word"]: r["est_count"] for r in ops.frequent_words(df, 0.3).collect()}
    assert got == {"a": 5}
