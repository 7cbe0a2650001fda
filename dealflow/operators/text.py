"""Counting and searching text lines.

All counts are hash aggregations with a map-side partial step, so a token
that fills a third of the text (``the``) is summed inside each task before
anything is shuffled; the shuffle carries at most one row per distinct key
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.text import token_count, tokens


def explode_tokens(lines: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of each line (column ``word``), with ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens(F.col(value))).alias("word"))


def word_count(lines: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token, optionally per group: (*by, word, count)."""
    return explode_tokens(lines, value, by).groupBy(*by, "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def sorted_word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Token counts in ascending binary word order (a range-partitioned sort)."""
    return word_count(lines, value).orderBy(F.col("word").asc())


def matching(lines: DataFrame, phrase: str, value: str = "value") -> DataFrame:
    """Rows whose value holds ``phrase`` as a literal, case-sensitive substring."""
    return lines.filter(F.col(value).contains(F.lit(phrase)))


def count_matching(lines: DataFrame, phrase: str, value: str = "value") -> DataFrame:
    """One row: the number of rows whose value holds ``phrase`` (0 when none)."""
    return matching(lines, phrase, value).agg(F.count(F.lit(1)).alias("matching_lines"))


def top_words(lines: DataFrame, k: int, value: str = "value") -> DataFrame:
    """The k most frequent tokens, ties by word, with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a take-ordered that keeps k rows per
    task, so only k rows per task ever reach the final ordering.
    """
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(lines, value).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def repeated_lines(lines: DataFrame, value: str = "value", source: str = "file_name") -> DataFrame:
    """Values that occur in at least two rows, with row and distinct-source counts.

    Rows are first counted per (value, source), then summed per value; a line
    of boilerplate in a third of all rows is pre-summed in every task.
    """
    per_source = lines.groupBy(value, source).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_source.groupBy(value)
        .agg(F.sum("n").cast("bigint").alias("count"), F.count(source).alias("files"))
        .filter(F.col("count") >= 2)
    )


def text_size(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: lines, tokens and distinct tokens of the text."""
    totals = word_count(lines, value).agg(
        F.struct(
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
            F.count(F.lit(1)).alias("distinct_words"),
        )
    ).scalar()
    return lines.agg(F.count(F.lit(1)).alias("lines")).select(
        "lines", totals["tokens"].alias("tokens"), totals["distinct_words"].alias("distinct_words")
    )


def approx_distinct_words(lines: DataFrame, value: str = "value", rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct tokens.

    Each task keeps one fixed-size sketch, so memory does not grow with the
    vocabulary; ``rsd`` is the relative standard deviation of the estimate.
    """
    return explode_tokens(lines, value).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words_est")
    )


def frequent_words(lines: DataFrame, support: float, value: str = "value") -> DataFrame:
    """Tokens whose share of all tokens is at least ``support``, with exact counts.

    Every task counts its own tokens first, so frequent ones are shuffled once a task.
    """
    total = lines.agg(F.coalesce(F.sum(token_count(F.col(value))), F.lit(0))).scalar()
    counts = word_count(lines, value).select("word", F.col("count").alias("est_count"))
    return counts.filter(F.col("est_count") >= F.lit(support) * total)
