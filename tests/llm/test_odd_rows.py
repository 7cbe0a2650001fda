"""Repeated rows, null ids and clashing column names in the corpus operators and pipeline stages."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dealflow.llm.bit_slices import top_inner_products
from dealflow.llm.mixing import mix_sources, mixed_documents, repeating_weights
from dealflow.llm.revisits import resolved_pages
from dealflow.llm.site_lines import drop_site_boilerplate
from tests.llm.samples import documents

WORDS = [f"word{i}" for i in range(40)]
COPIED, LEAKED, CLEAN = " ".join(WORDS), " ".join(f"leak{i}" for i in range(30)), " ".join(f"own{i}" for i in range(25))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows_of(spark, *pairs):
    return spark.createDataFrame([(i, text, "en", "a", len(text or "")) for i, text in pairs], COLUMNS)


def test_repeated_queries_are_each_answered(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(1, 9)], "id long, values array<long>")
    asked = spark.createDataFrame([(2, [2, 1]), (2, [2, 1]), (3, [-1, 0])], "id long, values array<long>")
    got = Counter((r.query_id, r["rank"], r.vec_id) for r in top_inner_products(vectors, asked, 3).collect())
    assert got == {(2, 1, 8): 2, (2, 2, 7): 2, (2, 3, 6): 2, (3, 1, 1): 1, (3, 2, 2): 1, (3, 3, 4): 1}


def test_repeated_captures_do_not_multiply(spark):
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, status int, headers array<struct<name:string,value:string>>, body string"
    response = F.expr("timestamp '2024-01-01 00:00:00'"), F.expr("timestamp '2024-01-05 00:00:00'")
    rows = spark.createDataFrame([(1, "http://a/", None, False, 200, [], "page"), (2, "http://a/", None, True, 304, [], None)], schema)
    rows = rows.withColumn("captured_at", F.when(F.col("is_revisit"), response[1]).otherwise(response[0]))
    got = resolved_pages(rows.unionByName(rows)).collect()
    assert [(r.record_id, r.response_id, r.body) for r in got] == [(2, 1, "page")] * 2


def test_lines_on_most_pages_of_a_small_site_go(spark):
    rows = [(i, f"Menu\nstory {i}", "small", [1]) for i in range(3)] + [(9, "Menu\nalone", "single", [1])]
    pages = spark.createDataFrame(rows, "site long, text string, source string, boilerplate_lines array<int>")
    got = drop_site_boilerplate(pages)
    assert got.columns == pages.columns
    assert {r.site: r.text for r in got.collect()} == {0: "story 0", 1: "story 1", 2: "story 2", 9: "Menu\nalone"}


def test_mixture_writes_what_it_plans_for_repeated_rows(spark):
    docs = documents(spark).withColumn("_id", F.lit(1)).withColumn("plan", F.lit("x"))
    docs = docs.unionByName(docs.where("doc_id < 20")).unionByName(docs.where("doc_id < 9").withColumn("source", F.lit("b")))
    count = F.size(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    written = {r.source: r.n for r in mixed_documents(docs, repeating_weights).groupBy("source").agg(F.sum(count).alias("n")).collect()}
    planned = {r.source: r.n for r in mix_sources(docs, repeating_weights).groupBy("source").agg(F.sum("taken").alias("n")).collect() if r.n}
    assert written == planned


def test_near_copies_keep_one_row_whatever_its_id(spark):
    docs = rows_of(spark, (None, COPIED), (None, COPIED), (5, COPIED + " end"), (5, CLEAN), (6, None), (None, ""))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 4 and CLEAN in texts and None in texts and "" in texts


def test_passages_go_whatever_the_id(spark, tmp_folder):
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(f"{tmp_folder}/benchmark.parquet")
    docs = rows_of(spark, (None, f"so {LEAKED} it is"), (7, LEAKED), (7, CLEAN), (None, CLEAN), (8, None))
    kept = corpus_pipeline.drop_contaminated(spark, docs, tmp_folder)
    assert sorted((r.text or "") for r in kept.collect()) == ["", CLEAN, CLEAN]


@pytest.mark.parametrize("filled", [True, False])
def test_odd_and_empty_tables_pass_all_stages(spark, small, filled):
    docs = documents(spark, count=30).drop("score", "node", "words").withColumn("row", F.lit("x"))
    docs = docs if filled else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, small)
        assert docs.columns == before or name == "source mixture"
        rows = docs.count()
        assert (rows > 0) == filled
