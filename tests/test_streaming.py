"""Streaming jobs: batches of any size, restarts from the checkpoint, exact results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealflow.operators import purchases as purchase_ops
from dealflow.operators import text as text_ops
from dealflow.streaming import jobs


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one per write, in row order."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    step = n // parts + 1
    for k in range(parts):
        chunk = ordered.filter((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
        chunk.coalesce(1).write.mode("append").parquet(folder)


def counts(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_word_count_stream_restart(spark, small, tmp_folder):
    lines = spark.read.parquet(f"{small}/copy_lines.parquet")
    source, state = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "state")
    first, second = lines.randomSplit([0.5, 0.5], seed=1)
    split_into_files(first, source, 3)
    jobs.word_counts_stream(spark, source, state, max_files_per_trigger=1)
    split_into_files(second, source, 2)
    got = jobs.word_counts_stream(spark, source, state, max_files_per_trigger=1)
    again = jobs.word_counts_stream(spark, source, state)
    want = counts(text_ops.word_count(lines), ["word"], "count")
    assert counts(got, ["word"], "count") == want
    assert counts(again, ["word"], "count") == want
    assert counts(spark.table("copy_word_counts"), ["word"], "count") == want
    assert len([name for name in os.listdir(f"{state}/counts") if name.isdigit()]) <= 4


def test_deal_daily_stream(spark, small, tmp_folder):
    purchases = spark.read.parquet(f"{small}/purchases.parquet")
    source = os.path.join(tmp_folder, "in")
    split_into_files(purchases, source, 4)
    got = jobs.deal_daily_stream(spark, source, os.path.join(tmp_folder, "state"), max_files_per_trigger=1)
    want = purchases.groupBy("deal_id", "purchase_day").agg(F.count(F.lit(1)).alias("n"))
    assert counts(got, ["deal_id", "purchase_day"], "purchases") == counts(want, ["deal_id", "purchase_day"], "n")


def test_feed_ingest_and_status(spark, small, tmp_folder):
    feed = spark.read.parquet(f"{small}/purchase_text.parquet")
    source = os.path.join(tmp_folder, "in")
    split_into_files(feed, source, 3)
    loaded, rejected = jobs.feed_ingest_stream(spark, source, os.path.join(tmp_folder, "ingest"), 1)
    assert loaded.count() + rejected.count() == feed.count()
    assert rejected.exceptAll(purchase_ops.feed_rejects(feed)).count() == 0
    status = jobs.status_upsert_stream(spark, source, os.path.join(tmp_folder, "status"), 1)
    rows = purchase_ops.accepted_feed(feed, keep=["file_name"])
    want = rows.groupBy("purchase_id").agg(F.max(F.struct("charged_at", "aasm_state", "file_name")).alias("s"))
    want = want.select("purchase_id", "s.aasm_state", "s.charged_at", "s.file_name")
    assert status.exceptAll(want).count() == 0 and want.exceptAll(status).count() == 0


def test_empty_source_gives_empty_counts(spark, tmp_folder):
    source = os.path.join(tmp_folder, "in")
    spark.createDataFrame([], "file_name string, line_no int, value string").write.parquet(source)
    got = jobs.word_counts_stream(spark, source, os.path.join(tmp_folder, "state"))
    assert got.columns == ["word", "count"] and got.count() == 0
