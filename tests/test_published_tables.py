"""Published tables, times without a zone, whole numbers and table lists."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from dealflow.functions.warehouse import decode_line
from dealflow.plans import deals, feed, geo
from dealflow.schemas import struct_of
from dealflow.sources import tables


def test_numbers_before_a_line_break_do_not_parse(spark):
    lines = spark.createDataFrame([("12\t1.5",), ("12\n\t1.5\r",), ("12\r\t1.5\n",)], "value string")
    schema = struct_of("id bigint, price double")
    rows = lines.select(*decode_line(F.col("value"), schema, "\t")).collect()
    assert [tuple(row) for row in rows] == [(12, 1.5), (None, None), (None, None)]


def test_times_without_a_zone_are_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        rows = tables.with_audit_columns(spark.range(1), dt.datetime(2024, 5, 1, 12), "me")
        assert rows.select(F.unix_timestamp("created_at")).first()[0] == 1714564800
    finally:
        monkeypatch.undo()
        time.tzset()


def test_tables_of_a_database_named_with_capitals(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS ListedDb")
    spark.sql("CREATE TABLE IF NOT EXISTS ListedDb.one (a INT) USING parquet")
    assert [row["tableName"] for row in tables.list_tables(spark, "ListedDb").collect()] == ["one"]


@pytest.mark.parametrize(
    "job, names",
    [
        (feed.purchase_feed_merge, ["current_purchases", "current_purchases_rejects"]),
        (feed.purchase_feed_rejects, ["purchase_feed_rejects"]),
        (deals.deal_tsv_rejects, ["deal_tsv_rejects"]),
        (deals.deal_upsert, ["merged_deals"]),
    ],
)
def test_jobs_publish_their_tables_once(spark, medium, job, names):
    job(spark, medium)
    first = [spark.table(name).count() for name in names]
    job(spark, medium)
    assert [spark.table(name).count() for name in names] == first and all(first)


def test_centres_are_found_from_a_catalog_table_alone(spark, small):
    spark.read.parquet(f"{small}/deals.parquet").createOrReplaceTempView("deals_for_centres")
    published = geo.geo_cluster_job(spark, source_table="deals_for_centres", table="centres_of_a_table")
    assert published.count() > 0
