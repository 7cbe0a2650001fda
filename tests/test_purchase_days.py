"""The purchase table kept by day: merges rewrite the days that they change, and no others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealflow.operators import purchases as ops
from dealflow.plans import days
from dealflow.session import read_table
from dealflow.sources.partitions import publish_by, replace_values
from tests.oracle import compare, duck


def files_by_day(spark, table):
    rows = spark.table(table).select(days.DAY, F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {day: {r.file for r in rows if r[0] == day} for day in {r[0] for r in rows}}


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_days_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    ok, message = compare(days.purchase_days_merge(spark, path), duck(path), days.DAYS_CHANGED_SINCE_CHRISTMAS_SQL)
    assert ok, message


def test_only_changed_days_get_new_files(spark, small):
    purchases, feed = read_table(spark, small, "purchases"), days.feed_lines(spark, small)
    publish_by(ops.latest_state(purchases), "days_kept", days.DAY)
    before = files_by_day(spark, "days_kept")
    late = days.feed_since(feed, "2014-12-20")
    changed = {r[0] for r in days.merge_into_days(late, "days_kept").collect()}
    after = files_by_day(spark, "days_kept")
    assert changed and set(before) - changed
    assert all(after[day] == before[day] for day in set(before) - changed)
    assert all(not after[day] & before.get(day, set()) for day in changed if day in after)
    whole = ops.merge_feed(purchases, ops.accepted_feed(late))
    stored = spark.table("days_kept").select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    assert days.merge_into_days(late.union(late), "days_kept").isEmpty()
    assert files_by_day(spark, "days_kept") == after


def test_replaced_values_may_be_null_odd_or_left_without_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "it's 5/6: \\x"), (4, "b")], "id long, day string")
    publish_by(rows, "odd_days", "day")
    now = rows.where("id <> 4").withColumn("id", F.col("id") * 10)
    replace_values(now.unionByName(spark.createDataFrame([(7, "new")], rows.schema)), "odd_days", "day", ["a", None, "it's 5/6: \\x", "b", "new"])
    got = {(r.id, r.day) for r in spark.table("odd_days").collect()}
    assert got == {(10, "a"), (20, None), (30, "it's 5/6: \\x"), (7, "new")}
