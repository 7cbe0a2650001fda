"""The purchase table kept by purchase day, and the merge of new daily feed files into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import purchases as ops
from dealflow.plans.feed import MERGED_PURCHASES_SQL, feed_lines
from dealflow.plans.purchases import LATEST_PURCHASE_STATE_SQL
from dealflow.session import materialize, read_table, run_dir
from dealflow.sources.partitions import has_value, publish_by, replace_values

DAY = "purchase_day"
TABLE = "purchases_by_day"


def feed_since(feed: DataFrame, since: str) -> DataFrame:
    """Lines of the daily files dated ``since`` (YYYY-MM-DD) or later."""
    return feed.where(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1) >= since)


def merge_into_days(feed: DataFrame, table: str = TABLE) -> DataFrame:
    """Merge feed lines (file_name, value) into ``table``, kept by purchase day, and say what changed:
    (purchase_day, added, removed, changed), one row for each rewritten day.

    New purchases come in and status updates apply, as in the merge of the whole table.
    Only the purchases that the feed names are compared, and only the days that they
    change are read whole and rewritten.  Merging the same lines again rewrites nothing.
    """
    spark = feed.sparkSession
    folder = run_dir(spark, "purchase_days")
    stored = spark.table(table).select(*ops.PURCHASE_COLUMNS)
    lines = materialize(ops.accepted_feed(feed), f"{folder}/lines")
    named = stored.join(lines.select("purchase_id").distinct(), "purchase_id", "left_semi").select(*ops.PURCHASE_COLUMNS)
    row = F.struct(*ops.PURCHASE_COLUMNS)
    before = named.select("purchase_id", row.alias("before"))
    after = ops.merge_feed(named, lines).select("purchase_id", row.alias("after"))
    changes = materialize(
        after.join(before, "purchase_id", "left").where(~F.col("after").eqNullSafe(F.col("before"))), f"{folder}/changes"
    )
    old_day, new_day, is_new = F.col(f"before.{DAY}"), F.col(f"after.{DAY}"), F.col("before").isNull()
    stays = ~is_new & old_day.eqNullSafe(new_day)

    def event(day: F.Column, what: str) -> F.Column:
        return F.struct(day.alias(DAY), F.lit(what).alias("what"))

    events = F.when(stays, F.array(event(new_day, "changed"))).when(is_new, F.array(event(new_day, "added")))
    events = events.otherwise(F.array(event(new_day, "added"), event(old_day, "removed")))
    counts = [F.count_if(F.col("what") == what).alias(what) for what in ("added", "removed", "changed")]
    report = materialize(changes.select(F.inline(events)).groupBy(DAY).agg(*counts), f"{folder}/report")

    days = [day for (day,) in report.select(DAY).collect()]
    if days:
        kept = stored.where(has_value(DAY, days)).join(changes.select("purchase_id"), "purchase_id", "left_anti")
        replace_values(kept.unionByName(changes.select("after.*")), table, DAY, days)
    return report


def purchase_days_merge(spark: SparkSession, data_dir: str, since: str = "2014-12-25", table: str = TABLE) -> DataFrame:
    """Keep the current purchases by day in ``table``, merge the feed files dated ``since`` or later,
    and report every day: (purchase_day, purchases, added, removed, changed, rewritten).

    ``table`` is made anew from the loaded purchases; :func:`merge_into_days` merges
    further files into it.  A null day is a day of its own.
    """
    publish_by(ops.latest_state(read_table(spark, data_dir, "purchases")), table, DAY)
    changes = merge_into_days(feed_since(feed_lines(spark, data_dir), since), table)
    held = spark.table(table).groupBy(DAY).agg(F.count(F.lit(1)).alias("purchases"))
    # Days that lost all their purchases are only among the changes.
    counts = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("purchases", "added", "removed", "changed")]
    report = held.unionByName(changes, allowMissingColumns=True).groupBy(DAY).agg(*counts)
    report = report.withColumn("rewritten", F.col("added") + F.col("removed") + F.col("changed") > 0)
    return materialize(report, f"{run_dir(spark, 'purchase_days')}/days")


# Reference SQL (DuckDB).
DAYS_CHANGED_SINCE_CHRISTMAS_SQL = f"""
WITH purchase_text AS (
  SELECT * FROM main.purchase_text WHERE regexp_extract(file_name, '\\d{{4}}-\\d{{2}}-\\d{{2}}') >= '2014-12-25'),
b AS ({LATEST_PURCHASE_STATE_SQL}),
a AS ({MERGED_PURCHASES_SQL}),
j AS (
  SELECT b.purchase_id IS NOT NULL AS was, b.purchase_day AS old_day, a.purchase_day AS new_day,
         b.purchase_id IS NOT NULL AND b.purchase_day IS NOT DISTINCT FROM a.purchase_day AS stays,
         b IS DISTINCT FROM a AS differs
  FROM a LEFT JOIN b ON a.purchase_id = b.purchase_id),
e AS (
  SELECT new_day AS purchase_day, 1 AS held, (NOT stays)::INT AS added, 0 AS removed, (stays AND differs)::INT AS changed FROM j
  UNION ALL SELECT old_day, 0, 0, 1, 0 FROM j WHERE was AND NOT stays)
SELECT purchase_day, sum(held)::BIGINT AS purchases, sum(added)::BIGINT AS added, sum(removed)::BIGINT AS removed,
       sum(changed)::BIGINT AS changed, sum(added + removed + changed) > 0 AS rewritten
FROM e GROUP BY purchase_day
"""
