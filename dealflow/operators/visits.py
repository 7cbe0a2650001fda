"""Visits: a user's site events without a long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.ranges import DAY

PURCHASE = "purchase"


def visit_parts(events: DataFrame, pause: int) -> DataFrame:
    """Events reduced to one row per user, slot of ``pause`` seconds and event id.

    Events of one slot always belong to one visit.  Takes events (user_id, ts,
    event_id, event_type) or rows made by this function, whose parts it joins.
    """
    if "event_type" in events.columns:
        ts = F.col("ts")
        seconds = F.unix_date(ts.cast("date")).cast("long") * DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
        events = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
            "user_id",
            F.floor(seconds / pause).alias("slot"),
            "event_id",
            ts.alias("first_ts"),
            ts.alias("last_ts"),
            F.coalesce(F.col("event_type") == PURCHASE, F.lit(False)).alias("purchased"),
        )
    return events.groupBy("user_id", "slot", "event_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.bool_or("purchased").alias("purchased")
    )


def visits(parts: DataFrame, pause: int) -> DataFrame:
    """Visits (user_id, started_at, ended_at, events, purchased) from :func:`visit_parts`.

    Only slots are put in order, so a user with very many events has no more rows
    to order than there are slots in the time covered.
    """
    slots = parts.groupBy("user_id", "slot").agg(F.min("first_ts").alias("first"), F.max("last_ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    breaks = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(secs=F.lit(pause))
    placed = slots.withColumn("breaks", F.coalesce(breaks, F.lit(False)).cast("int")).withColumn("visit", F.sum("breaks").over(in_order))
    once = (
        parts.join(placed.select("user_id", "slot", "visit"), ["user_id", "slot"])
        .groupBy("user_id", "visit", "event_id")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.bool_or("purchased").alias("purchased"))
    )
    return (
        once.groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("ended_at"),
            F.count("event_id").alias("events"),
            F.bool_or("purchased").alias("purchased"),
        )
        .drop("visit")
    )
