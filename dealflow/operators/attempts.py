"""Attempts to buy: a view, then a click, then a purchase of one user within a day.

The events of a user are taken in order, and what an event means depends on those
before it.  A history is cut where no attempt can be open whatever came before, and
the pieces are followed by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VIEW, CLICK, PURCHASE = "view", "click", "purchase"
DAY_MICROS = 86_400_000_000
_ATTEMPTS = "user_id long, view_id long, viewed_at timestamp_ntz, clicked_at timestamp_ntz, purchased_at timestamp_ntz"


def in_pieces(events: DataFrame) -> DataFrame:
    """Views, clicks and purchases with the piece of the user's history (piece_day, piece_no) that holds them.

    No attempt is open after a purchase that directly follows a click, nor at the start
    of a day that follows a day without views.  Cuts are found within each day of a
    user; the days themselves are then put in order, one row each.  Clicks
    directly after a click, and purchases after a purchase, never count and are left out.
    """
    steps = events.where(F.col("event_type").isin(VIEW, CLICK, PURCHASE) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    steps = steps.select("user_id", "ts", "event_id", "event_type", F.unix_date(F.col("ts").cast("date")).alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts", "event_id", "event_type")
    before, second = F.lag("event_type").over(in_day), F.lag("event_type", 2).over(in_day)
    closed = F.coalesce((before == PURCHASE) & (second == CLICK), F.lit(False))
    steps = (
        steps.withColumns({"closed": closed.cast("int"), "repeated": F.coalesce((before == F.col("event_type")) & (before != VIEW), F.lit(False))})
        .withColumn("cuts", F.sum("closed").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .where(~F.col("repeated"))
    )

    days = steps.groupBy("user_id", "day").agg(F.max("cuts").alias("cuts"), F.bool_or(F.col("event_type") == VIEW).alias("viewed"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    goes_on = (F.lag("day").over(by_day) == F.col("day") - 1) & F.lag("viewed").over(by_day)
    last_piece = F.when((F.col("cuts") > 0) | ~F.col("goes_on"), F.struct("day", "cuts"))
    days = days.withColumn("goes_on", F.coalesce(goes_on, F.lit(False))).withColumn("last_piece", last_piece)
    earlier = F.last("last_piece", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("user_id", "day", F.when(F.col("goes_on"), earlier).alias("earlier"))

    carried = (F.col("cuts") == 0) & F.col("earlier").isNotNull()
    return steps.join(days, ["user_id", "day"]).select(
        "user_id",
        F.when(carried, F.col("earlier.day")).otherwise(F.col("day")).alias("piece_day"),
        F.when(carried, F.col("earlier.cuts")).otherwise(F.col("cuts")).alias("piece_no"),
        "ts",
        "event_id",
        "event_type",
    )


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attempts in events that come piece by piece and in order; only the open attempt is kept in memory."""
    piece, attempt = None, None
    names = ["user_id", "view_id", "viewed_at", "clicked_at", "purchased_at"]
    types = [pa.int64(), pa.int64(), *[pa.timestamp("us")] * 3]

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in names]
        return pa.record_batch([pa.array(column, pa.int64()).cast(kind) for column, kind in zip(columns, types)], names)

    for batch in batches:
        done = []
        times = batch["ts"].cast(pa.timestamp("us")).cast(pa.int64()).to_pylist()
        keys = zip(*(batch[name].to_pylist() for name in ("user_id", "piece_day", "piece_no")))
        for key, at, event_id, kind in zip(keys, times, batch["event_id"].to_pylist(), batch["event_type"].to_pylist()):
            if attempt and (key != piece or at - attempt[2] > DAY_MICROS):
                done.append(attempt)
                attempt = None
            piece = key
            if attempt is None:
                if kind == VIEW:
                    attempt = [key[0], event_id, at, None, None]
            elif attempt[3] is None:
                if kind == CLICK:
                    attempt[3] = at
            elif kind == PURCHASE:
                attempt[4] = at
                done.append(attempt)
                attempt = None
        yield rows(done)
    if attempt:
        yield rows([attempt])


def attempts(events: DataFrame) -> DataFrame:
    """Attempts to buy (user_id, view_id, viewed_at, clicked_at, purchased_at) in events
    (user_id, ts, event_id, event_type), finished or not.

    A view opens an attempt if none is open.  Its first click and the first purchase
    after that click belong to it; the purchase ends it, and so does any event more than
    24 hours after the view.  Events at the same time follow their ids, then their
    types.  Repeated rows change nothing; rows without a user or time are left out.

    A very active user's history is spread over tasks wherever a click leads straight to
    a purchase.  A stretch without one is read by one task, event by event.
    """
    order = ["user_id", "piece_day", "piece_no", "ts", "event_id", "event_type"]
    pieces = in_pieces(events).repartition(*order[:3]).sortWithinPartitions(*order)
    return pieces.mapInArrow(_followed, _ATTEMPTS)
