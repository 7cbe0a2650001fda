"""Purchases: implicit ratings, clean-up of double loads, the daily feed and its merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.ratings import checked_int32, implicit_rating, positive_flag
from dealflow.functions.warehouse import (
    PURCHASE_FIELD_SEPARATOR,
    decode_line,
    fields,
    is_int64_text,
    raw_field,
)
from dealflow.operators.relational import latest_per_key, text_tiebreak
from dealflow.schemas import PURCHASES

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]
# Columns that a status-update line of the feed fills; every other column is \N.
STATUS_COLUMNS = ("purchase_id", "charged_at", "aasm_state")


def ratings(purchases: DataFrame) -> DataFrame:
    """Implicit 0/1 ratings (user_id, deal_id, rating), one per purchase row.

    Rows without a buyer or a deal are dropped; repeated rows and repeated
    (user, deal) pairs stay.  Ids outside 32 bits fail the job.
    """
    return purchases.filter(F.col("person_id").isNotNull() & F.col("deal_id").isNotNull()).select(
        checked_int32(F.col("person_id"), "person_id").alias("user_id"),
        checked_int32(F.col("deal_id"), "deal_id").alias("deal_id"),
        implicit_rating(F.col("aasm_state")).alias("rating"),
    )


def activity(purchases: DataFrame, by: Sequence[str], distinct_of: str, distinct_name: str) -> DataFrame:
    """Rows, positive rows and distinct non-null ``distinct_of`` per group.

    Every row counts as given (double loads and later versions included); a
    null key is its own group.  Rows are first reduced to one per (group,
    ``distinct_of``) with their counts, then summed per group, where the
    distinct values are simply the non-null rows: two plain aggregations
    instead of one that copies every row for the distinct count.  A hot group
    spreads over its distinct values in the first step and is pre-summed in
    every task in the second.
    """
    pairs = purchases.groupBy(*by, distinct_of).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(positive_flag(F.col("aasm_state"))).alias("pos"),
    )
    return pairs.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.sum("pos").cast("bigint").alias("positive"),
        F.count(distinct_of).alias(distinct_name),
    )


def dedup(purchases: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal, null equal to null)."""
    return purchases.distinct()


def latest_state(purchases: DataFrame) -> DataFrame:
    """One row per purchase id: greatest charged_at, then greatest state, then the
    greatest row compared column by column as text (null lowest everywhere).

    Every value is compared as text, so only the text is shuffled and numbers are
    read back from it, which is exact: numbers beside their text would need half as
    much again.
    """
    texts = purchases.select("purchase_id", *text_tiebreak(purchases.drop("purchase_id")))
    order = [F.col("charged_at"), F.col("aasm_state"), *text_tiebreak(texts.drop("purchase_id"))]
    latest = latest_per_key(texts, "purchase_id", order)
    return latest.select(*[F.col(c).cast(purchases.schema[c].dataType) for c in PURCHASE_COLUMNS])


# ---------------------------------------------------------------------------
# The daily purchase feed: U+0001-separated warehouse text lines.

FEED_REJECT_REASONS = ("blank", "short", "bad_id")


def feed_reject_reason(value: str = "value") -> F.Column:
    """The first reason a feed line cannot be loaded, or null when it can."""
    parts = fields(F.col(value), PURCHASE_FIELD_SEPARATOR)
    return (
        F.when(F.col(value) == "", F.lit("blank"))
        .when(F.size(parts) < len(PURCHASES.fields), F.lit("short"))
        .when(~is_int64_text(raw_field(parts, 0)), F.lit("bad_id"))
    )


def classify_feed(feed: DataFrame, value: str = "value") -> DataFrame:
    """The feed with a ``reason`` column (null for lines that load)."""
    return feed.withColumn("reason", feed_reject_reason(value))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: (file_name, value, reason), repeats kept."""
    return classify_feed(feed).filter(F.col("reason").isNotNull()).select(
        "file_name", "value", "reason"
    )


def parse_feed(feed: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode every feed line into the purchases columns (bad values become null)."""
    return feed.select(*keep, *decode_line(F.col(value), PURCHASES, PURCHASE_FIELD_SEPARATOR))


def accepted_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Loadable feed lines decoded into the purchases columns."""
    ok = classify_feed(feed).filter(F.col("reason").isNull())
    return parse_feed(ok, keep=keep)


def is_status_update() -> F.Column:
    """True for a feed row that fills only purchase id, charged_at and state."""
    others = [F.col(c).isNull() for c in PURCHASE_COLUMNS if c not in STATUS_COLUMNS]
    cond = others[0]
    for c in others[1:]:
        cond = cond & c
    return cond


def merge_feed(purchases: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Upsert decoded feed rows into the purchase table.

    Per purchase id the candidates are the purchase rows and the full feed
    records: greatest charged_at, then greatest state, then a feed record over
    a purchase row, then the greatest row as text.  Among purchase rows alone
    this is exactly :func:`latest_state`, so the current row and the merge are
    found in one aggregation.  Then the latest status update of the id (by
    charged_at, then state) replaces state and charged_at when its charged_at
    is greater.  Updates for unknown ids are dropped.  The rule only takes
    maxima, so applying the same lines again changes nothing.
    """
    flagged = feed_rows.withColumn("is_update", is_status_update())
    full = flagged.filter(~F.col("is_update")).select(*PURCHASE_COLUMNS).withColumn("src", F.lit(1))
    base = purchases.select(*PURCHASE_COLUMNS).withColumn("src", F.lit(0))
    candidates = base.unionByName(full)
    order = [
        F.col("charged_at"),
        F.col("aasm_state"),
        F.col("src"),
        *text_tiebreak(base.drop("src")),
    ]
    winners = latest_per_key(candidates, "purchase_id", order).drop("src")

    updates = (
        flagged.filter(F.col("is_update") & F.col("charged_at").isNotNull())
        .groupBy("purchase_id")
        .agg(F.max(F.struct("charged_at", "aasm_state")).alias("u"))
    )
    merged = winners.join(updates, "purchase_id", "left")
    newer = F.col("u").isNotNull() & (
        F.col("charged_at").isNull() | (F.col("u.charged_at") > F.col("charged_at"))
    )
    return merged.select(
        *[
            F.when(newer, F.col(f"u.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("charged_at", "aasm_state")
            else F.col(c)
            for c in PURCHASE_COLUMNS
        ]
    )


def status_history(events: DataFrame) -> DataFrame:
    """Distinct (purchase_id, charged_at, aasm_state) events as versions of the status.

    Events are in the order of charged_at, then state, null lowest; a version starts
    with the first event and wherever the state changes.
    """
    by_time = Window.partitionBy("purchase_id").orderBy("charged_at", "aasm_state")
    changes = events.select(
        "*", F.row_number().over(by_time).alias("place"), F.lag("aasm_state").over(by_time).alias("before")
    ).filter((F.col("place") == 1) | ~F.col("aasm_state").eqNullSafe(F.col("before")))
    versions = Window.partitionBy("purchase_id").orderBy("place")
    return changes.select(
        "purchase_id",
        F.row_number().over(versions).alias("version"),
        "aasm_state",
        F.col("charged_at").alias("valid_from"),
        F.lead("charged_at").over(versions).alias("valid_to"),
        F.lead("place").over(versions).isNull().alias("is_current"),
    )


def late_days(file_name: F.Column, purchase_time: F.Column) -> F.Column:
    """Whole days between the purchase day and the day of the file that carried
    the line; null when either date is missing or invalid.

    The file day is the ``YYYY-MM-DD`` in the file name; the purchase day is the
    first ten characters of purchase_time when they form a valid date.
    """
    file_day = F.try_to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    head = F.substring(purchase_time, 1, 10)
    purchase_day = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return F.datediff(file_day, purchase_day)


def late_lines(feed_rows: DataFrame) -> DataFrame:
    """Decoded feed rows whose daily file is dated after the purchase day."""
    return (
        feed_rows.select(
            "file_name",
            "purchase_id",
            "purchase_time",
            late_days(F.col("file_name"), F.col("purchase_time")).alias("days_late"),
        )
        .filter(F.col("days_late") > 0)
        .withColumn("days_late", F.col("days_late").cast("int"))
    )
