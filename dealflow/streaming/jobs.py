"""Streaming jobs over tables that arrive as streams.

Each job reads its input table as a file stream, records its progress in a
checkpoint folder and writes an exactly-once sink, then returns the result
table as a batch DataFrame once everything available has been processed.  Run
again with the same ``state_folder`` it picks up only new input.  The running
counts and the status upsert fold each micro-batch into a catalog table, which is
current after every batch; they need no state store however many words, deals or
purchases they track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dealflow.functions.ratings import positive_flag
from dealflow.operators import purchases as purchase_ops
from dealflow.operators.ranges import DAY, utc_seconds
from dealflow.operators.text import explode_tokens
from dealflow.operators.visits import visit_parts, visits
from dealflow.plans.feed import DECODED_ACCEPTED_FEED_SQL, ONLY_STATUS_SQL
from dealflow.schemas import PURCHASES, struct_of
from dealflow.session import run_dir, table_path
from dealflow.streaming.sinks import (
    read_batches,
    run_batches,
    run_running_table,
    stream_table,
    write_batch_partition,
)

COPY_SCHEMA = struct_of("file_name string, line_no int, value string")
FEED_SCHEMA = struct_of("file_name string, value string")
EVENT_SCHEMA = struct_of(
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
)
# An update belongs to a purchase for this long.
UPDATE_DAYS = 90
QUARANTINE_SCHEMA = struct_of("file_name string, value string, reason string")


def word_counts_stream(
    spark: SparkSession,
    source: str,
    state_folder: str,
    max_files_per_trigger: int | None = None,
    table: str = "copy_word_counts",
) -> DataFrame:
    """Running token counts of copy lines arriving under ``source``."""
    lines = stream_table(spark, source, COPY_SCHEMA, max_files_per_trigger)

    def per_batch(batch: DataFrame) -> DataFrame:
        return explode_tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("count").alias("count"))

    return run_running_table(lines, per_batch, fold, f"{state_folder}/counts", f"{state_folder}/checkpoint", table)


def deal_daily_stream(
    spark: SparkSession,
    source: str,
    state_folder: str,
    max_files_per_trigger: int | None = None,
    table: str = "deal_daily_purchases",
) -> DataFrame:
    """Per (deal, purchase day) counts of purchases arriving under ``source``.

    No watermark is set: a row that arrives days late still updates its own
    day's group, and nothing is dropped as late.
    """
    rows = stream_table(spark, source, PURCHASES, max_files_per_trigger)

    def per_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("deal_id", "purchase_day").agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(positive_flag(F.col("aasm_state"))).cast("bigint").alias("positive"),
        )

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("deal_id", "purchase_day").agg(
            F.sum("purchases").alias("purchases"), F.sum("positive").alias("positive")
        )

    return run_running_table(rows, per_batch, fold, f"{state_folder}/counts", f"{state_folder}/checkpoint", table)


def feed_ingest_stream(
    spark: SparkSession, source: str, state_folder: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append loadable feed lines as purchases rows and quarantine the others.

    One streaming query reads the feed once: each micro-batch is classified
    once and both outputs are written to the partition of that batch, which a
    replay replaces, so every line lands exactly once in one of the two.
    Returns (loaded rows, quarantined lines) as batch DataFrames.
    """
    lines = stream_table(spark, source, FEED_SCHEMA, max_files_per_trigger)
    loaded_path, quarantine_path = f"{state_folder}/purchases", f"{state_folder}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = purchase_ops.classify_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = purchase_ops.parse_feed(classified.filter(F.col("reason").isNull()))
            rejected = classified.filter(F.col("reason").isNotNull()).select("file_name", "value", "reason")
            write_batch_partition(accepted, loaded_path, batch_id)
            write_batch_partition(rejected, quarantine_path, batch_id)
        finally:
            classified.unpersist()

    run_batches(lines, write_batch, f"{state_folder}/checkpoint")
    return read_batches(spark, loaded_path, PURCHASES), read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)


def status_upsert_stream(
    spark: SparkSession,
    source: str,
    state_folder: str,
    max_files_per_trigger: int | None = None,
    table: str = "purchase_status",
) -> DataFrame:
    """Current status per purchase id from feed lines arriving under ``source``.

    The current line has the greatest charged_at, then the greatest state, then
    the greatest file name (null lowest); a running ``max`` of that tuple does
    not depend on arrival order.
    """
    lines = stream_table(spark, source, FEED_SCHEMA, max_files_per_trigger)

    def latest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("purchase_id").agg(F.max(F.struct("charged_at", "aasm_state", "file_name")).alias("s"))
        return newest.select("purchase_id", "s.aasm_state", "s.charged_at", "s.file_name")

    def per_batch(batch: DataFrame) -> DataFrame:
        return latest(purchase_ops.accepted_feed(batch, keep=["file_name"]))

    return run_running_table(lines, per_batch, latest, f"{state_folder}/status", f"{state_folder}/checkpoint", table)


def visit_stream(
    spark: SparkSession,
    source: str,
    state_folder: str,
    max_files_per_trigger: int | None = None,
    pause_minutes: int = 30,
    table: str = "site_visits",
) -> DataFrame:
    """Visits of site events arriving under ``source``, brought up to date after every batch.

    Events may come in any order: a late one extends a visit or joins two.
    """
    events = stream_table(spark, source, EVENT_SCHEMA, max_files_per_trigger)
    pause = pause_minutes * 60
    return run_running_table(
        events,
        lambda batch: visit_parts(batch, pause),
        lambda rows: visit_parts(rows, pause),
        f"{state_folder}/events",
        f"{state_folder}/checkpoint",
        table,
        present=lambda rows: visits(rows, pause),
    )


def _updates_with_purchases(rows: DataFrame) -> DataFrame:
    """Each status update with the time of the latest purchase that it can belong to."""
    bought = rows.where("NOT is_update").select("purchase_id", F.translate("time", "TZ", " ").alias("purchase_time"), "at")
    update = ["purchase_id", F.col("time").alias("charged_at"), "aasm_state"]
    updates = rows.where("is_update").select(*update, F.col("at").alias("charged"))
    fits = (F.col("u.purchase_id") == F.col("b.purchase_id")) & F.col("charged").between(F.col("at"), F.col("at") + UPDATE_DAYS * DAY)
    return (
        updates.alias("u")
        .join(bought.alias("b"), fits, "left")
        .groupBy("u.purchase_id", "charged_at", "aasm_state")
        .agg(F.max("purchase_time").alias("purchase_time"))
    )


def update_match_stream(
    spark: SparkSession,
    purchases: str,
    feed: str,
    state_folder: str,
    max_files_per_trigger: int | None = None,
    table: str = "matched_status_updates",
) -> DataFrame:
    """Status updates of the feed matched with purchases while both arrive as streams.

    Either side may be ahead: what has come of both is kept, and every update is
    in the table from its batch on, with a purchase time once that purchase is known.
    """
    bought = stream_table(spark, purchases, PURCHASES, max_files_per_trigger).select(
        "purchase_id", F.col("purchase_time").alias("time"), F.lit(None).cast("string").alias("aasm_state"), F.lit(False).alias("is_update")
    )
    lines = stream_table(spark, feed, FEED_SCHEMA, max_files_per_trigger)
    updates = purchase_ops.accepted_feed(lines).where(purchase_ops.is_status_update()).select(
        "purchase_id", F.col("charged_at").alias("time"), "aasm_state", F.lit(True).alias("is_update")
    )
    return run_running_table(
        bought.unionByName(updates).withColumn("at", utc_seconds("time")).where("is_update OR at IS NOT NULL"),
        DataFrame.distinct,
        DataFrame.distinct,
        f"{state_folder}/seen",
        f"{state_folder}/checkpoint",
        table,
        present=_updates_with_purchases,
    )


# Jobs over the tables of ``data_dir``, each with a new state folder.


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts of the deal copy read as a stream: (word, count)."""
    return word_counts_stream(spark, table_path(data_dir, "copy_lines"), run_dir(spark, "stream_word_count"))


def stream_deal_daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-deal daily purchase counts from purchases read as a stream."""
    return deal_daily_stream(
        spark, table_path(data_dir, "purchases"), run_dir(spark, "stream_deal_daily_purchases")
    )


def stream_purchase_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases rows of the loadable feed lines, read as a stream."""
    loaded, _ = feed_ingest_stream(
        spark, table_path(data_dir, "purchase_text"), run_dir(spark, "stream_purchase_feed_ingest")
    )
    return loaded


def stream_purchase_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per purchase id from the feed read as a stream."""
    return status_upsert_stream(
        spark, table_path(data_dir, "purchase_text"), run_dir(spark, "stream_purchase_status_upsert")
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user from site events read as a stream: (user_id, started_at, ended_at, events, purchased)."""
    return visit_stream(spark, table_path(data_dir, "events"), run_dir(spark, "stream_visit_sessions"))


def stream_status_update_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status updates with the purchase they belong to, both read as streams:
    (purchase_id, charged_at, aasm_state, purchase_time)."""
    return update_match_stream(
        spark, table_path(data_dir, "purchases"), table_path(data_dir, "purchase_text"), run_dir(spark, "stream_status_update_match")
    )


VISITS_SQL = """
WITH e AS (
  SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS later
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE later) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events,
       coalesce(bool_or(event_type = 'purchase'), false) AS purchased
FROM v GROUP BY user_id, visit
"""

_TIME_FORM = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)"
UPDATES_WITH_PURCHASES_SQL = rf"""
WITH u AS (
  SELECT DISTINCT purchase_id, charged_at, aasm_state FROM ({DECODED_ACCEPTED_FEED_SQL}) WHERE {ONLY_STATUS_SQL}),
t AS (
  SELECT *, CASE WHEN regexp_full_match(charged_at, '{_TIME_FORM}')
    THEN try_cast(replace(replace(charged_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS charged FROM u),
p AS (
  SELECT purchase_id, try_cast(replace(replace(purchase_time, 'T', ' '), 'Z', '') AS TIMESTAMP) AS bought
  FROM purchases WHERE regexp_full_match(purchase_time, '{_TIME_FORM}'))
SELECT t.purchase_id, charged_at, aasm_state, strftime(max(bought), '%Y-%m-%d %H:%M:%S') AS purchase_time
FROM t LEFT JOIN p ON t.purchase_id = p.purchase_id AND charged BETWEEN bought AND bought + INTERVAL 90 DAY
GROUP BY ALL
"""
