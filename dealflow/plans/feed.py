"""Jobs over the daily purchase feed.

A feed line is one U+0001-separated record of a daily file; ``purchase_text``
holds the lines with the name of the file that carried them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dealflow.functions.warehouse import DOUBLE_FORM
from dealflow.operators import purchases as ops
from dealflow.plans import warehouse_sql as wsql
from dealflow.schemas import PURCHASES as PURCHASE_SCHEMA
from dealflow.sources import tables
from dealflow.sources.files import read_lzo_lines
from dealflow.session import read_table
from dealflow.streaming.sinks import run_batches

FEED = "purchase_text"
PURCHASES = "purchases"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines (file_name, value) of ``data_dir``."""
    return read_table(spark, data_dir, FEED)


def purchase_feed_rejects(spark: SparkSession, data_dir: str, table: str | None = "purchase_feed_rejects") -> DataFrame:
    """Feed lines that cannot be loaded: (file_name, value, reason).

    They are also published to the quarantine table ``table``, unless it is None;
    a rerun replaces them.
    """
    rejects = ops.feed_rejects(feed_lines(spark, data_dir))
    return tables.publish(rejects, table) if table else rejects


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable feed lines that arrived in a file dated after their purchase day."""
    rows = ops.accepted_feed(feed_lines(spark, data_dir), keep=["file_name"])
    return ops.late_lines(rows)


def feed_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier one, of the same file or an earlier day's:
    (file_name, value, repeats, first_file)."""
    counts = feed_lines(spark, data_dir).groupBy("file_name", "value").agg(F.count(F.lit(1)).alias("n"))
    original = F.when(F.col("file_name") == F.col("first_file"), 1).otherwise(0)
    return (
        counts.withColumn("first_file", F.min("file_name").over(Window.partitionBy("value")))
        .select("file_name", "value", (F.col("n") - original).alias("repeats"), "first_file")
        .filter("repeats > 0")
    )


def purchase_status_history(
    spark: SparkSession, data_dir: str, table: str | None = "purchase_status_history"
) -> DataFrame:
    """Every status a purchase has had, with the time it held:
    (purchase_id, version, aasm_state, valid_from, valid_to, is_current).

    Statuses come from the loaded purchase versions and the loadable feed lines; the
    history replaces the content of ``table``, unless it is None.
    """
    columns = ["purchase_id", "charged_at", "aasm_state"]
    loaded = read_table(spark, data_dir, PURCHASES).select(*columns)
    events = loaded.union(ops.accepted_feed(feed_lines(spark, data_dir)).select(*columns)).distinct()
    history = ops.status_history(events)
    return tables.publish(history, table) if table else history


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality per daily file: lines, loaded lines, rejects by reason,
    status updates among the loaded lines, and loaded lines that arrived late.

    One pass over the feed: every line is classified and decoded once, then
    counted per file with a partial-then-final aggregation.
    """
    feed = ops.classify_feed(feed_lines(spark, data_dir))
    rows = ops.parse_feed(feed, keep=["file_name", "reason"])
    late = ops.late_days(F.col("file_name"), F.col("purchase_time"))
    loaded = F.col("reason").isNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(loaded).alias("loaded"),
        count_if(F.col("reason") == "blank").alias("blank"),
        count_if(F.col("reason") == "short").alias("short"),
        count_if(F.col("reason") == "bad_id").alias("bad_id"),
        count_if(loaded & ops.is_status_update()).alias("status_updates"),
        count_if(loaded & (F.coalesce(late, F.lit(0)) > 0)).alias("late"),
    )


def purchase_feed_merge(
    spark: SparkSession,
    data_dir: str,
    table: str | None = "current_purchases",
    quarantine: str | None = "current_purchases_rejects",
) -> DataFrame:
    """The current purchase table with the daily feed upserted into it.

    New purchases are inserted and status updates applied; rejected lines are
    published to ``quarantine`` and the merged table to ``table``, unless they are
    None.  The merge keeps maxima only, so a rerun over the same lines leaves both
    unchanged.
    """
    feed = feed_lines(spark, data_dir)
    merged = ops.merge_feed(read_table(spark, data_dir, PURCHASES), ops.accepted_feed(feed))
    if quarantine:
        tables.publish(ops.feed_rejects(feed), quarantine)
    if table:
        return tables.publish(merged, table)
    return merged


def load_feed_files(
    spark: SparkSession,
    feed_folder: str,
    table: str,
    quarantine: str | None = None,
    state_folder: str | None = None,
) -> DataFrame:
    """Append every daily LZO file of ``feed_folder`` not loaded before to ``table``.

    ``feed_folder`` holds one sub-folder ``file_name=<daily file>`` per daily
    file.  The files are read as a file stream with the LZO codec declared and
    processed once with an available-now trigger; the stream's checkpoint in
    ``state_folder`` records which files were loaded, and a replayed batch adds
    no row twice, so after a stop and a restart each daily file is loaded exactly
    once.  Every line becomes one purchases row (bad values null); unloadable lines
    also go to ``quarantine`` with a reason.  Both tables are created if missing and
    otherwise keep the rows they have.  Source files are only read.  Returns the rows
    of ``table``.
    """
    state = state_folder or f"{feed_folder.rstrip('/')}_load_state"
    schema = "value string, file_name string"
    stream = (
        spark.readStream.schema(schema)
        .option("io.compression.codecs", "io.airlift.compress.lzo.LzopCodec")
        .option("basePath", feed_folder)
        .text(feed_folder)
    )
    tables.create_empty(spark, table, PURCHASE_SCHEMA)
    if quarantine:
        tables.create_empty(spark, quarantine, "file_name string, value string, reason string")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Decompressed and split once for both tables.
        lines = ops.classify_feed(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tables.append_once(ops.parse_feed(lines), table, f"{state}/rows/{batch_id}")
            if quarantine:
                rejects = lines.filter(F.col("reason").isNotNull()).select("file_name", "value", "reason")
                tables.append_once(rejects, quarantine, f"{state}/rejects/{batch_id}")
        finally:
            lines.unpersist()

    run_batches(stream, load_batch, f"{state}/checkpoint")
    # Batches run in a session of their own; this one may still know the old files.
    for name in filter(None, (table, quarantine)):
        spark.catalog.refreshTable(name)
    return spark.table(table)


def count_lzo_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number of lines in the LZO-compressed files under ``path``: one row (lines).

    Blank and repeated lines count; the codec is declared so decompressed
    lines, never compressed bytes, are counted.
    """
    return read_lzo_lines(spark, path).agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB).
_FIELDS = "string_split(value, chr(1))"
FEED_REJECTS_SQL = rf"""
SELECT file_name, value,
  CASE WHEN value = '' THEN 'blank'
       WHEN len({_FIELDS}) < 30 THEN 'short'
       WHEN NOT regexp_full_match({_FIELDS}[1], '-?[0-9]+')
            OR TRY_CAST({_FIELDS}[1] AS BIGINT) IS NULL THEN 'bad_id' END AS reason
FROM purchase_text
WHERE value = '' OR len({_FIELDS}) < 30
   OR NOT regexp_full_match({_FIELDS}[1], '-?[0-9]+') OR TRY_CAST({_FIELDS}[1] AS BIGINT) IS NULL
"""

_WHOLE_DOUBLE = DOUBLE_FORM.removeprefix("^").removesuffix(r"\z")


def _decoded_is_null_sql(i: int, data_type) -> str:
    """DuckDB condition: field ``i`` (1-based) of ``f`` decodes to null."""
    raw = f"f[{i}]"
    base = f"({raw} IS NULL OR {raw} = '\\N'"
    name = data_type.simpleString()
    if name in ("bigint", "int"):
        return base + f" OR NOT regexp_full_match({raw}, '-?[0-9]+') OR TRY_CAST({raw} AS {name.upper()}) IS NULL)"
    if name in ("double", "float"):
        return base + f" OR NOT regexp_full_match({raw}, '{_WHOLE_DOUBLE}'))"
    return base + ")"


_STATUS_UPDATE_SQL = " AND ".join(
    _decoded_is_null_sql(i + 1, f.dataType)
    for i, f in enumerate(PURCHASE_SCHEMA.fields)
    if f.name not in ops.STATUS_COLUMNS
)

FEED_FILE_SUMMARY_SQL = rf"""
WITH c AS (
  SELECT file_name, {_FIELDS} AS f,
    CASE WHEN value = '' THEN 'blank'
         WHEN len({_FIELDS}) < 30 THEN 'short'
         WHEN NOT regexp_full_match({_FIELDS}[1], '-?[0-9]+')
              OR TRY_CAST({_FIELDS}[1] AS BIGINT) IS NULL THEN 'bad_id' END AS reason
  FROM purchase_text),
d AS (
  SELECT *,
    TRY_STRPTIME(regexp_extract(file_name, '(\d{{4}}-\d{{2}}-\d{{2}})', 1), '%Y-%m-%d')::DATE AS file_day,
    CASE WHEN f[2] <> '\N' AND regexp_full_match(substr(f[2], 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
         THEN TRY_STRPTIME(substr(f[2], 1, 10), '%Y-%m-%d')::DATE END AS p_day
  FROM c)
SELECT file_name,
  count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS loaded,
  count(*) FILTER (WHERE reason = 'blank')::BIGINT AS blank,
  count(*) FILTER (WHERE reason = 'short')::BIGINT AS short,
  count(*) FILTER (WHERE reason = 'bad_id')::BIGINT AS bad_id,
  count(*) FILTER (WHERE reason IS NULL AND {_STATUS_UPDATE_SQL})::BIGINT AS status_updates,
  count(*) FILTER (WHERE reason IS NULL AND date_diff('day', p_day, file_day) > 0)::BIGINT AS late
FROM d GROUP BY file_name
"""

LATE_FEED_LINES_SQL = rf"""
WITH ok AS (
  SELECT file_name, {_FIELDS} AS f FROM purchase_text
  WHERE value <> '' AND len({_FIELDS}) >= 30
    AND regexp_full_match({_FIELDS}[1], '-?[0-9]+') AND TRY_CAST({_FIELDS}[1] AS BIGINT) IS NOT NULL),
d AS (
  SELECT file_name, f[1]::BIGINT AS purchase_id,
         CASE WHEN f[2] = '\N' THEN NULL ELSE f[2] END AS purchase_time,
         TRY_STRPTIME(regexp_extract(file_name, '(\d{{4}}-\d{{2}}-\d{{2}})', 1), '%Y-%m-%d')::DATE AS file_day
  FROM ok),
e AS (
  SELECT *, CASE WHEN regexp_full_match(substr(purchase_time, 1, 10), '\d{{4}}-\d{{2}}-\d{{2}}')
                 THEN TRY_STRPTIME(substr(purchase_time, 1, 10), '%Y-%m-%d')::DATE END AS p_day
  FROM d)
SELECT file_name, purchase_id, purchase_time, date_diff('day', p_day, file_day)::INTEGER AS days_late
FROM e WHERE date_diff('day', p_day, file_day) > 0
"""

_ACCEPTED_LINES = f"""(
  SELECT file_name, value, {_FIELDS} AS f FROM purchase_text
  WHERE value <> '' AND len({_FIELDS}) >= 30 AND {wsql.id_ok()})"""

DECODED_ACCEPTED_FEED_SQL = f"""
SELECT
  {wsql.decoded_columns(PURCHASE_SCHEMA)}
FROM {_ACCEPTED_LINES}
"""

CURRENT_STATUS_FROM_FEED_SQL = f"""
SELECT purchase_id, aasm_state, charged_at, file_name FROM (
  SELECT file_name, {wsql.decoded_columns(PURCHASE_SCHEMA)} FROM {_ACCEPTED_LINES})
QUALIFY row_number() OVER (
  PARTITION BY purchase_id
  ORDER BY charged_at DESC NULLS LAST, aasm_state DESC NULLS LAST, file_name DESC NULLS LAST) = 1
"""

STATUS_HISTORY_SQL = f"""
WITH e AS (
  SELECT purchase_id, charged_at, aasm_state FROM purchases
  UNION SELECT purchase_id, charged_at, aasm_state FROM ({DECODED_ACCEPTED_FEED_SQL})),
o AS (
  SELECT *, row_number() OVER w AS place, lag(aasm_state) OVER w AS before
  FROM e WINDOW w AS (PARTITION BY purchase_id ORDER BY charged_at NULLS FIRST, aasm_state NULLS FIRST))
SELECT purchase_id, (row_number() OVER w)::INTEGER AS version, aasm_state, charged_at AS valid_from,
       lead(charged_at) OVER w AS valid_to, lead(place) OVER w IS NULL AS is_current
FROM o WHERE place = 1 OR aasm_state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY purchase_id ORDER BY place)
"""

REPEATED_FEED_LINES_SQL = """
SELECT file_name, value, count(*)::BIGINT AS repeats, first_file FROM (
  SELECT file_name, value, min(file_name) OVER (PARTITION BY value) AS first_file,
         row_number() OVER (PARTITION BY value ORDER BY file_name) AS copy FROM purchase_text)
WHERE copy > 1 GROUP BY file_name, value, first_file
"""

_FEED_COLUMNS = ", ".join(f.name for f in PURCHASE_SCHEMA.fields)
ONLY_STATUS_SQL = " AND ".join(
    f"{f.name} IS NULL" for f in PURCHASE_SCHEMA.fields if f.name not in ops.STATUS_COLUMNS
)
_TEXT_ORDER = ", ".join(f"{f.name}::VARCHAR DESC NULLS LAST" for f in PURCHASE_SCHEMA.fields)
_NEWER = "u.u_charged_at IS NOT NULL AND (w.charged_at IS NULL OR u.u_charged_at > w.charged_at)"
_MERGED_SELECT = ", ".join(
    f"CASE WHEN {_NEWER} THEN u.u_charged_at ELSE w.charged_at END AS charged_at"
    if f.name == "charged_at"
    else f"CASE WHEN {_NEWER} THEN u.u_state ELSE w.aasm_state END AS aasm_state"
    if f.name == "aasm_state"
    else f"w.{f.name}"
    for f in PURCHASE_SCHEMA.fields
)
MERGED_PURCHASES_SQL = f"""
WITH feed AS (
  SELECT {_FEED_COLUMNS}, ({ONLY_STATUS_SQL}) AS is_update FROM ({DECODED_ACCEPTED_FEED_SQL})),
candidates AS (
  SELECT {_FEED_COLUMNS}, 0 AS src FROM purchases WHERE purchase_id IS NOT NULL
  UNION ALL
  SELECT {_FEED_COLUMNS}, 1 AS src FROM feed WHERE NOT is_update),
winners AS (
  SELECT * EXCLUDE (src) FROM candidates
  QUALIFY row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY charged_at DESC NULLS LAST, aasm_state DESC NULLS LAST, src DESC, {_TEXT_ORDER}) = 1),
updates AS (
  SELECT purchase_id, charged_at AS u_charged_at, aasm_state AS u_state FROM feed
  WHERE is_update AND charged_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY purchase_id ORDER BY charged_at DESC, aasm_state DESC NULLS LAST) = 1)
SELECT {_MERGED_SELECT}
FROM winners w LEFT JOIN updates u
  ON w.purchase_id = u.purchase_id
"""
