"""Jobs over the deals dimension and its tab-separated export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import deals as ops
from dealflow.plans import warehouse_sql as wsql
from dealflow.schemas import DEALS as DEAL_SCHEMA
from dealflow.sources import tables
from dealflow.sources.files import write_lines
from dealflow.session import materialize, read_table, run_dir

DEALS = "deals"
DEAL_TSV = "deal_tsv"


def deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deals table of ``data_dir``."""
    return read_table(spark, data_dir, DEALS)


def deal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported deal lines (column ``value``)."""
    return read_table(spark, data_dir, DEAL_TSV)


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category as stored: deals, priced deals and avg_price mean / min / max."""
    return ops.price_stats(deals(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: priced deals and approximate avg_price quartiles."""
    return ops.approx_price_quartiles(deals(spark, data_dir))


def deal_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal: latitude and longitude read from its first location text."""
    return ops.with_coordinates(deals(spark, data_dir)).select("id", "lat", "lon")


def deal_coordinates_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal: coordinates by the legacy matching rules."""
    return ops.with_coordinates(deals(spark, data_dir), legacy=True).select("id", "lat", "lon")


def coordinate_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many deals have usable coordinates, and how many the legacy rules read."""
    return ops.coordinate_audit(deals(spark, data_dir))


def deal_limit_rows(spark: SparkSession, data_dir: str, n: int = 5, ordered: bool = False) -> DataFrame:
    """Any n deals rows as a quick look; the first n by id when ``ordered``."""
    df = deals(spark, data_dir)
    return (df.orderBy("id") if ordered else df).limit(n)


def deal_sample_export(
    spark: SparkSession, data_dir: str, n: int = 10000, folder: str | None = None
) -> DataFrame:
    """Export up to n deals as tab-separated warehouse text lines.

    The lines are written as text part files into ``folder`` (a new per-run
    folder by default) and returned as (line).
    """
    folder = folder or run_dir(spark, "deal_sample_export")
    lines = ops.export_lines(deals(spark, data_dir).limit(n))
    write_lines(lines, folder, column="line")
    return spark.read.text(folder).select(F.col("value").alias("line"))


def deal_tsv_load(spark: SparkSession, data_dir: str, table: str = "deals_loaded") -> DataFrame:
    """Parse exported deal lines into typed deals rows and append them to ``table``.

    The parsed rows are written once to a per-run folder; the append and the
    returned rows both read that copy.  The source lines are never changed.
    """
    staged = materialize(ops.parse_deal_lines(deal_lines(spark, data_dir)), run_dir(spark, "deal_tsv_load"))
    tables.append(staged, table)
    return staged


def deal_tsv_rejects(spark: SparkSession, data_dir: str, table: str | None = "deal_tsv_rejects") -> DataFrame:
    """Export lines that do not fit the deals schema, with a reason for each.

    They are also published to the quarantine table ``table``, unless it is None;
    a rerun replaces them.
    """
    rejects = ops.deal_rejects(deal_lines(spark, data_dir))
    return tables.publish(rejects, table) if table else rejects


def deal_upsert(spark: SparkSession, data_dir: str, table: str | None = "merged_deals") -> DataFrame:
    """Deals with the exported lines merged in by id (new versions replace old).

    The merged deals are published to ``table``, unless it is None.
    """
    merged = ops.upsert_deals(deals(spark, data_dir), deal_lines(spark, data_dir))
    if table:
        return tables.publish(merged, table)
    return merged


# Reference SQL (DuckDB).
CATEGORY_PRICE_STATS_SQL = """
SELECT category, count(*)::BIGINT AS deals, count(avg_price)::BIGINT AS priced,
       avg(avg_price)::DOUBLE AS mean_price, min(avg_price) AS min_price, max(avg_price) AS max_price
FROM deals GROUP BY category
"""

_PAIR = r"\[\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*\]"
DEAL_COORDINATES_SQL = rf"""
WITH t AS (
  SELECT id,
         TRY_CAST(nullif(regexp_extract(lat_long_array[1], '{_PAIR}', 1), '') AS DOUBLE) AS lat,
         TRY_CAST(nullif(regexp_extract(lat_long_array[1], '{_PAIR}', 2), '') AS DOUBLE) AS lon
  FROM deals)
SELECT id,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lat END AS lat,
       CASE WHEN lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 THEN lon END AS lon
FROM t
"""

DEAL_COORDINATES_LEGACY_SQL = r"""
SELECT id,
  TRY_CAST(nullif(regexp_extract(lat_long_array[1], '\[(\d{1,2}\.\d+?),', 1), '') AS DOUBLE) AS lat,
  TRY_CAST(nullif(regexp_extract(lat_long_array[1], ',-?(\d{1,2}\.\d+?)\]', 1), '') AS DOUBLE) AS lon
FROM deals
"""

COORDINATE_AUDIT_SQL = f"""
WITH d AS ({DEAL_COORDINATES_SQL}), l AS ({DEAL_COORDINATES_LEGACY_SQL})
SELECT CASE WHEN x.lat_long_array IS NULL OR len(x.lat_long_array) = 0 THEN 'no_array'
            WHEN d.lat IS NOT NULL AND d.lon IS NOT NULL THEN 'ok' ELSE 'no_match' END AS outcome,
       count(*)::BIGINT AS deals,
       count(*) FILTER (WHERE l.lat IS NOT NULL AND l.lon IS NOT NULL)::BIGINT AS legacy_complete
FROM deals x JOIN d ON x.id = d.id JOIN l ON x.id = l.id
GROUP BY 1
"""

_DEAL_LINES = "(SELECT value, string_split(value, chr(9)) AS f FROM deal_tsv)"

DECODED_DEAL_LINES_SQL = f"""
SELECT
  {wsql.decoded_columns(DEAL_SCHEMA)}
FROM {_DEAL_LINES}
"""

_ALL_OTHER_FIT = " AND ".join(wsql.fits(i + 1, fld) for i, fld in enumerate(DEAL_SCHEMA.fields) if i > 0)
DEAL_LINE_REJECTS_SQL = f"""
SELECT value, reason FROM (
  SELECT value,
    CASE WHEN value = '' THEN 'blank'
         WHEN len(f) < 30 THEN 'short'
         WHEN NOT {wsql.id_ok()} THEN 'bad_id'
         WHEN NOT ({_ALL_OTHER_FIT}) THEN 'bad_value' END AS reason
  FROM {_DEAL_LINES})
WHERE reason IS NOT NULL
"""

MERGED_DEALS_SQL = f"""
WITH incoming AS (
  SELECT * EXCLUDE (line) FROM (
    SELECT value AS line, {wsql.decoded_columns(DEAL_SCHEMA)} FROM {_DEAL_LINES})
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line DESC) = 1)
SELECT * FROM deals WHERE id NOT IN (SELECT id FROM incoming)
UNION ALL
SELECT * FROM incoming
"""
