"""Deals: the tab-separated export, its quarantine, upserts and coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.coords import coordinates, legacy_coordinates
from dealflow.functions.warehouse import (
    DEAL_FIELD_SEPARATOR,
    decode_line,
    encode_line,
    fields,
    is_int64_text,
    raw_field,
    value_fits,
)
from dealflow.schemas import DEALS
from dealflow.session import materialize, run_dir

DEAL_COLUMNS = [f.name for f in DEALS.fields]


def parse_deal_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One typed deals row per export line (blank lines give an all-null row)."""
    return lines.select(*decode_line(F.col(value), DEALS, DEAL_FIELD_SEPARATOR))


def deal_reject_reason(value: str = "value") -> F.Column:
    """The first reason an export line does not fit the deals schema, or null.

    blank: empty line; short: fewer fields than columns; bad_id: the id is not a
    64-bit integer; bad_value: another non-empty, non-null field does not read
    whole as its column's type.
    """
    parts = fields(F.col(value), DEAL_FIELD_SEPARATOR)
    fits = [value_fits(raw_field(parts, i), f.dataType) for i, f in enumerate(DEALS.fields) if i > 0]
    all_fit = fits[0]
    for c in fits[1:]:
        all_fit = all_fit & c
    return (
        F.when(F.col(value) == "", F.lit("blank"))
        .when(F.size(parts) < len(DEALS.fields), F.lit("short"))
        .when(~is_int64_text(raw_field(parts, 0)), F.lit("bad_id"))
        .when(~all_fit, F.lit("bad_value"))
    )


def deal_rejects(lines: DataFrame, value: str = "value") -> DataFrame:
    """Export lines that do not fit the schema: (value, reason), repeats kept."""
    return (
        lines.select(F.col(value).alias("value"), deal_reject_reason(value).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def upsert_deals(current: DataFrame, lines: DataFrame, value: str = "value") -> DataFrame:
    """Replace or insert deals from export lines, keyed by id.

    For an id with several incoming lines the greatest line (binary order)
    wins; rows without an id are dropped; deals with no incoming line stay.
    Re-applying the same lines gives the same table.
    """
    incoming = (
        lines.select(F.col(value).alias("line"), *decode_line(F.col(value), DEALS, DEAL_FIELD_SEPARATOR))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*DEAL_COLUMNS), F.col("line")).alias("d"))
        .select(*[F.col("d")[c].alias(c) for c in DEAL_COLUMNS])
    )
    kept = current.select(*DEAL_COLUMNS).join(incoming.select("id"), "id", "left_anti")
    return kept.unionByName(incoming)


def export_lines(deals: DataFrame) -> DataFrame:
    """Deals rows as tab-separated warehouse text lines (column ``line``)."""
    return deals.select(encode_line(DEALS, DEAL_FIELD_SEPARATOR).alias("line"))


def with_coordinates(deals: DataFrame, legacy: bool = False) -> DataFrame:
    """Deals with ``lat`` and ``lon`` columns from the location text."""
    lat, lon = (legacy_coordinates if legacy else coordinates)(F.col("lat_long_array"))
    return deals.withColumn("lat", lat).withColumn("lon", lon)


def coordinate_audit(deals: DataFrame) -> DataFrame:
    """Per outcome (no_array, ok, no_match): deals, and how many the legacy rules
    read completely."""
    lat, lon = coordinates(F.col("lat_long_array"))
    llat, llon = legacy_coordinates(F.col("lat_long_array"))
    outcome = (
        F.when(F.col("lat_long_array").isNull() | (F.size("lat_long_array") == 0), F.lit("no_array"))
        .when(lat.isNotNull() & lon.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("no_match"))
    )
    legacy_ok = F.when(llat.isNotNull() & llon.isNotNull(), 1).otherwise(0)
    return (
        deals.select(outcome.alias("outcome"), legacy_ok.alias("legacy_ok"))
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("deals"),
            F.sum("legacy_ok").cast("bigint").alias("legacy_complete"),
        )
    )


def price_stats(deals: DataFrame) -> DataFrame:
    """Per category as stored: deals, priced deals, mean, min and max avg_price."""
    return deals.groupBy("category").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("avg_price").alias("priced"),
        F.avg("avg_price").alias("mean_price"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
    )


def approx_price_quartiles(deals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: priced deals and approximate 25th, 50th and 75th percentiles.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group;
    its rank error is at most n / ``accuracy``, and it returns actual values.
    """
    q = F.percentile_approx("avg_price", [0.25, 0.5, 0.75], accuracy)
    return (
        deals.filter(F.col("avg_price").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("q"))
        .select(
            "category",
            "priced",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def deal_series(deals: DataFrame) -> DataFrame:
    """Each deal with the lowest id of its series: (id, series_id).

    A series holds all deals connected by cloning, also through a cloned deal that
    is not in the table.  Every deal points to the one it was cloned from, or to
    itself.  Each round doubles the steps that a pointer spans and keeps the lowest
    id on the way, so there are as many rounds as the longest chain has binary
    digits.  The deals of a series all end at the same deal or circle of deals.
    """
    folder = run_dir(deals.sparkSession, "deal_series")
    pairs = deals.select("id", F.coalesce("cloned_from", "id").alias("to"))
    absent = pairs.select(F.col("to").alias("id")).distinct().join(deals.select("id"), "id", "left_anti")
    nodes = pairs.unionByName(absent.withColumn("to", F.col("id")))
    steps = materialize(nodes.withColumn("lowest", F.least("id", "to")), f"{folder}/0")
    for doubling in range(1, steps.count().bit_length() + 1):
        ahead = steps.select(
            F.col("id").alias("to"), F.col("to").alias("next"), F.col("lowest").alias("next_lowest")
        )
        joined = steps.select("id", "to", "lowest").join(ahead, "to").select(
            "id",
            F.col("next").alias("to"),
            F.least("lowest", "next_lowest").alias("lowest"),
            (F.col("next") != F.col("to")).alias("moved"),
        )
        steps = materialize(joined, f"{folder}/{doubling}")
        if steps.filter("moved").isEmpty():
            break
    # The lowest id seen from the end of its pointer names a deal's last deal or circle.
    ends = steps.select(F.col("id").alias("to"), F.col("lowest").alias("end"))
    found = steps.select("id", "to").join(ends, "to").join(deals.select("id"), "id", "left_semi").select("id", "end")
    return found.join(found.groupBy("end").agg(F.min("id").alias("series_id")), "end").select("id", "series_id")
