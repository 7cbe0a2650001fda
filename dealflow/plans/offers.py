"""Jobs that compare deals with each other: shared buyers, places and rivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.coords import coordinates
from dealflow.functions.ratings import is_positive
from dealflow.operators.nearby import nearest_overlapping
from dealflow.operators.ranges import members_in_ranges, utc_seconds
from dealflow.operators.similar import most_similar
from dealflow.session import read_table


def similar_deals(spark: SparkSession, data_dir: str, k: int = 5, busy_from: int = 200) -> DataFrame:
    """For each deal, the k deals that share the largest part of its buyers:
    (deal_id, rank, similar_deal_id, shared_buyers, similarity).

    Buyers are people with a paid or authorized purchase of the deal.
    """
    bought = read_table(spark, data_dir, "purchases").where(is_positive(F.col("aasm_state")))
    pairs = bought.select(F.col("deal_id").alias("item"), F.col("person_id").alias("member"))
    return most_similar(pairs, k, busy_from).select(
        F.col("item").alias("deal_id"),
        "rank",
        F.col("other").alias("similar_deal_id"),
        F.col("shared").alias("shared_buyers"),
        "similarity",
    )


def nearby_deals(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each deal, the k nearest deals on offer at some time with it: (id, rank, neighbour_id, distance_km)."""
    lat, lon = coordinates(F.col("lat_long_array"))
    points = read_table(spark, data_dir, "deals").select(
        "id", lat.alias("lat"), lon.alias("lon"), F.col("offer_starts_at").alias("starts"), F.col("offer_ends_at").alias("ends")
    )
    return nearest_overlapping(points, k)


def deal_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its city's buyers each deal won while it was on offer, and its strongest rival:
    (deal_id, city_buyers, own_buyers, share, rival_id, rival_buyers)."""
    offers = (
        read_table(spark, data_dir, "deals")
        .select(
            F.col("id").cast("long").alias("item"),
            F.col("city_id").cast("long").alias("place"),
            utc_seconds("offer_starts_at").alias("starts"),
            utc_seconds("offer_ends_at").alias("ends"),
        )
        .dropna()
    )
    sales = (
        read_table(spark, data_dir, "purchases")
        .where(is_positive(F.col("aasm_state")))
        .select(
            F.col("deal_id").cast("long").alias("item"),
            F.col("person_id").cast("long").alias("member"),
            F.col("city_id").cast("long").alias("place"),
            utc_seconds("purchase_time").alias("at"),
        )
        .dropna()
    )
    return offers.join(members_in_ranges(offers, sales), offers.columns, "left").select(
        F.col("item").alias("deal_id"),
        F.coalesce("members", F.lit(0)).alias("city_buyers"),
        F.coalesce("own", F.lit(0)).alias("own_buyers"),
        (F.col("own") / F.col("members")).alias("share"),
        F.col("rival").alias("rival_id"),
        F.coalesce("rival_members", F.lit(0)).alias("rival_buyers"),
    )


_BUYERS = "SELECT DISTINCT deal_id, person_id FROM purchases WHERE aasm_state IN ('paid', 'authorized') AND deal_id IS NOT NULL AND person_id IS NOT NULL"

MOST_SHARED_BUYERS_SQL = f"""
WITH b AS ({_BUYERS}),
sizes AS (SELECT deal_id, count(*) AS n FROM b GROUP BY ALL),
pairs AS (
    SELECT x.deal_id AS a, y.deal_id AS b, count(*) AS shared
    FROM b x JOIN b y ON x.person_id = y.person_id AND x.deal_id <> y.deal_id GROUP BY ALL
),
scored AS (
    SELECT a, b, shared, shared / (s.n + t.n - shared)::DOUBLE AS similarity
    FROM pairs JOIN sizes s ON s.deal_id = a JOIN sizes t ON t.deal_id = b
)
SELECT a AS deal_id, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b)::INT AS rank,
    b AS similar_deal_id, shared AS shared_buyers, similarity
FROM scored QUALIFY rank <= 5
"""

_SECONDS = """CASE WHEN regexp_full_match({0}, '\\d{{4}}-\\d\\d-\\d\\d( \\d\\d:\\d\\d:\\d\\d|T\\d\\d:\\d\\d:\\d\\dZ)')
    THEN try_cast(replace(replace({0}, 'T', ' '), 'Z', '') AS TIMESTAMP) END"""

SHARE_OF_CITY_BUYERS_SQL = f"""
WITH o AS (
    SELECT id, city_id, {_SECONDS.format("offer_starts_at")} AS s, {_SECONDS.format("offer_ends_at")} AS e
    FROM deals WHERE city_id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL
),
p AS (
    SELECT city_id, deal_id, person_id, {_SECONDS.format("purchase_time")} AS t FROM purchases
    WHERE aasm_state IN ('paid', 'authorized') AND deal_id IS NOT NULL AND person_id IS NOT NULL
),
m AS (SELECT DISTINCT o.id, deal_id, person_id FROM o JOIN p ON o.city_id = p.city_id AND t BETWEEN s AND e),
d AS (SELECT id, deal_id, count(*) AS n FROM m GROUP BY ALL),
r AS (SELECT id, deal_id, n FROM d WHERE id <> deal_id QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, deal_id) = 1),
c AS (SELECT id, count(DISTINCT person_id) AS n FROM m GROUP BY ALL)
SELECT o.id AS deal_id, coalesce(c.n, 0) AS city_buyers, coalesce(d.n, 0) AS own_buyers,
    coalesce(d.n, 0) / c.n::DOUBLE AS share, r.deal_id AS rival_id, coalesce(r.n, 0) AS rival_buyers
FROM o LEFT JOIN c ON c.id = o.id LEFT JOIN d ON d.id = o.id AND d.deal_id = o.id LEFT JOIN r ON r.id = o.id
"""
