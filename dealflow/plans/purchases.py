"""Jobs over the purchases fact table and its join to deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.functions.ratings import is_positive, positive_flag
from dealflow.operators import purchases as ops
from dealflow.operators.deals import deal_series
from dealflow.operators.relational import hash_split, rank_within_groups, sample_rows, top_k_per_group
from dealflow.session import read_table

PURCHASES = "purchases"
DEALS = "deals"

# Shares of distinct (user, deal) pairs in the train / validation / test parts.
SPLIT_WEIGHTS = (("train", 0.6), ("validation", 0.2), ("test", 0.2))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases table of ``data_dir``."""
    return read_table(spark, data_dir, PURCHASES)


def purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit 0/1 ratings (user_id, deal_id, rating), one per purchase row."""
    return ops.ratings(purchases(spark, data_dir))


def deal_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal: purchases, positive purchases and distinct buyers."""
    return ops.activity(purchases(spark, data_dir), ["deal_id"], "person_id", "buyers")


def buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: purchases, positive purchases and distinct deals."""
    return ops.activity(purchases(spark, data_dir), ["person_id"], "deal_id", "deals")


def daily_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day as stored: purchases, positive purchases and distinct buyers."""
    return ops.activity(purchases(spark, data_dir), ["purchase_day"], "person_id", "buyers")


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and deal country: purchases and revenue in dollars."""
    return purchases(spark, data_dir).groupBy("purchase_month", "deal_country_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("revenue_at_offer_end_usd").alias("revenue_usd"),
    )


def category_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal category: purchases, positive purchases and buyers (inner join).

    Purchases are first reduced to one row per (deal, buyer) with its counts,
    so the join carries distinct pairs instead of every purchase row (a buyer
    who buys one deal often costs one row).  Counts stay exact because they are
    summed, and buyers stay exact because they are counted distinct after the
    join.  ``deals`` is the dimension: Catalyst broadcasts it only when its
    measured size is under the broadcast limit and otherwise shuffles both
    sides; AQE splits a skewed partition of a hot deal.
    """
    deals = read_table(spark, data_dir, DEALS).select(F.col("id").alias("deal_id"), "category")
    pairs = (
        purchases(spark, data_dir)
        .filter(F.col("deal_id").isNotNull())
        .groupBy("deal_id", "person_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(positive_flag(F.col("aasm_state"))).alias("pos"),
        )
    )
    return (
        pairs.join(deals, "deal_id")
        .groupBy("category")
        .agg(
            F.sum("n").cast("bigint").alias("purchases"),
            F.sum("pos").cast("bigint").alias("positive"),
            F.countDistinct("person_id").alias("buyers"),
        )
    )


def top_deals_per_city(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per city: the k deals with the most positive purchases, ties by lower deal id."""
    positive = (
        purchases(spark, data_dir)
        .filter(F.col("city_id").isNotNull() & F.col("deal_id").isNotNull() & is_positive(F.col("aasm_state")))
        .groupBy("city_id", "deal_id")
        .agg(F.count(F.lit(1)).alias("positive"))
    )
    return top_k_per_group(
        positive, ["city_id"], [F.col("positive").desc(), F.col("deal_id").asc()], k
    ).withColumn("rank", F.col("rank").cast("int"))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers who bought the same deal, positively, on two or more purchase days:
    (person_id, deal_id, days, first_day, last_day)."""
    positive = purchases(spark, data_dir).filter(
        F.col("person_id").isNotNull() & F.col("deal_id").isNotNull() & is_positive(F.col("aasm_state"))
    )
    return (
        positive.select("person_id", "deal_id", "purchase_day")
        .distinct()
        .groupBy("person_id", "deal_id")
        .agg(
            F.count("purchase_day").alias("days"),
            F.min("purchase_day").alias("first_day"),
            F.max("purchase_day").alias("last_day"),
        )
        .filter(F.col("days") >= 2)
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers of each first-purchase month buy in each later month:
    (cohort_month, purchase_month, buyers, cohort_size, retention)."""
    positive = purchases(spark, data_dir).filter(F.col("person_id").isNotNull() & is_positive(F.col("aasm_state")))
    counts = (
        positive.select("person_id", "purchase_month")
        .distinct()
        .withColumn("cohort_month", F.min("purchase_month").over(Window.partitionBy("person_id")))
        .groupBy("cohort_month", "purchase_month")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    # Every buyer of a cohort has a row in its first month.
    first = F.when(F.col("purchase_month") == F.col("cohort_month"), F.col("buyers"))
    return counts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).withColumn(
        "retention", F.col("buyers") / F.col("cohort_size")
    )


def merchant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by revenue in dollars within each month:
    (merchant_id, purchase_month, positive, revenue_usd, rank).

    Purchases are summed per deal and month before they meet the deals, so a deal
    that sells very often is a few rows in the join.  A month's merchants are ranked
    by many tasks.
    """
    merchants = read_table(spark, data_dir, DEALS).select(F.col("id").alias("deal_id"), "merchant_id")
    by_deal = (
        purchases(spark, data_dir)
        .filter(F.col("deal_id").isNotNull())
        .groupBy("deal_id", "purchase_month")
        .agg(F.sum(positive_flag(F.col("aasm_state"))).alias("n"), F.sum("revenue_at_offer_end_usd").alias("usd"))
    )
    totals = (
        by_deal.join(merchants, "deal_id")
        .groupBy("merchant_id", "purchase_month")
        .agg(F.sum("n").alias("positive"), F.sum("usd").alias("revenue_usd"))
    )
    order = [F.round("revenue_usd", 2).desc_nulls_last(), F.col("merchant_id").asc_nulls_last()]
    return rank_within_groups(totals, "purchase_month", order)


def deal_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deal with purchases: the shares of its purchase records that are positive
    and refunded."""
    titles = read_table(spark, data_dir, DEALS).select(F.col("id").alias("deal_id"), "short_title")
    counts = (
        purchases(spark, data_dir)
        .filter(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum(positive_flag(F.col("aasm_state"))).alias("positive"),
            F.count(F.when(F.col("aasm_state") == "refunded", 1)).alias("refunded"),
        )
    )
    return counts.join(titles, "deal_id").select(
        "deal_id",
        "short_title",
        "purchases",
        "positive",
        "refunded",
        (F.col("positive") / F.col("purchases")).alias("conversion"),
        (F.col("refunded") / F.col("purchases")).alias("refund_share"),
    )


def deal_series_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each offer over all its reruns; ``series_id`` is the lowest deal id
    of the deals connected by cloning."""
    series = deal_series(read_table(spark, data_dir, DEALS))
    by_buyer = (
        purchases(spark, data_dir)
        .groupBy(F.col("deal_id").alias("id"), "person_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(positive_flag(F.col("aasm_state"))).alias("pos"),
            F.sum("revenue_at_offer_end_usd").alias("usd"),
        )
    )
    sales = (
        by_buyer.join(series, "id")
        .groupBy("series_id", "person_id")
        .agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"), F.sum("usd").alias("usd"))
        .groupBy("series_id")
        .agg(
            F.sum("n").alias("purchases"),
            F.sum("pos").alias("positive"),
            F.count("person_id").alias("buyers"),
            F.sum("usd").alias("revenue_usd"),
        )
    )
    sizes = series.groupBy("series_id").agg(F.count(F.lit(1)).alias("deals"))
    return sizes.join(sales, "series_id", "left").fillna(0, ["purchases", "positive", "buyers"])


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases without exact repeated rows."""
    return ops.dedup(purchases(spark, data_dir))


def purchase_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per purchase id."""
    return ops.latest_state(purchases(spark, data_dir))


def rating_sample(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 4) -> DataFrame:
    """A seeded Bernoulli sample of the ratings, each row kept with ``fraction``."""
    rated = purchases(spark, data_dir).filter("person_id IS NOT NULL AND deal_id IS NOT NULL")
    return ops.ratings(sample_rows(rated, fraction, seed))


def rating_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Ratings labelled train / validation / test by a hash of (user, deal, seed)."""
    return hash_split(purchase_ratings(spark, data_dir), ["user_id", "deal_id"], SPLIT_WEIGHTS, seed)


def approx_distinct_buyers_per_deal(spark: SparkSession, data_dir: str, log_size: int = 13) -> DataFrame:
    """Per deal: estimated distinct buyers, from one HyperLogLog sketch per deal.

    Each task merges sketches instead of shipping (deal, buyer) pairs, so a deal
    bought by a third of all buyers costs one sketch per task.  A sketch of few
    buyers is small, and one of many has ``2 ** log_size`` buckets.
    """
    return (
        purchases(spark, data_dir)
        .filter(F.col("deal_id").isNotNull())
        .groupBy("deal_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", log_size)).alias("buyers_est"))
    )


# Reference SQL (DuckDB).
_POSITIVE = "(aasm_state IN ('paid', 'authorized'))"

PURCHASE_RATINGS_SQL = f"""
SELECT person_id::INTEGER AS user_id, deal_id::INTEGER AS deal_id,
       CASE WHEN {_POSITIVE} THEN 1.0 ELSE 0.0 END::DOUBLE AS rating
FROM purchases WHERE person_id IS NOT NULL AND deal_id IS NOT NULL
"""


def _activity_sql(key: str, distinct_of: str, name: str, source: str = "purchases") -> str:
    return f"""
SELECT {key}, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE {_POSITIVE})::BIGINT AS positive,
       count(DISTINCT {distinct_of})::BIGINT AS {name}
FROM {source} GROUP BY {key}
"""


DEAL_PURCHASE_COUNTS_SQL = _activity_sql("deal_id", "person_id", "buyers")
BUYER_ACTIVITY_SQL = _activity_sql("person_id", "deal_id", "deals")
DAILY_PURCHASE_COUNTS_SQL = _activity_sql("purchase_day", "person_id", "buyers")
CATEGORY_PURCHASE_SUMMARY_SQL = _activity_sql(
    "category", "person_id", "buyers",
    "(SELECT p.*, d.category FROM purchases p JOIN deals d ON p.deal_id = d.id)",
)

MONTHLY_REVENUE_BY_COUNTRY_SQL = """
SELECT purchase_month, deal_country_id, count(*)::BIGINT AS purchases,
       sum(revenue_at_offer_end_usd)::DOUBLE AS revenue_usd
FROM purchases GROUP BY purchase_month, deal_country_id
"""

TOP_5_DEALS_PER_CITY_SQL = f"""
WITH c AS (
  SELECT city_id, deal_id, count(*)::BIGINT AS positive FROM purchases
  WHERE city_id IS NOT NULL AND deal_id IS NOT NULL AND {_POSITIVE}
  GROUP BY city_id, deal_id)
SELECT city_id, deal_id, positive, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY positive DESC, deal_id) AS rank FROM c)
WHERE rank <= 5
"""

REPEAT_BUYERS_SQL = f"""
SELECT person_id, deal_id, count(DISTINCT purchase_day)::BIGINT AS days,
       min(purchase_day) AS first_day, max(purchase_day) AS last_day
FROM purchases
WHERE person_id IS NOT NULL AND deal_id IS NOT NULL AND {_POSITIVE}
GROUP BY person_id, deal_id HAVING count(DISTINCT purchase_day) >= 2
"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT person_id, purchase_month FROM purchases WHERE person_id IS NOT NULL AND {_POSITIVE}),
f AS (SELECT person_id, min(purchase_month) AS cohort_month FROM m GROUP BY person_id),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM f GROUP BY cohort_month)
SELECT cohort_month, purchase_month, count(*)::BIGINT AS buyers, cohort_size, count(*) / cohort_size AS retention
FROM m JOIN f USING (person_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, purchase_month, cohort_size
"""

MERCHANT_REVENUE_SQL = f"""
WITH t AS (
  SELECT d.merchant_id, p.purchase_month, count(*) FILTER (WHERE p.{_POSITIVE[1:-1]})::BIGINT AS positive,
         sum(p.revenue_at_offer_end_usd)::DOUBLE AS revenue_usd
  FROM purchases p JOIN deals d ON p.deal_id = d.id GROUP BY d.merchant_id, p.purchase_month)
SELECT *, row_number() OVER (
  PARTITION BY purchase_month
  ORDER BY round(revenue_usd, 2) DESC NULLS LAST, merchant_id NULLS LAST)::INTEGER AS rank
FROM t
"""

DEAL_CONVERSION_SQL = f"""
SELECT *, positive / purchases AS conversion, refunded / purchases AS refund_share FROM (
  SELECT d.id AS deal_id, d.short_title, count(*)::BIGINT AS purchases,
         count(*) FILTER (WHERE p.{_POSITIVE[1:-1]})::BIGINT AS positive,
         count(*) FILTER (WHERE p.aasm_state = 'refunded')::BIGINT AS refunded
  FROM purchases p JOIN deals d ON p.deal_id = d.id GROUP BY d.id, d.short_title)
"""

DEAL_SERIES_SALES_SQL = f"""
WITH RECURSIVE links AS (
  SELECT id AS a, cloned_from AS b FROM deals WHERE cloned_from IS NOT NULL
  UNION SELECT cloned_from, id FROM deals WHERE cloned_from IS NOT NULL),
reach AS (
  SELECT id, id AS other FROM deals
  UNION SELECT reach.id, links.b FROM reach JOIN links ON reach.other = links.a),
series AS (SELECT r.id, min(r.other) AS series_id FROM reach r JOIN deals d ON r.other = d.id GROUP BY r.id)
SELECT series_id, count(DISTINCT s.id)::BIGINT AS deals, count(p.deal_id)::BIGINT AS purchases,
       count(*) FILTER (WHERE {_POSITIVE})::BIGINT AS positive, count(DISTINCT person_id)::BIGINT AS buyers,
       sum(revenue_at_offer_end_usd)::DOUBLE AS revenue_usd
FROM series s LEFT JOIN purchases p ON p.deal_id = s.id GROUP BY series_id
"""

DISTINCT_PURCHASES_SQL = "SELECT DISTINCT * FROM purchases"

LATEST_PURCHASE_STATE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY charged_at DESC NULLS LAST, aasm_state DESC NULLS LAST,
             {", ".join(f"{c}::VARCHAR DESC NULLS LAST" for c in ops.PURCHASE_COLUMNS)}) AS rn
  FROM purchases WHERE purchase_id IS NOT NULL)
WHERE rn = 1
"""

DEAL_DAILY_COUNTS_SQL = f"""
SELECT deal_id, purchase_day, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE {_POSITIVE})::BIGINT AS positive
FROM purchases GROUP BY deal_id, purchase_day
"""
