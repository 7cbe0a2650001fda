"""Distinct buyers for any mix of country, category and month, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.session import read_table, run_dir

WAYS = {"by_country": "deal_country_id", "by_category": "category", "by_month": "purchase_month"}
# The standard error of sketches with 2**12 registers is 1.6%.
SKETCH_BITS = 12


def store_days(purchases: DataFrame, deals: DataFrame, folder: str) -> None:
    """Summarise every purchase day found in ``purchases`` and keep it in ``folder``.

    A day's summary has, for each country, category and month, the number of
    purchases and a mergeable sketch of their buyers.  Days that were stored before
    are replaced, other days are neither read nor changed.
    """
    categories = deals.select(F.col("id").alias("deal_id"), "category")
    groups = ["purchase_day", *WAYS.values()]
    # Buyers who buy much are one row for each day and deal.
    once = purchases.where("deal_id IS NOT NULL").groupBy(
        "purchase_day", "deal_country_id", "purchase_month", "deal_id", "person_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    summary = once.join(categories, "deal_id").groupBy(*groups).agg(
        F.sum("n").alias("purchases"), F.hll_sketch_agg("person_id", SKETCH_BITS).alias("buyers")
    )
    (
        summary.repartition("purchase_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("purchase_day")
        .parquet(folder)
    )


def reach(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and estimated distinct buyers by each subset of country, category and month:
    (by_country, by_category, by_month, deal_country_id, category, purchase_month, purchases, buyers_est).

    Only the stored summaries are read.
    """
    grouped = spark.read.parquet(folder).cube(*WAYS.values()).agg(
        *((F.grouping(column) == 0).alias(way) for way, column in WAYS.items()),
        F.sum("purchases").alias("purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_est"),
    )
    return grouped.select(*WAYS, *WAYS.values(), "purchases", "buyers_est")


def buyer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of every purchase day and report the buyers reached from them."""
    folder = f"{run_dir(spark, 'buyer_reach')}/days"
    store_days(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "deals"), folder)
    return reach(spark, folder)


EXACT_REACH_SQL = """
SELECT grouping(deal_country_id) = 0 AS by_country, grouping(category) = 0 AS by_category, grouping(purchase_month) = 0 AS by_month,
  deal_country_id, category, purchase_month, count(*) AS purchases, count(DISTINCT person_id) AS buyers
FROM purchases JOIN deals ON deal_id = id GROUP BY CUBE (deal_country_id, category, purchase_month)
"""
