"""Geographic clustering of deals and purchases, and the published centres table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.coords import center_text
from dealflow.operators import clustering
from dealflow.operators.deals import with_coordinates
from dealflow.schemas import KMEANS_CATEGORY
from dealflow.session import read_table, utc_now
from dealflow.sources import tables

# Settings of the published clustering job.
JOB_ID = 23
CATEGORY = "Beauty/Health"
CLUSTERS = 2
MAX_ITERATIONS = 20
RUNS = 10
DEFAULT_AUTHOR = "dealflow"
RESULT_TABLE = "kmeans_category"


def _deals(spark: SparkSession, data_dir: str | None, source_table: str | None) -> DataFrame:
    return read_table(spark, data_dir, "deals") if data_dir and not source_table else spark.table(source_table or "deals")


def category_points(deals: DataFrame, category: str = CATEGORY, legacy: bool = False) -> DataFrame:
    """Deals of one category (exact text) with readable coordinates: (id, lat, lon)."""
    chosen = deals.filter((F.col("category") == category) & F.col("lat_long_array").isNotNull())
    return (
        with_coordinates(chosen.select("id", "lat_long_array"), legacy=legacy)
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("id", "lat", "lon")
    )


def fit_category(points: DataFrame, seed: int = 42) -> clustering.KMeansModel:
    """k-means of the published job: k = 2, 20 iterations, best of 10 runs."""
    return clustering.kmeans(
        points, ["lat", "lon"], k=CLUSTERS, max_iter=MAX_ITERATIONS, runs=RUNS, seed=seed
    )


def centres_table_rows(model: clustering.KMeansModel, created_at: dt.datetime, created_by: str) -> DataFrame:
    """The centres as rows of the published table."""
    rows = model.centers.select(
        F.lit(JOB_ID).cast("int").alias("job_id"),
        center_text(F.col("lat"), F.col("lon")).alias("cluster_centers"),
        F.lit(RUNS).cast("int").alias("number_of_runs"),
        F.lit(MAX_ITERATIONS).cast("int").alias("max_iterations"),
        F.lit(CLUSTERS).cast("int").alias("clusters"),
    )
    return tables.with_audit_columns(rows, created_at, created_by).to(KMEANS_CATEGORY)


def geo_cluster_job(
    spark: SparkSession,
    data_dir: str | None = None,
    source_table: str | None = None,
    table: str = RESULT_TABLE,
    created_at: dt.datetime | None = None,
    created_by: str = DEFAULT_AUTHOR,
    legacy: bool = False,
) -> DataFrame:
    """Find two geographic centres of Beauty/Health deals and publish them.

    Points are the deals of the category with a readable first location; the
    centres replace the content of ``table`` (default ``kmeans_category``)
    once they are computed.  Prints the centres and the number of points.
    Deals come from the catalog table ``source_table`` (``deals`` without a
    ``data_dir``).  ``legacy`` reads coordinates with the legacy matching rules.
    """
    points = category_points(_deals(spark, data_dir, source_table), legacy=legacy)
    model = fit_category(points)
    rows = centres_table_rows(model, created_at or utc_now(), created_by)
    published = tables.publish(rows, table)
    centres = [(r["lat"], r["lon"]) for r in model.centers.orderBy("cluster").collect()]
    print(f"Total points: {points.count()}")
    print(f"Centers: {centres}")
    return published


def geo_cluster_legacy(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """``geo_cluster_job`` with the legacy coordinate matching rules."""
    return geo_cluster_job(spark, data_dir, legacy=True, **options)


def deal_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Beauty/Health deal with its nearest centre (0 or 1) and the distance."""
    points = category_points(read_table(spark, data_dir, "deals"))
    model = fit_category(points)
    return clustering.assign(points, model).select("id", "lat", "lon", "cluster", "distance")


def kmeans_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two centres for every deal category with at least two distinct points."""
    deals = read_table(spark, data_dir, "deals").filter(F.col("category").isNotNull())
    points = with_coordinates(deals.select("category", "lat_long_array")).select("category", "lat", "lon")
    model = clustering.kmeans(
        points, ["lat", "lon"], group=["category"], k=CLUSTERS, max_iter=MAX_ITERATIONS, runs=RUNS
    )
    return clustering.centers_with_counts(points.filter("lat IS NOT NULL AND lon IS NOT NULL"), model)


def purchase_geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two centres of the purchases of Beauty/Health deals, one point per purchase."""
    deals = read_table(spark, data_dir, "deals").filter(F.col("category") == CATEGORY).select(
        F.col("id").alias("deal_id")
    )
    points = (
        read_table(spark, data_dir, "purchases")
        .select("deal_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
        .join(deals, "deal_id", "left_semi")
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select("lat", "lon")
    )
    model = fit_category(points)
    return clustering.centers_with_counts(points, model).select("cluster", "lat", "lon", "points")
