"""Euclidean k-means for many groups and many runs in the same passes.

MLlib's ``KMeans`` fits one dataset per call.  The deal jobs need the best of
several seeded runs, and one job needs a separate fit for every category, so
Lloyd's algorithm is written here as DataFrame passes that serve every
(group, run) pair at once:

* points are written once to the shared folder with a stable row id, then
  cached; every pass reads them in parallel;
* seeding is k-means++: the first centre of a run is a uniformly drawn point,
  each further centre a point drawn with probability proportional to its
  squared distance to the nearest chosen centre (a weighted draw done as a
  ``max_by`` over ``ln(u) / weight``, so no group is ever collected);
* each iteration attaches the centres of the point's group (a table of
  groups x runs x k rows, which Catalyst broadcasts only when its measured
  size allows), finds the nearest centre of every run with higher-order array
  functions, and averages the points per (group, run, cluster) with a
  partial-then-final aggregation, so a group holding a third of all points is
  summed inside each task before any shuffle;
* a cluster that loses all its points keeps its centre; iterations stop when
  no centre moves more than ``tol`` or after ``max_iter``;
* the centres of an iteration are cached, and written to the shared folder
  every few iterations, so a lost executor recomputes at most a few steps;
* the run with the lowest cost (sum of squared distances) wins per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from dealflow.operators.relational import unit_hash
from dealflow.session import materialize, run_dir

GROUP = "_group"


@dataclass
class KMeansModel:
    """Best centres per group: (*group, cluster, *features, cost); cluster 0..k-1
    numbered in ascending feature order."""

    centers: DataFrame
    group: list[str]
    features: list[str]
    k: int


def _sq_dist(point: Sequence[Column], center: Column, features: Sequence[str]) -> Column:
    total = None
    for p, name in zip(point, features):
        d = (p - center[name]) * (p - center[name])
        total = d if total is None else total + d
    return total


def _point_cols(features: Sequence[str]) -> list[Column]:
    return [F.col(f) for f in features]


def _centres_by_group(centres: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per group: its centres as an array sorted by (run, cluster)."""
    return centres.groupBy(GROUP).agg(
        F.array_sort(F.collect_list(F.struct("run", "cluster", *features))).alias("cs")
    )


def _nearest_per_run(points: DataFrame, centres: DataFrame, features: Sequence[str], runs: int, k: int) -> DataFrame:
    """For every point and run: the nearest centre (ties to the lower cluster)
    and the squared distance to it.  Rows: (group, pid, run, cluster, d2, *features)."""
    gathered = _centres_by_group(centres, features)
    if isinstance(points.schema[GROUP].dataType, T.StructType):
        joined = points.join(gathered, GROUP)
    else:
        # Without groups the centres are one array: a scalar subquery, no join.
        joined = points.withColumn("cs", gathered.select("cs").scalar())
    pt = _point_cols(features)
    dists = F.transform(
        "cs", lambda c: F.struct(_sq_dist(pt, c, features).alias("d2"), c["cluster"].alias("cluster"))
    )
    best = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.struct(r.alias("run"), F.array_min(F.slice(dists, r * k + 1, F.lit(k))).alias("b")),
    )
    return joined.select(GROUP, "pid", *features, F.explode(best).alias("x")).select(
        GROUP,
        "pid",
        F.col("x.run").alias("run"),
        F.col("x.b.cluster").alias("cluster"),
        F.col("x.b.d2").alias("d2"),
        *features,
    )


def _seed(points: DataFrame, features: Sequence[str], runs: int, k: int, seed: int) -> DataFrame:
    """k-means++ starting centres for every (group, run); groups with fewer than
    ``k`` distinct points get none."""
    per_run = points.select(
        GROUP, "pid", *features, F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    )
    first = (
        per_run.groupBy(GROUP, "run")
        .agg(*[F.min_by(f, unit_hash(seed, F.col("run"), F.col("pid"))).alias(f) for f in features])
        .select(GROUP, "run", F.lit(0).alias("cluster"), *features)
    )
    centres = materialize(first, run_dir(points.sparkSession, "kmeans_seed"))
    for j in range(1, k):
        # A uniform draw per (run, point) with its own hash seed for each centre
        # number, kept away from 0 for the logarithm.
        draw_seed = seed * 7919 + j
        u = F.greatest(unit_hash(draw_seed, F.col("run"), F.col("pid")), F.lit(1e-300))
        draw = (
            _nearest_per_run(points, centres, features, runs, j)
            .filter(F.col("d2") > 0)
            .groupBy(GROUP, "run")
            .agg(*[F.max_by(f, F.log(u) / F.col("d2")).alias(f) for f in features])
            .select(GROUP, "run", F.lit(j).alias("cluster"), *features)
        )
        draw = materialize(draw, run_dir(points.sparkSession, "kmeans_seed"))
        # A group without a further point away from its centres has too few.
        complete = centres.join(draw.select(GROUP, "run"), [GROUP, "run"], "left_semi")
        centres = materialize(complete.unionByName(draw), run_dir(points.sparkSession, "kmeans_seed"))
    return centres


def _iterate(points: DataFrame, centres: DataFrame, features: Sequence[str], runs: int, k: int) -> DataFrame:
    """One Lloyd step for every (group, run): new centres, how far each moved,
    and ``d2`` = the squared distances of its points to the old centre."""
    stats = (
        _nearest_per_run(points, centres, features, runs, k)
        .groupBy(GROUP, "run", "cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("d2").alias("d2"),
            *[F.sum(f).alias(f"s_{f}") for f in features],
        )
    )
    old = centres.select(GROUP, "run", "cluster", *[F.col(f).alias(f"o_{f}") for f in features])
    moved = old.join(stats, [GROUP, "run", "cluster"], "left")
    new_cols = [
        F.coalesce(F.col(f"s_{f}") / F.col("n"), F.col(f"o_{f}")).alias(f) for f in features
    ]
    shift = None
    for f in features:
        d = (F.coalesce(F.col(f"s_{f}") / F.col("n"), F.col(f"o_{f}")) - F.col(f"o_{f}")) ** 2
        shift = d if shift is None else shift + d
    return moved.select(
        GROUP, "run", "cluster", *new_cols, shift.alias("shift"), F.coalesce(F.col("d2"), F.lit(0.0)).alias("d2")
    )


def kmeans(
    points: DataFrame,
    features: Sequence[str],
    group: Sequence[str] = (),
    k: int = 2,
    max_iter: int = 20,
    runs: int = 10,
    seed: int = 42,
    tol: float = 1e-9,
    save_every: int = 5,
) -> KMeansModel:
    """Fit k-means on ``features`` (numeric columns) separately for every
    ``group``; the lowest-cost of ``runs`` seeded runs wins per group.

    Rows with a null feature are left out; groups with fewer than ``k``
    distinct points are skipped.  Each iteration's centres are cached by the
    job that measures how far they moved, and written to the shared folder
    every ``save_every`` iterations, which bounds the lineage.
    """
    spark = points.sparkSession
    features = list(features)
    group = list(group)
    base = run_dir(spark, "kmeans")
    gkey = F.struct(*[F.col(g) for g in group]) if group else F.lit(0)
    valid = points.select(
        gkey.alias(GROUP), *[F.col(f).cast("double").alias(f) for f in features]
    ).filter(" AND ".join(f"`{f}` IS NOT NULL" for f in features))
    pts = materialize(
        valid.withColumn("pid", F.monotonically_increasing_id()), f"{base}/points"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    cached: list[DataFrame] = []
    converged = False
    try:
        centres = _seed(pts, features, runs, k, seed)
        for step in range(1, max_iter + 1):
            new = _iterate(pts, centres, features, runs, k)
            if step % save_every == 0:
                new = materialize(new, f"{base}/iter={step}")
                for df in cached:
                    df.unpersist()
                cached.clear()
            else:
                new = new.persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(new)
            biggest = new.agg(F.max("shift")).first()[0] or 0.0
            centres = new.drop("shift", "d2")
            converged = biggest <= tol * tol
            if converged:
                break
        if converged:
            # No centre moved, so the last step measured the distances to the
            # final centres already.
            cost = new.groupBy(GROUP, "run").agg(F.sum("d2").alias("cost"))
        else:
            cost = (
                _nearest_per_run(pts, centres, features, runs, k)
                .groupBy(GROUP, "run")
                .agg(F.sum("d2").alias("cost"))
            )
        best = cost.groupBy(GROUP).agg(
            F.min_by(F.col("run"), F.struct("cost", "run")).alias("run"), F.min("cost").alias("cost")
        )
        chosen = centres.join(best, [GROUP, "run"]).withColumn(
            "cluster",
            (F.row_number().over(_order_within_group(features)) - 1).cast("int"),
        )
        out = materialize(chosen.select(GROUP, "cluster", *features, "cost"), f"{base}/centers")
    finally:
        for df in cached:
            df.unpersist()
        pts.unpersist()
    return KMeansModel(_ungroup(out, group), group, features, k)


def _order_within_group(features: Sequence[str]):
    return Window.partitionBy(GROUP).orderBy(*[F.col(f).asc() for f in features])


def _ungroup(df: DataFrame, group: Sequence[str]) -> DataFrame:
    cols = [F.col(GROUP)[g].alias(g) for g in group]
    return df.select(*cols, *[c for c in df.columns if c != GROUP])


def assign(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Each point with its nearest centre of the model (ties to the lower cluster)
    and the Euclidean distance to it; points of skipped groups are left out."""
    features, group = model.features, model.group
    gathered = F.array_sort(F.collect_list(F.struct(*features, "cluster"))).alias("cs")
    if group:
        joined = points.join(model.centers.groupBy(*group).agg(gathered), group)
    else:
        # Without groups the centres are one array of k points: a scalar subquery.
        joined = points.withColumn("cs", model.centers.agg(gathered).scalar())
    pt = [F.col(f).cast("double") for f in features]
    best = F.array_min(
        F.transform("cs", lambda c: F.struct(_sq_dist(pt, c, features).alias("d2"), c["cluster"].alias("cluster")))
    )
    return joined.withColumn("_b", best).select(
        *[c for c in points.columns],
        F.col("_b.cluster").alias("cluster"),
        F.sqrt(F.col("_b.d2")).alias("distance"),
    )


def centers_with_counts(points: DataFrame, model: KMeansModel) -> DataFrame:
    """Centres with ``points`` = how many points are nearest to each."""
    counts = (
        assign(points.select(*model.group, *model.features), model)
        .groupBy(*model.group, "cluster")
        .agg(F.count(F.lit(1)).alias("points"))
    )
    return model.centers.join(counts, [*model.group, "cluster"], "left").select(
        *model.group,
        "cluster",
        *model.features,
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
    )
