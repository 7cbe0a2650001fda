"""Generic relational building blocks: top-k per group, splits, latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k in ``rank``.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so each task sends at most k rows per group: a group that holds a
    third of all rows costs no more shuffle than a small one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of every group 1, 2, ... under ``order``, however large a group is.

    Rows are dealt to tasks by ranges of (group, order), so a group may spread over
    many tasks.  Each task numbers its own rows; the counts of the tasks before it are
    added.  ``group`` may be null; equal rows under ``order`` are numbered in any order.
    """
    keys = [F.col(group), *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    placed = materialize(placed, f"{run_dir(df.sparkSession, 'ranks')}/placed")
    # The upper bits of a place are the task's number.
    task = F.shiftright("_place", 33)
    parts = placed.groupBy(group, task.alias("_task")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_task")) - F.col("_n")
    starts = parts.select(F.col(group).alias("_group"), "_task", (before + 1 - F.col("_first")).alias("_shift"))
    return (
        placed.join(starts, (task == F.col("_task")) & F.col(group).eqNullSafe(F.col("_group")))
        .withColumn(rank, (F.col("_place") + F.col("_shift")).cast("int"))
        .select(*df.columns, rank)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k (a take-ordered of k rows per task)."""
    return df.orderBy(*order).limit(k).withColumn(
        rank, F.row_number().over(Window.orderBy(*order))
    )


def unit_hash(seed: int, *cols: Column) -> Column:
    """A pseudo-random number in [0, 1) that depends only on the values and seed.

    It does not depend on row order or partitioning, so a split made with it is
    the same on every run and every cluster size.
    """
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a table read from files with probability ``fraction``.

    The draw is a hash of the seed, the row's file name and its place in the file,
    so the sample is the same however the files are split into tasks.
    """
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    return df.filter(unit_hash(seed, *place) < fraction)


def hash_split(
    df: DataFrame,
    key: Sequence[str],
    weights: Sequence[tuple[str, float]],
    seed: int = 0,
    column: str = "part",
) -> DataFrame:
    """Label each row with a part chosen by a hash of its key columns and seed.

    All rows that share a key land in the same part.  ``weights`` lists
    ``(name, share)`` pairs whose shares add up to 1.
    """
    u = unit_hash(seed, *[F.col(c) for c in key])
    bound = 0.0
    expr = None
    for name, share in weights[:-1]:
        bound += share
        expr = (F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name)))
    last = F.lit(weights[-1][0])
    return df.withColumn(column, last if expr is None else expr.otherwise(last))


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` tuple.

    ``order`` fields compare left to right with null lowest.  Every task keeps only
    its own first row of a key before the shuffle.
    """
    greatest_first = [c.desc_nulls_last() for c in order]
    return top_k_per_group(df.filter(F.col(key).isNotNull()), [key], greatest_first, 1, "_place").drop("_place")


def text_tiebreak(df: DataFrame) -> list[Column]:
    """Every column as text, in column order, for a final deterministic tie-break."""
    return [F.col(name) if kind == "string" else F.col(name).cast("string") for name, kind in df.dtypes]
