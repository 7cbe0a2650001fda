"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point every smaller neighbour of a node, and the node, at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).where("a != b").distinct()


def connected_groups(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node (``component``) of every ``node`` that the links (a, b) name.

    Each round is written to ``folder``, so a lost executor costs one round.
    Links of a node with itself add the node alone; null ends are ignored.
    """
    links = materialize(links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"), f"{folder}/0")
    alone = links.where("a = b").select("a")
    current, before, step = links.where("a != b").distinct(), None, 0
    while True:
        step += 1
        current = materialize(_small_star(_large_star(current)), f"{folder}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == before:
            break
        before = state
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    rows = current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
    return rows.unionByName(alone.select(F.col("a").alias("node"), F.col("a").alias("component"))).groupBy("node").agg(
        F.min("component").alias("component")
    )
