"""Items that share the largest part of their members, such as deals their buyers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.relational import top_k_per_group
from dealflow.session import materialize, run_dir

# Rows of a busy member are dealt over at least this many tasks.
SPREAD = 16
# Pairs that one task makes of its members' items, so that its memory does not grow with the input.
TASK_PAIRS = 1_000_000
SIGNATURE = ["size", "n_busy", "mark", "mark2"]


def _tasks(pairs: float | None) -> int:
    return max(1, math.ceil((pairs or 0) / TASK_PAIRS))


def _quiet_pairs(quiet: DataFrame) -> DataFrame:
    """Pairs of items (a < b) with the number of quiet members that they share."""
    d = F.col("count")
    made = quiet.groupBy("member").count().agg(F.sum(d * (d - 1) / 2)).first()[0]
    # A stated number of tasks holds however few bytes the members take before they are paired.
    dealt = quiet.repartition(_tasks(made), "member")
    left, right = (dealt.select("member", F.col("item").alias(side)) for side in ("a", "b"))
    return left.join(right, "member").where("a < b").groupBy("a", "b").agg(F.count("*").alias("quiet"))


def _with_busy_members(pairs: DataFrame, profiles: DataFrame, busy: DataFrame) -> DataFrame:
    """Pairs with all members that they share: (a, b, a_size, b_size, shared).

    The busy members of the item with fewer of them are looked up in the other item.
    """
    sizes = {side: profiles.select(F.col("item").alias(side), F.col("size").alias(f"{side}_size"), F.col("n_busy").alias(f"{side}_busy")) for side in "ab"}
    tasks = _tasks(pairs.count())
    known = pairs.join(sizes["a"], "a").join(sizes["b"], "b")
    fewer = F.col("a_busy") <= F.col("b_busy")
    looked_up = (
        known.where("a_busy > 0 AND b_busy > 0")
        .select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("item"), F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"))
        .join(busy, "item")
        .join(busy.withColumnRenamed("item", "other"), ["other", "member"])
        .repartition(tasks, "a", "b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("more"))
    )
    shared = F.col("quiet") + F.coalesce("more", F.lit(0))
    return known.repartition(tasks, "a", "b").join(looked_up, ["a", "b"], "left").select("a", "b", "a_size", "b_size", shared.alias("shared"))


def _by_busy_members(profiles: DataFrame, busy: DataFrame, wanted: DataFrame, k: int, folder: str) -> DataFrame:
    """For the ``wanted`` items, the best partners by busy members alone: (item, other, shared, similarity).

    Items with the same busy members and size have the same partners, so one of
    them searches and is searched for all; k + 1 items of a group are enough.
    """
    grouped = profiles.where("n_busy > 0").withColumn("head", F.min("item").over(Window.partitionBy(*SIGNATURE)))
    heads = grouped.where("item = head").select("head", "size")
    rows = materialize(busy.withColumnRenamed("item", "head").join(heads, "head"), f"{folder}/heads")
    asking = grouped.join(wanted, "item", "left_semi").select("head").distinct()
    searching = materialize(rows.join(asking, "head", "left_semi"), f"{folder}/searching")
    made = F.col("searching") * F.col("near")
    most, total = (
        searching.groupBy("member")
        .agg(F.count("*").alias("searching"))
        .join(rows.groupBy("member").agg(F.count("*").alias("near")), "member")
        .agg(F.max(made), F.sum(made))
        .first()
    )
    parts, tasks = max(SPREAD, _tasks(most)), _tasks(total)
    part = F.pmod(F.xxhash64("head"), F.lit(parts)).cast("int")
    found = (
        searching.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .repartition(tasks, "member", "part")
        .join(
            rows.select("member", part.alias("part"), F.col("head").alias("near"), F.col("size").alias("near_size")).repartition(
                tasks, "member", "part"
            ),
            ["member", "part"],
        )
        .groupBy("head", "size", "near", "near_size")
        .agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("size") + F.col("near_size") - F.col("shared")))
    )
    near = top_k_per_group(found, ["head"], [F.desc("similarity"), F.col("near")], k + 1)
    members = top_k_per_group(grouped.select(F.col("head").alias("near"), F.col("item").alias("other")), ["near"], [F.col("other")], k + 1, "nth")
    best = top_k_per_group(
        near.select("head", "near", "shared", "similarity").join(members, "near"), ["head"], [F.desc("similarity"), F.col("other")], k + 1
    )
    asked = grouped.join(wanted, "item", "left_semi").select("item", "head")
    return asked.join(best, "head").where("item != other").select("item", "other", "shared", "similarity")


def most_similar(members: DataFrame, k: int, busy_from: int = 200) -> DataFrame:
    """For each item, the k others with the highest Jaccard similarity of their members.

    ``members`` has item and member; repeated and null pairs don't count.  Returns
    item, rank (1 to k; ties: the lower item), other, shared and similarity.
    Items that share no member with another have no row.

    A member of d items makes d * d pairs, so only members of up to ``busy_from``
    items propose pairs one by one; busier members are then counted for those pairs.
    Pairs that share busy members alone are at most as similar as the busy
    part of an item; they are searched only for items whose k best so far do not
    exceed that bound, one search for all items with equal busy members.
    """
    folder = run_dir(members.sparkSession, "similar")
    members = materialize(members.select("item", "member").dropna().distinct(), f"{folder}/members")
    often = materialize(members.groupBy("member").count().where(F.col("count") > busy_from).select("member"), f"{folder}/often")
    busy = materialize(members.join(often, "member", "left_semi"), f"{folder}/busy")
    marks = [F.bit_xor(F.when(F.col("is_busy"), F.xxhash64(F.lit(seed), "member"))) for seed in (1, 2)]
    profiles = materialize(
        members.join(often.withColumn("is_busy", F.lit(True)), "member", "left")
        .groupBy("item")
        .agg(F.count("*").alias("size"), F.count("is_busy").alias("n_busy"), marks[0].alias("mark"), marks[1].alias("mark2")),
        f"{folder}/profiles",
    )
    pairs = materialize(_quiet_pairs(members.join(often, "member", "left_anti")), f"{folder}/pairs")
    counted = _with_busy_members(pairs, profiles, busy).withColumn(
        "similarity", F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))
    )
    ends = F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    turned = counted.select(F.explode(ends).alias("ends"), "shared", "similarity").select("ends.*", "shared", "similarity")
    order = [F.desc("similarity"), F.col("other")]
    first = materialize(top_k_per_group(turned, ["item"], order, k), f"{folder}/first")
    last = first.where(F.col("rank") == k).select("item", F.col("similarity").alias("least"))
    wanted = (
        profiles.where("n_busy > 0")
        .join(last, "item", "left")
        .where(F.col("least").isNull() | (F.col("least") <= F.col("n_busy") / F.col("size")))
        .select("item")
    )
    more = _by_busy_members(profiles, busy, materialize(wanted, f"{folder}/wanted"), k, folder)
    best = (
        first.drop("rank").unionByName(more).groupBy("item", "other").agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    )
    return top_k_per_group(best, ["item"], order, k).select("item", "rank", "other", "shared", "similarity")
