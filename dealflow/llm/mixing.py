"""A mixture of sources at target weights, in whole blocks of words.

Sainte-Lague apportionment gives each source an integer number of equal blocks:
one block after another goes to the source with the highest quotient of its
target over twice the blocks it has, plus one.  The corpus is dealt over shards
of bounded size, and the words of a source's blocks over its shards by size.  In
every shard, each source then takes its words from a seeded order of its
documents, from a seeded starting point, going around as often as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000
_BLANKS = r"[\x20\x09-\x0D]+"
_WORD_AND_BLANKS = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def word_count(text: str | Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _BLANKS), "")), F.lit(0)).cast("long")


def fill_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most_repeats: float) -> np.ndarray:
    """Share ``total`` by weight; what a source cannot take at ``most_repeats`` times its size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    limits, targets = most_repeats * sizes, np.zeros(len(sizes))
    open_ = weights > 0
    while open_.any():
        left = total - targets[~open_].sum()
        share = left * weights[open_] / weights[open_].sum()
        over = np.flatnonzero(open_)[share > limits[open_]]
        if not len(over):
            targets[open_] = share
            break
        targets[over] = limits[over]
        open_[over] = False
    return targets


def sainte_lague(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / (2 * seats + 1), none above its limit; ties go to the first."""
    votes, limits = np.asarray(votes, float), np.asarray(limits, np.int64)
    seats = int(min(seats, limits[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)

    def at(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(votes / divisor + 0.5), limits).astype(np.int64)

    low, high = votes[votes > 0].min() / (2.0 * limits.max() + 2), 4 * votes.max()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if at(middle).sum() <= seats else (middle, high)
    given = at(high)
    while (left := seats - int(given.sum())) > 0:
        quotients = np.where(given < limits, votes / (2 * given + 1), -1.0)
        given[np.argsort(-quotients, kind="stable")[: min(left, np.count_nonzero(quotients > 0))]] += 1
    return given


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[Sequence[str | None]], Sequence[float]],
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many words of every document a mixture takes.

    ``weigh`` gives the weights of the sources, which it gets in code point order,
    null last.  The mixture has ``share`` times the words of the corpus, as far
    as no source is taken more than ``most_repeats`` times.  Returns one row per
    row of ``documents``: doc_id, source, size (words), source_size, target (its
    source's words in the mixture), taken, and for cutting the text: rounds (how
    often all of it is taken), and the words from run_start to run_end, and up to
    run_wrap, that are taken once more, and the columns that ``keep`` names.  Null
    texts have no words; repeated rows are documents of their own.  Reruns agree.

    Sources and their weights are held by the driver, one row each.
    """
    spark = documents.sparkSession
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = materialize(
        documents.select(
            "doc_id", "source", word_count("text").alias("size"), order.alias("place"), *keep
        ),
        run_dir(spark, "mixing"),
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sources.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = np.array([row["words"] for row in sources], float)
    targets = fill_targets(sizes, weigh([row["source"] for row in sources]), share * sizes.sum(), most_repeats)
    blocks = sainte_lague(targets, round(targets.sum() / block_words), np.ceil(most_repeats * sizes / block_words))
    source_quotas = np.minimum(blocks * block_words, most_repeats * sizes)
    plan = spark.createDataFrame(
        [
            (row["source"], i, int(row["words"]), float(target), int(quota))
            for i, (row, target, quota) in enumerate(zip(sources, targets, source_quotas))
        ],
        "source string, source_no int, source_size long, target double, source_quota long",
    ).withColumnRenamed("source", "planned")
    shards = max(1, -(-int(sizes.sum()) // shard_words))
    dealt = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned")))
        .drop("planned")
        .withColumn("shard", F.pmod("place", F.lit(shards)).cast("int"))
    )

    # Up to every shard a source has its share of the quota by size, so that rounding never adds up.
    def share(words: Column) -> Column:
        whole = F.col("source_quota").cast("decimal(18,0)") * words.cast("decimal(19,0)")
        return F.call_function("div", whole, F.greatest("source_size", F.lit(1)).cast("decimal(19,0)"))

    reached = F.sum("shard_size").over(Window.partitionBy("source_no").orderBy("shard"))
    quotas = (
        dealt.groupBy("shard", "source_no", "source_size", "source_quota")
        .agg(F.sum("size").alias("shard_size"))
        .withColumn("reached", reached)
        .select(
            F.col("shard").alias("quota_shard"),
            F.col("source_no").alias("quota_source"),
            "shard_size",
            (share(F.col("reached")) - share(F.col("reached") - F.col("shard_size"))).alias("quota"),
        )
    )
    before = F.sum("size").over(
        Window.partitionBy("shard", "source_no").orderBy("place", "doc_id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    )
    # A shard's documents of a source lie on a circle; the last, partial round is a run on it.
    length = F.greatest("shard_size", F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "shard", "source_no"), length)
    return (
        dealt.withColumn("before", F.coalesce(before, F.lit(0)))
        .join(quotas, (F.col("shard") == F.col("quota_shard")) & (F.col("source_no") == F.col("quota_source")))
        .withColumn("rounds", F.floor(F.col("quota") / length))
        .withColumn("start", start - F.col("before"))
        .withColumn("end", F.col("start") + F.col("quota") - F.col("rounds") * length)
        .withColumn("run_start", _within(F.col("start")))
        .withColumn("run_end", _within(F.col("end")))
        .withColumn("run_wrap", _within(F.col("end") - length))
        .withColumn("taken", F.col("rounds") * F.col("size") + F.col("run_end") - F.col("run_start") + F.col("run_wrap"))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "place", "rounds", "run_start", "run_end", "run_wrap", *keep)
    )


def _within(position: Column) -> Column:
    return F.least(F.greatest(position, F.lit(0)), F.col("size"))


def repeating_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def mixed_documents(documents: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]], seed: int = 17, **options) -> DataFrame:
    """The mixture itself: every taken text as often as it is taken, cut where a run begins or ends.

    Returns the columns of ``documents`` and ``copy`` (from 0); texts that are
    not taken are left out.  Cut texts begin and end with a whole word.  Every row is
    taken as planned for it, also where rows are equal.
    """
    rows = materialize(
        documents.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")),
        f"{run_dir(documents.sparkSession, 'mixture')}/rows",
    ).select("row_key", "row", "row.doc_id", "row.source", "row.text")
    parts = F.struct("size", "rounds", "run_start", "run_end", "run_wrap").alias("plan")
    plan = mix_sources(rows, weigh, seed=seed, keep=["row_key"], **options).where("taken > 0").select("row_key", parts)
    pieces = F.flatten(
        F.array(
            F.array_repeat(F.struct(F.lit(0).cast("long").alias("from"), F.col("plan.size").alias("to")), F.col("plan.rounds").cast("int")),
            F.array(
                F.struct(F.col("plan.run_start").alias("from"), F.col("plan.run_end").alias("to")),
                F.struct(F.lit(0).cast("long").alias("from"), F.col("plan.run_wrap").alias("to")),
            ),
        )
    )
    pieces = F.filter(pieces, lambda piece: piece["to"] > piece["from"])
    joined = rows.join(plan, "row_key")
    whole = (F.col("piece.to") - F.col("piece.from")) == F.col("plan.size")
    words = F.regexp_extract_all("text", F.lit(_WORD_AND_BLANKS), F.lit(0))
    cut = F.array_join(F.slice(words, (F.col("piece.from") + 1).cast("int"), (F.col("piece.to") - F.col("piece.from")).cast("int")), "")
    text = F.when(whole, F.col("text")).otherwise(cut).alias("text")
    rest = [text if name == "text" else F.col("row")[name].alias(name) for name in documents.columns if name != "copy"]
    return joined.select("row", "text", "plan", F.posexplode(pieces).alias("nth", "piece")).select(*rest, F.col("nth").alias("copy"))
