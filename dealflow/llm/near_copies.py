"""Near-copies of texts: MinHash candidates, exact confirmation, connected groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.groups import connected_groups
from dealflow.llm.words import Block, blocks, mix
from dealflow.session import materialize, run_dir

# A pair of similarity 0.8 shares no band with probability 3e-6.
BANDS = 32
ROWS = 5
# A sketch holds two bits of every minimum, 32 to a long.
WORDS = BANDS * ROWS // 32
# Keys of texts to fetch, 16 bytes each, are broadcast up to this number of rows.
BROADCAST_ROWS = 1_000_000

_random = np.random.default_rng(4711)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text of fewer words, but not none, is one run.
    """
    hashes, counts = block.hashes, block.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    pointers = np.concatenate(([0], np.cumsum(runs)))
    total = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    left = np.repeat(block.pointers[1:], counts) - np.arange(len(hashes))
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(0))
    kept = (left >= size) | (np.arange(len(hashes)) == np.repeat(block.pointers[:-1], counts))
    return mix(total[kept]), pointers


def minima(hashes: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash function over each text's runs.

    ``pointers`` must leave no text without runs.
    """
    out = np.empty((len(pointers) - 1, BANDS * ROWS), np.uint64)
    for i, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
        out[:, i] = np.minimum.reduceat(hashes * factor + term, pointers[:-1])
    return out


SIGNATURE_SCHEMA = "doc_id long, text_key long, n_shingles long, digest long, digest2 long, sketch array<long>, marks array<long>, bands array<long>"
# Every shingle marks one of 64 * MARK_WORDS bits.  Bits marked by one of two sets
# differ by no more than the sets do, which rules pairs out for certain.
MARK_WORDS = 32
# A pair is confirmed on its texts unless its sketches differ more than those of a
# pair at the threshold do with this probability, a thirtieth of the bands' loss.
SKETCH_LOSS = 1e-7


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, pointers = shingles(block, size)
            n = block.last - block.first
            marked = np.zeros((n, 64 * MARK_WORDS), bool)
            counts, digest, digest2 = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            for i in np.flatnonzero(np.diff(pointers)):
                own = np.unique(hashes[pointers[i] : pointers[i + 1]])
                counts[i], digest[i], digest2[i] = len(own), own.sum(), mix(own).sum()
                marked[i, own % np.uint64(64 * MARK_WORDS)] = True
            some = np.flatnonzero(counts)
            sketch, bands = np.zeros((n, WORDS), np.uint64), np.zeros((n, BANDS), np.uint64)
            if len(some):
                least = minima(hashes, pointers[np.append(some, n)])
                bits = (least.reshape(len(some), WORDS, 32) >> np.uint64(7)) & np.uint64(3)
                sketch[some] = (bits << (2 * np.arange(32, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(some), BANDS))
                for row in least.reshape(len(some), BANDS, ROWS).transpose(2, 0, 1):
                    keys = mix(keys * np.uint64(31) + row)
                bands[some] = keys
            part = slice(block.first, block.last)
            columns = [batch.column("doc_id")[part], batch.column("text_key")[part], pa.array(counts)]
            columns += [pa.array(x.view(np.int64)) for x in (digest, digest2)]
            for table in (sketch, np.packbits(marked, axis=1).view(np.uint64), bands):
                ends = np.arange(n + 1, dtype=np.int32) * table.shape[1]
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(table.reshape(-1).view(np.int64))))
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "text_key", "n_shingles", "digest", "digest2", "sketch", "marks", "bands"]
            )


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole sets reach the similarity."""

    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts):
            hashes, pointers = shingles(block, size)
            for i in range(len(pointers) - 1):
                yield np.unique(hashes[pointers[i] : pointers[i + 1]])

    for batch in batches:
        linked = np.zeros(len(batch), bool)
        for i, (left, right) in enumerate(zip(sets(batch.column("left_text")), sets(batch.column("right_text")))):
            shared = len(np.intersect1d(left, right, assume_unique=True))
            linked[i] = shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _differing(left: str, right: str) -> Column:
    """Number of minima that differ by the two bits kept of each."""
    total = F.lit(0)
    for i in range(WORDS):
        bits = F.get(f"{left}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{right}.sketch", F.lit(i)))
        total += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return total


def _most_differing(percent: int) -> int:
    """Number of minima that a pair at the similarity exceeds with a probability of SKETCH_LOSS at most."""
    hashes = BANDS * ROWS
    # Two bits of different minima are equal in one of four cases.
    differing = (1 - percent / 100) * 3 / 4
    most, beyond = hashes, 0.0
    while most > 0:
        beyond += math.comb(hashes, most) * differing**most * (1 - differing) ** (hashes - most)
        if beyond > SKETCH_LOSS:
            break
        most -= 1
    return most


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether sizes, sketches (but for SKETCH_LOSS) and marks allow the similarity."""
    a, b = F.col(f"{left}.n_shingles"), F.col(f"{right}.n_shingles")
    marks = sum(
        (F.bit_count(F.get(f"{left}.marks", F.lit(i)).bitwiseXOR(F.get(f"{right}.marks", F.lit(i)))) for i in range(MARK_WORDS)),
        F.lit(0),
    )
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (_differing(left, right) <= _most_differing(percent)) & (
        (100 + percent) * marks <= (100 - percent) * (a + b)
    )


def _confirm(documents: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose texts reach the similarity."""
    pairs = materialize(pairs, f"{folder}/pairs")
    wanted = (
        pairs.select(F.explode(F.array("a", "b")).alias("node"))
        .distinct()
        .join(nodes.select("node", "text_key"), "node")
    )
    wanted = materialize(wanted, f"{folder}/wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = materialize(
        _keyed(documents)
        .join(wanted.withColumnRenamed("text_key", "key"), (F.col("doc_id") == F.col("node")) & (F.col("text_key") == F.col("key")))
        .select("node", "text"),
        f"{folder}/texts",
    )
    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left_text")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right_text")), "b")
        .mapInArrow(lambda batches: _confirmed(batches, size, percent), "a long, b long")
    )


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))


def near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal sets of word runs.

    Two documents are linked when their sets of runs of ``size`` words share at
    least ``percent`` of their union.  Returns doc_id, n_shingles, component_id
    (the smallest doc_id that links lead to) and kept (whether that is the
    document itself), one row per input row.

    Texts that are null or without words are linked with nothing.  Rows with
    a null id are not compared and are kept, with a null component.  Rows that
    repeat an id count as one document.

    Equal sets are one node.  MinHash bands propose candidates in two steps,
    so that a bucket never becomes all of its pairs: first every node is
    compared with its most similar bucket leader; then, in buckets that still
    hold several groups, only members outside the largest group are compared
    with the others.  Every link is confirmed on the whole sets.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near_copies")
    signatures = materialize(
        _keyed(documents).mapInArrow(lambda batches: _signatures(batches, size), SIGNATURE_SCHEMA), f"{folder}/signatures"
    )
    sets = ["digest", "digest2", "n_shingles"]
    filled = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    node_of = materialize(filled.groupBy(sets).agg(F.min("doc_id").alias("node")), f"{folder}/sets")
    nodes = materialize(
        filled.join(node_of, [*sets]).where("doc_id = node").select("node", "text_key", "n_shingles", "sketch", "marks", "bands"),
        f"{folder}/nodes",
    )

    places = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = materialize(places.join(buckets.drop("last"), "bucket"), f"{folder}/members")

    profile = nodes.select("node", "n_shingles", "sketch", "marks")
    led = (
        members.where("node > leader").select("node", "leader").distinct().alias("pair")
        .join(profile.alias("l"), F.col("pair.node") == F.col("l.node"))
        .join(profile.alias("r"), F.col("pair.leader") == F.col("r.node"))
        .where(_alike("l", "r", percent))
        .groupBy(F.col("pair.node").alias("a"))
        .agg(F.min_by("pair.leader", F.struct(_differing("l", "r"), "pair.leader")).alias("b"))
    )
    groups = connected_groups(_confirm(documents, nodes, led, size, percent, f"{folder}/led"), f"{folder}/led-groups")

    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    open_buckets = (
        placed.groupBy("bucket", "component").count()
        .groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("bucket", "main")
    )
    rest = materialize(placed.join(open_buckets, "bucket").join(profile, "node"), f"{folder}/open")
    across = (
        rest.where("component != main").alias("l")
        .join(rest.alias("r"), F.col("l.bucket") == F.col("r.bucket"))
        .where("l.component != r.component AND (r.component = r.main OR l.node > r.node)")
        .where(_alike("l", "r", percent))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
        .distinct()
        .join(spark.read.parquet(f"{folder}/led/pairs"), ["a", "b"], "left_anti")
    )
    more = _confirm(documents, nodes, across, size, percent, f"{folder}/across")
    links = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
    groups = connected_groups(links, f"{folder}/groups")
    return (
        signatures.join(node_of, sets, "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
