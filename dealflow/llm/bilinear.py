"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a unit from the two units before it: the sum of one vector
for each, times the vector of the next unit, plus its bias.  Units are the most
frequent words, and classes of all other words by their last two characters; a
word of a class has the class's probability times its smoothed share in it, so
every text has a probability.  The model is trained with noise-contrastive
estimation, which needs no sum over units.  Since a context is a pair of units,
the sums for all contexts are then computed once, in batched matrix products,
and every log-probability is exactly normalised.

Training covers all training texts: each task runs over its own, starting from
the shared vectors, and the vectors of all tasks are averaged by number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.labelled import fold_of
from dealflow.llm.words import Block, blocks, lookup
from dealflow.session import materialize, run_dir

WORD_UNITS = 640
CLASS_UNITS = 256
UNITS = WORD_UNITS + CLASS_UNITS
DIMENSIONS = 16
NOISE = 32
BATCH = 1024
RATE = 0.1
PASSES = 2
# Counts of up to this many of the most frequent words travel with the tasks.
NEAR_WORDS = 200_000
# The end of a text is a token of its own; no word hashes to it in practice.
END = np.uint64(0)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and one end for each text, their classes, and where texts begin."""
    n = block.last - block.first
    pointers = block.pointers + np.arange(n + 1)
    is_word = np.ones(pointers[-1], bool)
    is_word[pointers[1:] - 1] = False
    hashes = np.full(pointers[-1], END)
    hashes[is_word] = block.hashes
    classes = np.zeros(pointers[-1], np.int64)
    last = block.data[block.ends - 1].astype(np.int64) if len(block.ends) else np.zeros(0, np.int64)
    longer = block.ends - block.starts > 1
    before = np.where(longer, block.data[np.maximum(block.ends - 2, 0)], 0).astype(np.int64) if len(last) else last
    last, before = (np.where((x >= 65) & (x <= 90), x + 32, x) for x in (last, before))
    classes[is_word] = (last * 31 + before * 7) % CLASS_UNITS
    return hashes, classes, pointers


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of tokens: token, class, count."""
    for batch in batches:
        kept = [(h, c) for h, c, _ in map(_tokens, blocks(batch.column("text")))]
        if kept:
            hashes, classes = map(np.concatenate, zip(*kept))
            tokens, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens.view(np.int64)), pa.array(classes[first]), pa.array(counts)], ["token", "class", "count"]
            )


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, and totals of all: what a task needs to read texts."""

    tokens: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of (count + 1) / (all tokens + distinct tokens + 1)."""
        return np.log10(counts + 1.0) - np.log10(self.total + self.distinct + 1.0)

    def within(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 of a word's smoothed share in its class."""
        return np.log10(counts + 1.0) - np.log10(self.class_total[classes] + self.class_distinct[classes] + 1.0)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of the counted tokens, and the most frequent ones themselves."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    steps = counts.groupBy("count").agg(F.count("*").alias("tokens")).orderBy(F.desc("count")).limit(NEAR_WORDS).collect()
    reached, least = 0, 1 << 62
    for count, tokens in steps:
        reached += tokens
        if reached > NEAR_WORDS:
            break
        least = count
    near = counts.where(F.col("count") >= least).toArrow().sort_by([("count", "descending"), ("token", "ascending")])
    tokens, classes = near["token"].to_numpy().view(np.uint64), near["class"].to_numpy()
    frequent = near["count"].to_numpy()
    units = classes + WORD_UNITS
    units[:WORD_UNITS] = np.arange(min(WORD_UNITS, len(units)))
    class_total, class_distinct = np.zeros(CLASS_UNITS), np.zeros(CLASS_UNITS)
    for kind, words, size in counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect():
        class_total[kind], class_distinct[kind] = words, size
    # Words with a unit of their own are not in their class.
    np.subtract.at(class_total, classes[:WORD_UNITS], frequent[:WORD_UNITS])
    np.subtract.at(class_distinct, classes[:WORD_UNITS], 1)
    order = np.argsort(tokens)
    return Vocabulary(tokens[order], frequent[order], units[order], int(total), int(distinct), class_total, class_distinct)


READ_SCHEMA = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double, units binary, rare array<long>, rare_class array<int>"
)


def _read(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Texts as units, with the sums over their frequent words and their other words as they are."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            hashes, classes, pointers = _tokens(block)
            at, near = lookup(vocabulary.tokens, hashes)
            units = np.where(near, vocabulary.units[at], classes + WORD_UNITS) if len(vocabulary.tokens) else classes + WORD_UNITS
            counts = np.where(near, vocabulary.counts[at], 0) if len(vocabulary.tokens) else np.zeros(len(hashes))
            base = np.where(near, vocabulary.base(counts), 0.0)
            within = np.where(near & (units >= WORD_UNITS), vocabulary.within(counts, classes), 0.0)
            far = ~near
            far_before = np.concatenate(([0], np.cumsum(far)))[pointers].astype(np.int32)
            part = slice(block.first, block.last)
            lists = [
                pa.ListArray.from_arrays(pa.array(far_before), pa.array(values))
                for values in (hashes[far].view(np.int64), classes[far].astype(np.int32))
            ]
            packed = units.astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name)[part] for name in ("row", "doc_id", "held_out")]
                + [pa.array(np.diff(pointers)), pa.array(block.sums(near, pointers).astype(np.int64))]
                + [pa.array(block.sums(values, pointers)) for values in (base, within)]
                + [pa.array([packed[a:b].tobytes() for a, b in zip(pointers, pointers[1:])], pa.binary()), *lists],
                [name.split()[0] for name in READ_SCHEMA.split(", ")],
            )


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Units of texts one after another, the two units before each (``UNITS`` before a text), and text starts."""
    texts = [np.frombuffer(value.as_buffer(), np.uint16) for value in column]
    pointers = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
    units = np.concatenate(texts).astype(np.int64)
    near = np.concatenate(([UNITS], units[:-1]))
    near[pointers[:-1]] = UNITS
    far = np.concatenate(([UNITS], near[:-1]))
    far[pointers[:-1]] = UNITS
    return units, near, far, pointers


def _row_sums(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows that go to each place."""
    flat = (index[:, None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
    return np.bincount(flat, rows.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS).astype(np.float32)


@dataclass
class BilinearModel:
    """Vectors of the units one and two places before, of the next unit, and its bias."""

    near: np.ndarray
    far: np.ndarray
    next: np.ndarray
    bias: np.ndarray

    def train(
        self,
        units: np.ndarray,
        near: np.ndarray,
        far: np.ndarray,
        noise: np.ndarray,
        random: np.random.Generator,
        moved: list[np.ndarray],
    ) -> None:
        """One pass of noise-contrastive estimation over tokens; ``noise`` gives the units' log probabilities.

        ``moved`` keeps the squared steps of each row so far; rows that moved much take smaller steps.
        """
        weights = np.exp(noise)
        noise = (noise + np.log(NOISE)).astype(np.float32)
        order = random.permutation(len(units))
        drawn = random.choice(UNITS, (-(-len(order) // BATCH), NOISE), p=weights)
        for first in range(0, len(order), BATCH):
            rows = order[first : first + BATCH]
            right, a, b = units[rows], near[rows], far[rows]
            wrong = drawn[first // BATCH]
            context = self.near[a] + self.far[b]
            vectors, others = self.next[right], self.next[wrong]
            # Odds of a unit to be the text's and not one of NOISE drawn ones.
            hit = np.einsum("ij,ij->i", context, vectors) + self.bias[right] - noise[right]
            miss = context @ others.T
            miss += self.bias[wrong] - noise[wrong]
            up = 1 / (1 + np.exp(np.clip(hit, -30, 30)))
            np.exp(-np.clip(miss, -30, 30, out=miss), out=miss)
            miss += 1
            down = np.divide(-1, miss, out=miss)
            back = up[:, None] * vectors + down @ others
            pulls = (
                _row_sums(a, back, len(self.near)),
                _row_sums(b, back, len(self.far)),
                _row_sums(np.concatenate((right, wrong)), np.concatenate((up[:, None] * context, down.T @ context)), UNITS),
                np.bincount(right, up, UNITS) + np.bincount(wrong, down.sum(axis=0), UNITS),
            )
            for table, pull, past in zip((self.near, self.far, self.next, self.bias), pulls, moved):
                past += pull**2 if pull.ndim == 1 else np.einsum("ij,ij->i", pull, pull)[:, None] / DIMENSIONS
                table += RATE * pull / np.sqrt(past)

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the near and the far unit add to each next unit, and the log sum of every pair of them."""
        by_near = self.near @ self.next.T + self.bias
        by_far = self.far @ self.next.T
        top_near, top_far = by_near.max(axis=1), by_far.max(axis=1)
        sums = np.exp(by_near - top_near[:, None]) @ np.exp(by_far - top_far[:, None]).T
        return by_near, by_far, np.log(sums) + top_near[:, None] + top_far[None, :]

    def rows(self) -> np.ndarray:
        """All parameters as rows of equal width."""
        bias = np.zeros((UNITS, 1))
        bias[:, 0] = self.bias
        tables = [np.pad(table, ((0, 0), (0, 1))) for table in (self.near, self.far)]
        return np.concatenate((*tables, np.concatenate((self.next, bias), axis=1)))

    @staticmethod
    def of_rows(rows: np.ndarray) -> BilinearModel:
        near, far, last = np.split(rows, [UNITS + 1, 2 * UNITS + 2])
        return BilinearModel(near[:, :-1].copy(), far[:, :-1].copy(), last[:, :-1].copy(), last[:, -1].copy())


def _trained(batches: Iterator[pa.RecordBatch], start: np.ndarray, noise: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    """One task's model after a pass over its texts: place of each row, tokens seen, and values."""
    model, random, seen = BilinearModel.of_rows(start.astype(np.float32)), np.random.default_rng(seed), 0
    moved = [np.ones((size, 1), np.float32) for size in (UNITS + 1, UNITS + 1, UNITS)] + [np.full(UNITS, 100.0)]
    for batch in batches:
        if len(batch):
            units, near, far, _ = _contexts(batch.column("units"))
            model.train(units, near, far, noise, random, moved)
            seen += len(units)
    if seen:
        rows = model.rows()
        columns = [pa.array(np.arange(len(rows))), pa.array(np.full(len(rows), seen))]
        yield pa.RecordBatch.from_arrays(
            columns + [pa.array(values) for values in rows.T], ["place", "seen", *(f"v{i}" for i in range(rows.shape[1]))]
        )


def fit_bilinear(texts: DataFrame, unit_counts: np.ndarray, seed: int = 5) -> BilinearModel:
    """Train on the ``units`` of all rows of ``texts``."""
    random = np.random.default_rng(seed)
    noise = np.log((unit_counts + 1) / (unit_counts + 1).sum())
    vectors = [random.normal(0, 0.1, (size, DIMENSIONS)) for size in (UNITS + 1, UNITS + 1, UNITS)]
    rows = BilinearModel(*vectors, noise.copy()).rows()
    values = [f"v{i}" for i in range(rows.shape[1])]
    schema = "place long, seen long, " + ", ".join(f"{name} double" for name in values)
    for step in range(PASSES):
        start = rows
        averaged = (
            texts.select("units")
            .mapInArrow(lambda batches: _trained(batches, start, noise, seed + step), schema)
            .groupBy("place")
            .agg(*[(F.sum(F.col(name) * F.col("seen")) / F.sum("seen")).alias(name) for name in values])
            .toArrow()
            .sort_by("place")
        )
        if len(averaged):
            rows = np.column_stack([averaged[name].to_numpy() for name in values])
    return BilinearModel.of_rows(rows)


def _scored(batches: Iterator[pa.RecordBatch], by_near: np.ndarray, by_far: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            units, near, far, pointers = _contexts(batch.column("units"))
            total = np.concatenate(([0.0], np.cumsum(by_near[near, units] + by_far[far, units] - sums[near, far], dtype=float)))
            score = (total[pointers[1:]] - total[pointers[:-1]]) / np.log(10)
            names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "within"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(score)], [*names, "context"])


def text_log_probabilities(documents: DataFrame, folds: int = 7, held_out_fold: int = 2) -> DataFrame:
    """Score every document by a model trained on all documents outside one fold.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training texts hold), train_tokens, base_score (log10 probability by smoothed
    counts of single tokens) and score (by the log-bilinear model).  Null texts are
    empty ones; rows with a null id are trained on.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "bilinear")
    held_out = fold_of("doc_id", folds) == held_out_fold
    counts = materialize(
        documents.where(~held_out)
        .select("text")
        .mapInArrow(_counted, "token long, class long, count long")
        .groupBy("token")
        .agg(F.first("class").alias("class"), F.sum("count").alias("count")),
        f"{folder}/counts",
    )
    vocabulary = _vocabulary(counts)
    read = materialize(
        documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
        .mapInArrow(lambda batches: _read(batches, vocabulary), READ_SCHEMA),
        f"{folder}/read",
    )
    unit_counts = np.concatenate((np.zeros(WORD_UNITS), vocabulary.class_total))
    own = vocabulary.units < WORD_UNITS
    unit_counts[vocabulary.units[own]] = vocabulary.counts[own]
    tables = [table.astype(np.float32) for table in fit_bilinear(read.where("NOT held_out"), unit_counts).log_probabilities()]
    scored = read.drop("rare", "rare_class").mapInArrow(
        lambda batches: _scored(batches, *tables),
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, within double, context double",
    )

    classes = spark.createDataFrame(
        [(i, float(a + b + 1)) for i, (a, b) in enumerate(zip(vocabulary.class_total, vocabulary.class_distinct))],
        "rare_class int, class_size double",
    )
    found = F.coalesce("count", F.lit(0))
    rare = (
        read.select("row", F.explode(F.arrays_zip("rare", "rare_class")).alias("word"))
        .select("row", F.col("word.rare").alias("token"), F.col("word.rare_class").alias("rare_class"))
        .join(counts.select("token", "count"), "token", "left")
        .join(F.broadcast(classes), "rare_class")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(found + 1) - F.lit(float(np.log10(vocabulary.total + vocabulary.distinct + 1.0)))).alias("rare_base"),
            F.sum(F.log10(found + 1) - F.log10("class_size")).alias("rare_within"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("context") + F.col("within") + F.coalesce("rare_within", F.lit(0.0))).alias("score"),
    )
