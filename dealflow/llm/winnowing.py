"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word.

A text's fingerprints are the smallest hashes of runs of K words in every window
of W neighbouring runs.  Two texts that share K + W - 1 words in a row share a
whole window, and so its smallest hash: no such passage is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

PASSAGE_WORDS = 10
GRAM_WORDS = 5
# What tells texts apart; rows that repeat both are one.
KEYS = ["id_key", "text_key"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII letters and digits and everything outside ASCII make up words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passage_words(text: str | Column) -> Column:
    """Words of a text with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _UPPER.lower()), _BETWEEN_WORDS), "")


def _folded(text: str | Column) -> Column:
    """Lower case of all letters, the same for a word whatever stands around it.

    It is much cheaper than lower-casing A-Z alone, and words that agree by
    that rule agree by this one, so fingerprints are taken of folded words.
    """
    return F.replace(F.lower(text), F.lit("\u03c2"), F.lit("\u03c3"))


def _grams(folded_words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words, in order."""
    return _with(
        F.transform(folded_words, lambda word: F.xxhash64(word)),
        lambda hashes: F.slice(
            F.transform(hashes, lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, size)])),
            F.lit(1),
            F.greatest(F.size(hashes) - size + 1, F.lit(0)),
        ),
    )


def fingerprints(folded_words: Column, size: int, window: int) -> Column:
    """Distinct smallest hashes of all windows of ``window`` runs of ``size`` words."""
    return _with(
        _grams(folded_words, size),
        lambda grams: F.array_distinct(
            F.slice(
                F.transform(grams, lambda first, i: F.least(first, first, *[F.get(grams, i + k) for k in range(1, window)])),
                F.lit(1),
                F.greatest(F.size(grams) - window + 1, F.lit(0)),
            )
        ),
    )


def _runs(words: Column, starts: Column, length: int) -> Column:
    """Runs of ``length`` words from the given places (from 0): start, length and the words, joined by blanks."""
    return F.transform(
        starts,
        lambda at: F.struct(at.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(words, at + 1, F.lit(length)), " ").alias("passage")),
    )


def _all_starts(words: Column, length: int) -> Column:
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _keys(documents: DataFrame) -> DataFrame:
    """Texts by id and content; rows that repeat both are one."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
        "text",
    )


def _printed(documents: DataFrame, size: int, window: int) -> DataFrame:
    """Number of words and fingerprints of every text."""
    words = F.array_remove(F.split(_folded("text"), _BETWEEN_WORDS), "")
    read = _with(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), fingerprints(w, size, window).alias("prints")),
    )
    return documents.select("doc_id", "id_key", "text_key", read.alias("read")).select(
        "doc_id", "id_key", "text_key", F.coalesce("read.n_words", F.lit(0)).alias("n_words"), "read.prints"
    )


def _around_hits(found: DataFrame, prints: DataFrame, size: int, length: int) -> DataFrame:
    """Runs of ``length`` words that hold a run of ``size`` words whose hash is among the prints."""
    grams = found.select(*KEYS, F.posexplode(_grams(F.transform("words", _folded), size)).alias("at", "print"))
    hits = grams.join(prints, "print", "left_semi").groupBy(KEYS).agg(F.collect_list("at").alias("hits"))
    last = F.size("words") - length
    reached = F.flatten(F.transform("hits", lambda at: F.sequence(at - (length - size), at)))
    starts = F.filter(F.array_distinct(reached), lambda at: (at >= 0) & (at <= last))
    return found.join(hits, KEYS).select(*KEYS, F.inline(_runs(F.col("words"), starts, length)))


def _words_covered(passages: DataFrame) -> DataFrame:
    """Words of each text inside its passages (start, length), each word counted once."""
    in_order = Window.partitionBy(KEYS).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(in_order), F.lit(0))), F.lit(0))
    return passages.select(*KEYS, new.alias("new")).groupBy(KEYS).agg(F.sum("new").alias("n_hit"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """Words of every document that lie in passages of ``passage`` words shared with a benchmark item.

    An item of fewer words, but not none, is one passage.  Returns one row per
    row of ``documents``: doc_id, n_words, n_hit, n_items and items (the ids of
    the items met, as sorted strings).  Null texts have no words.  Items without
    an id count towards n_hit only.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "benchmark_overlap")
    items = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), passage_words("text").alias("words"))
        .where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids")),
        f"{folder}/items",
    )
    size = min(GRAM_WORDS, passage)
    window = passage - size + 1
    folded = F.transform("words", _folded)
    whole = items.where(F.size("words") >= passage)
    prints = materialize(whole.select(F.explode(fingerprints(folded, size, window)).alias("print")).distinct(), f"{folder}/prints")
    texts = _keys(documents)
    printed = materialize(_printed(texts, size, window), f"{folder}/printed")
    met = printed.select(*KEYS, F.explode("prints").alias("print")).join(prints, "print", "left_semi").select(KEYS)

    # Short items are passages as they are; one more reading of the texts finds those of all lengths.
    short = items.where(F.size("words") < passage)
    lengths = sorted(row[0] for row in short.select(F.size("words")).distinct().collect())
    if lengths:
        hashes = short.select(F.xxhash64(F.array_join(folded, " ")).alias("print")).distinct()
        runs = _with(
            F.array_remove(F.split(_folded("text"), _BETWEEN_WORDS), ""),
            lambda words: F.array_distinct(
                F.flatten(F.array(*[F.transform(_runs(words, _all_starts(words, n), n), lambda run: F.xxhash64(run["passage"])) for n in lengths]))
            ),
        )
        met = met.union(texts.select(*KEYS, F.explode(runs).alias("print")).join(hashes, "print", "left_semi").select(KEYS))

    # Once written, the keys have a measured size, and the texts need no shuffle where it is small.
    met = materialize(met.distinct(), f"{folder}/met")
    found = materialize(
        texts.join(met, KEYS, "left_semi").select(*KEYS, passage_words("text").alias("words")).dropDuplicates(KEYS),
        f"{folder}/found",
    )
    words = F.col("words")
    parts = [whole.select("item_ids", F.inline(_runs(words, _all_starts(words, passage), passage)))]
    parts.append(short.select("item_ids", F.lit(0).alias("start"), F.size("words").alias("length"), F.array_join("words", " ").alias("passage")))
    known = materialize(
        parts[0].unionByName(parts[1]).select("passage", F.explode_outer("item_ids").alias("item_id")).distinct(), f"{folder}/known"
    )
    runs = _around_hits(found, prints, size, passage)
    for n in lengths:
        runs = runs.unionByName(found.select(*KEYS, F.inline(_runs(words, _all_starts(words, n), n))))
    passages = materialize(runs.join(known, "passage", "left_semi"), f"{folder}/passages")
    shared = passages.select(*KEYS, "passage").distinct().join(known, "passage")
    met_items = shared.groupBy(KEYS).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    overlap = materialize(_words_covered(passages).join(met_items, KEYS), f"{folder}/overlap")
    return printed.select("doc_id", *KEYS, "n_words").join(overlap, KEYS, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
