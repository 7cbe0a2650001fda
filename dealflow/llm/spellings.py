"""Rare spellings of common words, found by pivotal grams.

Words that differ by one character keep at least one of any two disjoint pairs of
letters.  Each word therefore offers its two rarest disjoint pairs (its pivots) and
looks for the pivots of others among its three rarest pairs (its prefix): of two near
words, the one whose prefix reaches further finds a pivot of the other there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import materialize, run_dir

# Basic Latin letters and the letters of Latin-1, with the two signs among them.
LETTER = "[A-Za-zÀ-ÿ]"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Words counted in a task before their counts are passed on.
COUNTED = 200_000


def _counted(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    words = re.compile(f"{LETTER}{{{least_length},}}")

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, _COUNTS)
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column("text"):
            text = (text.as_py() or "").encode().translate(_LOWER).decode()
            counts.update(words.findall(text))
            if len(counts) > COUNTED:
                yield flush()
    yield flush()


_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def word_counts(documents: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Words (runs of letters, A-Z lower-cased) with the number ``n`` of their occurrences in all texts."""
    counts = documents.select("text").mapInArrow(lambda batches: _counted(batches, least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _disjoint(pairs: list[tuple[int, int]]) -> list[int]:
    """Places of the two disjoint letter pairs that are rarest together, of (place, frequency) in order of place."""
    # best[k]: frequency and places of the best choice of k pairs that end before the current place.
    best: list[list[tuple[int, list[int]]]] = [[(0, [])], [], []]
    for place, frequency in pairs:
        for taken in (1, 0):
            free = [choice for choice in best[taken] if not choice[1] or choice[1][-1] + 2 <= place]
            if free:
                total, places = min(free)
                best[taken + 1].append((total + frequency, [*places, place]))
    return min(best[2])[1]


def _kept_parts(word: str, place: int, length: int) -> Iterator[str]:
    """What a word shares with another of ``length`` characters if one edit leaves the pair at ``place`` alone.

    The edit lies before the pair or after it.  A long side is cut in halves, of
    which the edit leaves one alone too.
    """
    own, after = len(word), min(len(word), length) - place - 2
    if after < 4:
        yield f"<{word[: place + 2]}"
    else:
        half = after // 2
        yield f"<{word[: place + 2 + half]}"
        yield f"<{word[: place + 2]}-{word[own - after + half :]}"
    before = min(place, place + length - own)
    if 0 <= before < 4:
        yield f">{word[place:]}"
    elif before >= 4:
        half = before // 2
        yield f">{word[:half]}-{word[place:]}"
        yield f">{word[place - before + half :]}"


def _keyed(batches: Iterator[pa.RecordBatch], frequencies: dict[str, int], pivots: bool) -> Iterator[pa.RecordBatch]:
    """Words with the parts around their pivots, or around their prefix pairs, that a near word shares."""
    for batch in batches:
        rows = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            ranked = sorted((frequencies[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
            if pivots:
                places = _disjoint(sorted((place, frequency) for frequency, _, place in ranked[:3]))
            else:
                places = [place for *pair, place in ranked if pair <= list(ranked[2][:2])]
            own = len(word)
            for length in (own - 1, own, own + 1):
                lengths = f"{own} {length}" if pivots else f"{length} {own}"
                rows += [(word, n, lengths + part) for place in places for part in _kept_parts(word, place, length)]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, _KEYS.types)], schema=_KEYS)


_KEYS = pa.schema([("word", pa.string()), ("n", pa.int64()), ("part", pa.string())])


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """All pairs (word, other, other_n) of words with one inserted, deleted or replaced character between them.

    ``words`` has distinct words of at least four characters and their counts ``n``.
    Its letter pairs are counted on the driver: letters are few, so pairs are too.
    """
    places = F.explode(F.sequence(F.lit(1), F.length("word") - 1))
    pairs = words.select("word", places.alias("place")).select(F.substring("word", F.col("place"), F.lit(2)).alias("pair"))
    frequencies = {pair: n for pair, n in pairs.groupBy("pair").count().collect()}
    # A word's keys take many times its own room, so the words are dealt to all tasks first.
    dealt = words.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def keyed(pivots: bool, name: str) -> DataFrame:
        keys = dealt.mapInArrow(lambda batches: _keyed(batches, frequencies, pivots), "word string, n long, part string")
        return keys.select("part", F.col("word").alias(name), F.col("n").alias(f"{name}_n"))

    # Spark judges the keys by the far smaller file of words, so it would hold them all in memory: merge instead.
    found = materialize(
        keyed(True, "a").hint("merge").join(keyed(False, "b"), "part").where("a != b AND levenshtein(a, b, 1) = 1").drop("part").distinct(),
        f"{folder}/near",
    )
    turned = found.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n"))
    return found.unionByName(turned).distinct().select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The last form (``root``) that each word's forms lead to, by doubling the step each round."""
    step = 0
    heads = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    while True:
        step += 1
        onward = heads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(heads.join(onward.hint("merge"), "root", "left").select("word", "root", "next"), f"{folder}/{step}")
        if moved.where("next IS NOT NULL").isEmpty():
            return heads
        heads = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of every word of the texts.

    Words are runs of letters with A-Z lower-cased, of at least ``least_length``
    characters and ``least_count`` occurrences.  Two words are near if one
    character is inserted, deleted or replaced between them.  Returns one row per
    word: word, form (its most frequent near word, if at least ``ratio`` times as
    frequent; ties: the first in code-point order; else null), root (the last word
    that forms lead to, the word itself if none), n, n_near (number of near words)
    and form_n.

    Null texts have no words, repeated rows count as often as they occur, and a
    table without words gives no rows.  Only ``text`` is read.
    """
    if least_length < 4:
        raise ValueError("words of under four characters have no two disjoint pairs to choose from")
    folder = run_dir(documents.sparkSession, "spellings")
    words = materialize(word_counts(documents, least_length, least_count), f"{folder}/words")
    best = F.min_by("other", F.struct(-F.col("other_n"), "other"))
    near = near_words(words, folder).groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("form"), F.max("other_n").alias("form_n")
    )
    usual = F.col("form_n") >= ratio * F.col("n")
    placed = materialize(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        f"{folder}/placed",
    )
    roots = _roots(placed.where("form IS NOT NULL"), f"{folder}/roots")
    return placed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
