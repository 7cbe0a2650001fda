"""Spelling variants against a search over all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from dealflow.llm.spellings import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, length, count, ratio):
    upper = {i: i + 32 for i in range(65, 91)}
    words = Counter(w for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(upper)))
    words = {w: n for w, n in words.items() if len(w) >= length and n >= count}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def misspelled_texts(seed: int) -> list[str | None]:
    """Made-up texts whose words lose, gain or change letters, also several times in a row."""
    rng = random.Random(seed)
    stems = ["".join(rng.choices("aabcdeéÀn", k=rng.randint(4, 14))) for _ in range(12)] + ["aaaaaa", "ababababab"]
    texts: list[str | None] = [None, "", "--- 123"]
    for stem in stems:
        word, n = stem, rng.choice([40, 200, 900])
        while n:
            texts.append(f"{word} " * n + "x" * rng.randint(0, 3))
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", rng.choice("abÉ"), word[place] + rng.choice("aé")]) + word[place + 1 :]
            n //= rng.choice([1, 2, 5, 6])
            if rng.random() < 0.1:
                break
    return texts


@pytest.mark.parametrize("seed, length", [(1, 6), (2, 4), (3, 5)])
def test_equals_search_over_all_pairs(spark, seed, length):
    texts = misspelled_texts(seed)
    documents = spark.createDataFrame([(text, "x", 1) for text in texts], "text string, word string, n int")
    found = spelling_variants(documents, least_length=length, least_count=3, ratio=5)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(texts, length, 3, 5)


def test_forms_lead_to_the_last_one(spark):
    # Made-up chain: each spelling is five times as frequent as the one before.
    words = ["kitchens", "kitchenz", "kitchynz", "kitchyn", "kytchyn"]
    documents = spark.createDataFrame([(f"{word} " * 5**i,) for i, word in enumerate(words, 1)], "text string")
    roots = {row.word: row.root for row in spelling_variants(documents).collect()}
    assert roots == dict.fromkeys(words, "kytchyn")


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_keys_of_words_are_not_broadcast(spark, no_broadcasts):
    texts = ["kitchen kitchen kitchen kitchen kitchen kitchn"]
    found = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), 6, 1, 5)
    assert {tuple(row) for row in found.collect()} == expected(texts, 6, 1, 5)
