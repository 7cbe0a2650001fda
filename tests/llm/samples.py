"""Small made-up documents, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node long, words string"


def documents(spark, extra=(), count: int = 60):
    """Random texts, near and exact copies, null and empty ones; with columns whose names operators use inside."""
    rng = random.Random(3)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "nu", "É", "s'") for b in ("ra", "te", "vo", "x.", "Y")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 12, 40, 90]))) for _ in range(count)]
    for i in range(0, count, 6):
        words = texts[i].split()
        words[-1] = "changed"
        texts += [" ".join(words), texts[i].upper(), texts[i] + "\n" + texts[i]]
    texts += [None, "", " \t\n", "one", "long " * 30_000, *extra]
    rows = [(i, text, "en", [None, "a", "b", "c"][i % 4], None, 0.5, 1, "x") for i, text in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None, None, None, None), (None, None, None, "a", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
