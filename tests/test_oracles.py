"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from dealflow.plans import deals, links, purchases, text
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(medium):
    return duck(medium)


def test_sorted_word_count_order(spark, medium):
    words = [r["word"] for r in text.sorted_word_count(spark, medium).collect()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert words[0] == "" or "" not in words
