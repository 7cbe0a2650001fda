"""Corpus operators against brute force on small made-up tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re
import textwrap
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealflow.llm.bilinear import text_log_probabilities
from dealflow.llm.bit_slices import quantised, top_inner_products
from dealflow.llm.groups import connected_groups
from dealflow.llm.licenses import RULES, SENTENCES, find_licenses
from dealflow.llm.mixing import fill_targets, mix_sources, mixed_documents, repeating_weights, sainte_lague, word_count
from dealflow.llm.near_copies import BANDS, MARK_WORDS, ROWS, WORDS, _alike, near_copies
from dealflow.llm.quality import fit_quality
from dealflow.llm.revisits import canonical_url, resolve_revisits, resolved_pages
from dealflow.llm.scoring import score_column
from dealflow.llm.site_lines import drop_site_boilerplate
from dealflow.llm.toxicity import fit_toxicity
from dealflow.llm.winnowing import benchmark_overlap
from tests.llm.samples import documents

LOWER = {i: i + 32 for i in range(65, 91)}


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))


def letter_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))


def runs(words, size):
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_all_pairs(spark):
    docs = documents(spark)
    rows = [row for row in docs.collect() if row.doc_id is not None]
    sets = [(row.doc_id, runs(blank_words(row.text), 4)) for row in rows]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    got = near_copies(docs, size=4).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(s), group[i]) for i, s in sets
    }
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)
    assert near_copies(docs.limit(0)).count() == 0


def test_sketches_lose_fewer_pairs_than_bands(spark):
    hashes = BANDS * ROWS

    def profile(differing):
        bits = sum(1 << (2 * i) for i in range(differing))
        sketch = [(bits >> (64 * i)) & ((1 << 64) - 1) for i in range(WORDS)]
        return (100, [x - (1 << 64) if x >> 63 else x for x in sketch], [0] * MARK_WORDS)

    kind = "struct<n_shingles:long,sketch:array<long>,marks:array<long>>"
    pairs = spark.createDataFrame([(i, profile(0), profile(i)) for i in range(hashes + 1)], f"differing int, l {kind}, r {kind}")
    most = pairs.where(_alike("l", "r", 80)).agg(F.max("differing")).first()[0]
    lost = sum(math.comb(hashes, i) * 0.15**i * 0.85 ** (hashes - i) for i in range(most + 1, hashes + 1))
    assert most < hashes and lost < (1 - 0.8**ROWS) ** BANDS


def test_connected_groups_of_a_chain_and_a_star(spark, tmp_folder):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3)]
    got = dict(connected_groups(spark.createDataFrame(pairs, "a long, b long"), tmp_folder).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)} | {200: 200}


def test_benchmark_overlap_equals_window_search(spark):
    passage = "alpha Beta gamma ΟΔΟΣ.delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    docs = documents(spark, extra=(f"before {passage} after", passage[:40], passage.upper(), f"{passage} {passage}", "the short item"))
    items = [(1, passage), (2, passage), (3, "Short ITEM"), (4, None), (5, " . "), (None, "kara"), (10, "x " * 12)]
    windows = collections.defaultdict(set)
    for item_id, text in items:
        for window in runs(letter_words(text), 10):
            windows[window].add(item_id)
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == docs.count()
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got}
    for row in docs.where("doc_id IS NOT NULL").collect():
        words, hit, met = letter_words(row.text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    met |= windows[tuple(words[i : i + size])]
        assert found[row.doc_id] == (len(words), len(hit), sorted(str(i) for i in met if i is not None))
    none = benchmark_overlap(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_benchmark_overlap_of_repetitive_texts_takes_no_pairs_of_places(spark):
    docs = spark.createDataFrame([(1, "la " * 20_000), (2, "da di " * 10_000), (3, "la " * 9), (4, "so " + "la " * 10)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "la " * 2_000), (2, "di da " * 1_000), (3, "so la")], "item_id long, text string")
    started = time.monotonic()
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()}
    assert got == {1: (20_000, 20_000, ["1"]), 2: (20_000, 20_000, ["2"]), 3: (9, 0, []), 4: (11, 11, ["1", "3"])}
    assert time.monotonic() - started < 90


def test_site_lines_go_where_a_site_repeats_them(spark):
    rows = [(i, f"Menu \n\nstory {i}\nMenu", "en", "big", 1) for i in range(20)]
    rows += [(i, f"menu\nrare\nstory {i}", "en", "big", 1) for i in range(20, 22)]
    rows += [(30, "Menu\nMenu", "en", "small", 1), (31, "Menu", "en", None, 1), (32, None, "en", "big", 1), (33, "", "en", "big", 1)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, boilerplate_x long")
    got = drop_site_boilerplate(pages)
    assert got.columns == pages.columns
    text = {r.doc_id: r.text for r in got.collect()}
    assert text[3] == "\nstory 3" and text[20] == "menu\nrare\nstory 20"
    assert (text[30], text[31], text[32], text[33]) == ("Menu\nMenu", "Menu", None, "")


def test_passages_of_a_large_site_go_at_a_small_share(spark):
    pages = spark.range(2000).selectExpr(
        "id AS doc_id",
        "concat('story ', id, CASE WHEN id % 50 = 0 THEN '\\nSubscribe to our letter' WHEN id % 250 = 1 THEN '\\nYes.' ELSE '' END) AS text",
        "'big' AS source",
    )
    text = {r.doc_id: r.text for r in drop_site_boilerplate(pages).collect()}
    assert (text[50], text[251], text[2]) == ("story 50", "story 251\nYes.", "story 2")


def test_mixture_meets_targets(spark):
    docs = documents(spark)
    rows = mix_sources(docs, repeating_weights, block_words=4).collect()
    assert len(rows) == docs.count()
    assert sorted(map(tuple, mix_sources(docs, repeating_weights, block_words=4).select("size", "taken").collect())) == sorted(
        (r["size"], r.taken) for r in rows
    )
    by_source = collections.defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        by_source[row.source].append(row)
    for own in by_source.values():
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    mixed = mixed_documents(docs.where("doc_id > 0"), repeating_weights)
    plan = mix_sources(docs.where("doc_id > 0"), repeating_weights)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.agg(F.sum(word_count("text"))).first()[0] == plan.agg(F.sum("taken")).first()[0]
    assert mix_sources(docs.limit(0), repeating_weights).count() == 0


def test_small_sources_of_short_texts_meet_targets_over_many_shards(spark):
    docs = spark.range(2200).selectExpr(
        "id AS doc_id", "if(id < 2000, repeat('word ', 10), concat('w', id)) AS text", "if(id < 2000, 'big', 'small') AS source"
    )
    rows = mix_sources(docs, repeating_weights, shard_words=200).where("source = 'small'").collect()
    assert {row.target for row in rows} == {400.0}
    assert abs(sum(row.taken for row in rows) - 400) <= 32 and max(row.taken for row in rows) == 2


def test_apportionment_by_hand():
    assert sainte_lague([53, 24, 23], 7, [9, 9, 9]).tolist() == [3, 2, 2]
    assert sainte_lague([10, 10], 3, [9, 9]).tolist() == [2, 1]
    assert sainte_lague([90, 10], 10, [5, 9]).tolist() == [5, 5]
    assert fill_targets([100, 10, 100], [3, 1, 2], 240, 2) == pytest.approx([132, 20, 88])


def test_log_probabilities_are_normalised_and_beat_token_counts(spark):
    docs = documents(spark)
    rows = text_log_probabilities(docs).collect()
    assert len(rows) == docs.count()
    counts = collections.Counter()
    for row in docs.collect():
        if row.doc_id is None or zlib.crc32(str(row.doc_id).encode()) % 7 != 2:
            counts.update([*blank_words(row.text), None])
    total, texts = sum(counts.values()), {row.doc_id: row.text for row in docs.collect()}
    for row in rows:
        assert row.train_tokens == total and row.score <= 0
        if row.doc_id is not None:
            tokens = [*blank_words(texts[row.doc_id]), None]
            assert (row.n_tokens, row.n_known) == (len(tokens), sum(token in counts for token in tokens))
            base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens)
            assert row.base_score == pytest.approx(base)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_search_equals_sorted_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.1, None]), (303, [float("nan")] * 6), (304, []), (305, [1.0])]
    rows = spark.createDataFrame(vectors, "id long, vector array<double>").select("id", quantised("vector").alias("values"))
    sound = {i: np.resize(np.floor(np.array(v) * 256).astype(int), 6) if len(v) == 6 else np.array([256, 0, 0, 0, 0, 0]) for i, v in vectors if i < 301 or i == 305}
    sound[304] = np.zeros(6, int)
    expected = []
    for query in [i for i in sound if i % 50 == 0]:
        scores = sorted((-int(sound[query] @ v), i) for i, v in sound.items() if i != query)[:5]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    got = top_inner_products(rows, rows.where("id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in got] == expected
    assert top_inner_products(rows.limit(0), rows).count() == 0


def test_search_keeps_large_and_empty_vectors(spark):
    def found(vectors):
        rows = spark.createDataFrame(vectors, "id long, vector array<double>").select("id", quantised("vector").alias("values"))
        return [tuple(row) for row in top_inner_products(rows, rows.where("id = 0"), k=5).orderBy("rank").collect()]

    large = 2.0**40
    vectors = [(0, [1.0, -1.0]), (1, [large, 0.5]), (2, [-large, 0.0]), (3, []), (4, [float("inf"), 0.0])]
    assert found(vectors) == [(0, 1, 1, 2**56 - 2**15), (0, 2, 3, 0), (0, 3, 2, -(2**56))]
    with pytest.raises(Exception, match="inner product of vectors 0 and 1 does not fit in 64 bits"):
        found([(0, [large]), (1, [large])])
    with pytest.raises(Exception, match="component does not fit in 64 bits"):
        found([(0, [1.0]), (1, [1e300])])


def test_classifiers_learn_marked_texts(spark):
    rows = [row.text for row in documents(spark, count=200).collect()]
    # The insult is made up.
    marked = [f"{text or ''} you zorgle and {text or ''} zorgle" if i % 4 == 0 else text for i, text in enumerate(rows)]
    label = np.arange(len(rows)) % 4 == 0
    train, test = np.arange(len(rows)) % 5 != 0, np.arange(len(rows)) % 5 == 0
    for fit in (fit_toxicity, fit_quality):
        model = fit(pa.array([t for t, kept in zip(marked, train) if kept], pa.string()), label[train])
        scores = model.score(pa.array([t for t, kept in zip(marked, test) if kept], pa.string()))
        assert ((scores >= 0) & (scores <= 1)).all()
        assert ((scores >= 0.5) == label[test]).mean() > 0.9
    docs = documents(spark)
    assert docs.select(score_column(model, "text").alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()
    nothing = fit_toxicity(pa.array([], pa.string()), np.zeros(0))
    assert nothing.score(pa.array(["a", None]))[0] < 0.5


def test_licenses_by_sentence_order(spark):
    header = """/* Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *     http://www.apache.org/licenses/LICENSE-2.0 */"""
    wrapped = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met: and so on"
    texts = [header, "A story.\nReleased under the MIT License\nALL RIGHTS RESERVED. The end", wrapped, "I read about the MIT License.", "", None]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.licenses for row in got] == [["Apache-2.0"], ["All-rights-reserved", "MIT"], [], [], [], []]
    assert got[0].unexplained == [] and got[2].unexplained == ["bsd-grant"]


def test_every_license_rule_fires_on_its_own_sentences(spark):
    known = dict(SENTENCES)
    texts = [(i, " ".join(known[name].replace("...", "Jo Example").rstrip(":") + "." for name in names)) for i, (_, names) in enumerate(RULES)]
    got = find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(row.licenses, row.unexplained) for row in got] == [([name], []) for name, _ in RULES]


def test_license_files_with_wrapped_sentences_after_a_copyright_line(spark):
    known = dict(SENTENCES)
    # The holder is made up for the test.
    head = "Copyright (c) 2020 Jo Example\n\n"
    mit = f"MIT License\n\n{head}{textwrap.fill(known['mit-grant'], 78)}\n\n{textwrap.fill(known['mit-notice'], 78)}.\n"
    known["bsd-endorse"] = "Neither the name of Example Works, Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
    conditions = [textwrap.fill(f"{i}. {known[name]}.", 78) for i, name in enumerate(("bsd-source", "bsd-binary", "bsd-endorse"), 1)]
    bsd = "\n\n".join([head + textwrap.fill(known["bsd-grant"], 78), *conditions])
    texts = [mit, bsd, f"Licensed under CC BY 4.0\n{mit}"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.licenses for row in got] == [["MIT"], ["BSD-3-Clause"], ["CC-BY-4.0", "MIT"]]


def test_usual_license_notices(spark):
    gpl = """This library is free software; you can redistribute it and/or
    modify it under the terms of the GNU General Public License
    as published by the Free Software Foundation; either version 2
    of the License, or (at your option) any later version."""
    notices = {
        "This project is licensed under the MIT License.": ["MIT"],
        "## License\nThis project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
        gpl: ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "Distributed under the terms of the GNU GPL v3 or later": ["GPL-3.0-or-later"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n" + gpl.replace("version 2", "version 3"): ["GPL-3.0"],
        "The bridge was released under the mitigation plan.": [],
        "Tickets are available under the counter. GNU": [],
    }
    got = find_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [row.licenses for row in got] == list(notices.values())


def test_revisits_take_the_latest_earlier_response(spark):
    start = dt.datetime(2024, 1, 1, 10, 30)

    def capture(record, url, hours, tag, body=None, status=200):
        headers = None if tag is None else [("ETag", tag), ("Content-Length", "5"), ("Age", str(record))]
        time = None if hours is None else start + dt.timedelta(hours=hours)
        return (record, url, time, body is None, status if body else 304, headers, body, "x")

    rows = [
        capture(1, "http://www.Site.org/a?b=2&a=1#top", 0, '"v1"', "one"),
        capture(2, "https://site.org/a?a=1&b=2&utm_source=x", 0.1, 'W/"v1"'),
        capture(3, "http://site.org/a?a=1&b=2", 5, '"v2"', "two"),
        capture(4, "http://site.org:80/a?a=1&b=2", 50, '"v2"'),
        capture(5, "http://site.org/a?a=1&b=2", 51, '"v1"'),
        capture(6, "http://site.org/b", 1, '"v1"'),
        capture(7, None, 1, None),
        capture(8, "http://site.org/a?a=1&b=2", 60, '"bad"', "error page", 500),
        capture(9, "http://site.org/a?a=1&b=2", 61, '"v2"'),
    ]
    schema = "record_id long, url string, captured_at timestamp, is_revisit boolean, status int, headers array<struct<name:string,value:string>>, body string, page string"
    captures = spark.createDataFrame(rows, schema)
    got = {r.record_id: (r.outcome, r.response_id, r.body) for r in resolved_pages(captures).collect()}
    assert got == {
        2: ("resolved", 1, "one"),
        4: ("resolved", 3, "two"),
        5: ("changed", None, None),
        6: ("missing", None, None),
        7: ("missing", None, None),
        9: ("resolved", 3, "two"),
    }
    merged = {tuple(h) for h in resolve_revisits(captures).where("record_id = 4").first().headers}
    assert merged == {("ETag", '"v2"'), ("Content-Length", "5"), ("Age", "4")}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://WWW.A.com"))).first()[0] == "a.com/"
