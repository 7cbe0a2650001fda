"""Link parsing, degrees and PageRank against hand-computed values."""

from __future__ import annotations

import pytest

from dealflow.operators import graph

# A ten-line link list with two repeated edges (five pages, shortened to initials).
SAMPLE = ["t,e", "t,p", "t,c", "e,c", "e,s", "s,p", "p,s", "s,p", "c,e", "c,e"]


def edges(spark, values):
    return graph.parse_edges(spark.createDataFrame([(v,) for v in values], "value string"))


def ranks(df):
    return {r["node"]: r["rank"] for r in df.collect()}


@pytest.mark.parametrize(
    "rounds,expected",
    [
        (0, {"c": 1.0, "e": 1.0, "p": 1.0, "s": 1.0, "t": 1.0}),
        (1, {"c": 0.858333, "e": 1.283333, "p": 1.283333, "s": 1.425}),
        (2, {"c": 0.695417, "e": 0.879583, "p": 1.36125, "s": 1.78625}),
        (10, {"c": 0.340782, "e": 0.442023, "p": 1.623601, "s": 1.790467}),
    ],
)
def test_pagerank_sample(spark, rounds, expected):
    got = ranks(graph.pagerank(edges(spark, SAMPLE), rounds))
    assert got.keys() == expected.keys()
    for node, value in expected.items():
        assert got[node] == pytest.approx(value, abs=1e-6)


def test_pagerank_chain_drops_out(spark):
    e = edges(spark, ["a,b", "b,c"])
    assert ranks(graph.pagerank(e, 1)) == pytest.approx({"b": 1.0, "c": 1.0})
    assert ranks(graph.pagerank(e, 2)) == pytest.approx({"c": 1.0})
    assert ranks(graph.pagerank(e, 3)) == {}


def test_keep_all_nodes(spark):
    got = ranks(graph.pagerank(edges(spark, ["a,b", "b,c"]), 2, keep_all_nodes=True))
    assert got == pytest.approx({"a": 0.15, "b": 0.2775, "c": 1.0})


def test_parse_edges_rules(spark):
    e = edges(spark, ["a,b,extra", "lonely", "", " Home,home", "x,x"])
    assert sorted(tuple(r) for r in e.collect()) == [(" Home", "home"), ("a", "b"), ("x", "x")]


def test_degrees_sum_to_edges(spark):
    d = graph.degrees(edges(spark, SAMPLE + ["x,x"])).collect()
    n_edges = graph.distinct_edges(edges(spark, SAMPLE + ["x,x"])).count()
    assert sum(r["out_degree"] for r in d) == n_edges == sum(r["in_degree"] for r in d)
    x = [r for r in d if r["node"] == "x"][0]
    assert (x["out_degree"], x["in_degree"]) == (1, 1)


def test_adjacency_sorted(spark):
    rows = {r["src"]: (r["dsts"], r["out_degree"]) for r in graph.adjacency(edges(spark, SAMPLE)).collect()}
    assert rows["t"] == (["c", "e", "p"], 3)
    assert rows["c"] == (["e"], 1)


def test_until_stable_law(spark):
    e = edges(spark, SAMPLE)
    run = graph.pagerank_run(e, 100, tolerance=1e-6)
    assert run.rounds < 100
    again = ranks(graph.pagerank_run(e, run.rounds + 1).ranks)
    final = ranks(run.ranks)
    assert again.keys() == final.keys()
    assert max(abs(again[k] - final[k]) for k in final) <= 1e-5


def test_partitions_follow_the_links(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        g = graph._Graph(edges(spark, SAMPLE), None)
        try:
            assert g.partitions == g.edges.rdd.getNumPartitions() == 12
        finally:
            g.release()
        assert graph.pagerank_run(edges(spark, SAMPLE), 3, tolerance=1e-6).rounds == 3
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def brute_pagerank(pairs, rounds, keep_all=False):
    edges = sorted(set(pairs))
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    nodes = {s for s, _ in edges} | {d for _, d in edges}
    ranks = {n: 1.0 for n in (nodes if keep_all else out)}
    for _ in range(rounds):
        got = {}
        for s, dsts in out.items():
            if s in ranks:
                for d in dsts:
                    got[d] = got.get(d, 0.0) + ranks[s] / len(dsts)
        if keep_all:
            ranks = {n: 0.15 + 0.85 * got.get(n, 0.0) for n in nodes}
        else:
            ranks = {n: 0.15 + 0.85 * v for n, v in got.items()}
    return ranks


@pytest.mark.parametrize("keep_all", [False, True])
def test_hot_source_is_salted(spark, keep_all):
    import random

    rng = random.Random(7)
    pages = [f"p{i}" for i in range(60)]
    pairs = [("hub", p) for p in pages]  # one page links to every other page
    pairs += [(rng.choice(pages), rng.choice(pages + ["hub"])) for _ in range(80)]
    e = edges(spark, [f"{s},{d}" for s, d in pairs])
    g = graph._Graph(e, 4)
    try:
        hot = {r["node"]: r["salts"] for r in g.hot.collect()}
        assert list(hot) == ["hub"] and hot["hub"] > 1 and g.salted
    finally:
        g.release()
    got = ranks(graph.pagerank(e, 6, keep_all_nodes=keep_all, partitions=4))
    want = brute_pagerank(pairs, 6, keep_all)
    assert got.keys() == want.keys()
    for node in want:
        assert got[node] == pytest.approx(want[node], abs=1e-9)
