"""Triangles, mutually linked pages, and buyers reached from stored days."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dealflow.operators.graph import mutual_groups, triangles
from dealflow.plans import links, reach
from tests.oracle import compare, duck


def test_triangles_match_reference_sql(spark, odd, medium):
    for folder in (odd, medium):
        ok, message = compare(links.page_triangles(spark, folder), duck(folder), links.TRIANGLES_SQL)
        assert ok, message


def test_triangles_around_hubs(spark):
    # Two hubs share all their neighbours: every neighbour closes one triangle with them.
    rows = [("hub", "other")] + [(hub, f"p{i}") for i in range(500) for hub in ("hub", "other")] + [("self", "self")]
    got = {r.node: (r.neighbours, r.triangles) for r in triangles(spark.createDataFrame(rows, "src string, dst string")).collect()}
    assert (got["hub"], got["other"], got["p7"], got["self"]) == ((501, 500), (501, 500), (2, 1), (0, 0))


def groups_by_search(rows):
    nodes = {n for row in rows for n in row}
    onward = {n: {b for a, b in rows if a == n} for n in nodes}
    reached = {}
    for n in nodes:
        seen, open_ = {n}, [n]
        while open_:
            for b in onward[open_.pop()] - seen:
                seen.add(b)
                open_.append(b)
        reached[n] = seen
    groups = {n: {m for m in reached[n] if n in reached[m]} for n in nodes}
    return {(n, min(g), len(g)) for n, g in groups.items()}


@pytest.mark.parametrize("seed, count, links_each", [(1, 40, 1.1), (2, 40, 1.6), (3, 12, 2.5)])
def test_mutual_groups_equal_search(spark, seed, count, links_each):
    rng = random.Random(seed)
    rows = [(f"n{rng.randrange(count)}", f"n{rng.randrange(count)}") for _ in range(int(count * links_each))]
    rows += [("chain1", "chain2"), ("chain2", "chain3"), ("self", "self"), ("x", "y"), ("y", "z"), ("z", "x"), ("z", "n1")]
    got = mutual_groups(spark.createDataFrame(rows, "src string, dst string")).collect()
    assert {tuple(r) for r in got} == groups_by_search(rows) and len(got) == len(groups_by_search(rows))


def test_linked_page_groups(spark, small):
    rows = [tuple(r) for r in links.distinct_links(spark, small).collect()]
    assert {tuple(r) for r in links.linked_page_groups(spark, small).collect()} == groups_by_search(rows)


def key(row):
    return tuple(row)[:6]


def test_reach_is_near_the_exact_count(spark, odd, medium):
    for folder in (odd, medium):
        exact = {r[:6]: r[6:] for r in duck(folder).execute(reach.EXACT_REACH_SQL).fetchall()}
        got = {key(r): (r.purchases, r.buyers_est) for r in reach.buyer_reach(spark, folder).collect()}
        assert got.keys() == exact.keys()
        errors = [abs(got[k][1] - buyers) - 1 for k, (_, buyers) in exact.items()]
        assert all(got[k][0] == purchases for k, (purchases, _) in exact.items())
        assert all(error <= 0.15 * exact[k][1] for error, k in zip(errors, exact))
        assert sum(error <= 0.05 * exact[k][1] for error, k in zip(errors, exact)) >= 0.99 * len(exact)


def test_a_new_day_joins_stored_ones(spark, small, tmp_folder):
    bought, deals = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("purchases", "deals"))
    last = bought.agg(F.max("purchase_day")).first()[0]
    before, new = bought.where(F.col("purchase_day") < last), bought.where(F.col("purchase_day") == last)
    reach.store_days(before, deals, f"{tmp_folder}/days")
    for _ in range(2):
        reach.store_days(new, deals, f"{tmp_folder}/days")
    got = reach.reach(spark, f"{tmp_folder}/days")
    assert sorted(map(str, got.collect())) == sorted(map(str, reach.buyer_reach(spark, small).collect()))
