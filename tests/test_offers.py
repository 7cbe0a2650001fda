"""Shared buyers, near deals and rivals against searches over all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealflow.operators import nearby, ranges, similar
from dealflow.operators.nearby import nearest_overlapping
from dealflow.operators.ranges import in_ranges, members_in_ranges, utc_seconds
from dealflow.operators.similar import most_similar
from dealflow.plans import offers
from tests.oracle import compare, duck


@pytest.mark.parametrize("busy_from", [1, 3, 200])
def test_similar_deals_whatever_counts_as_busy(spark, odd, small, busy_from):
    for folder in (odd, small):
        ok, message = compare(offers.similar_deals(spark, folder, busy_from=busy_from), duck(folder), offers.MOST_SHARED_BUYERS_SQL)
        assert ok, message


def test_similar_sets_with_one_member_everywhere(spark):
    rng = random.Random(4)
    sets = {i: {0, *rng.sample(range(1, 12), rng.choice([0, 0, 1, 2, 5]))} for i in range(60)}
    rows = [(i, m, "x") for i, own in sets.items() for m in own] * 2 + [(None, 1, "x"), (3, None, "x")]
    for busy_from in (2, 20):
        found = most_similar(spark.createDataFrame(rows, "item long, member long, size string"), 4, busy_from)
        got = {(r.item, r.rank): (r.other, r.shared, round(r.similarity, 9)) for r in found.collect()}
        want = {}
        for i, own in sets.items():
            others = sorted((-len(own & o) / len(own | o), j, len(own & o)) for j, o in sets.items() if j != i)
            want |= {(i, rank): (j, shared, round(-s, 9)) for rank, (s, j, shared) in enumerate(others[:4], 1)}
        assert got == want


def test_tasks_grow_with_the_pairs_they_make(spark, monkeypatch):
    monkeypatch.setattr(similar, "TASK_PAIRS", 100, raising=False)
    # 40 members of 10 items each make 45 pairs each: few bytes, 1800 pairs.
    rows = [(item, member) for member in range(40) for item in range(member, member + 10)]
    pairs = similar._quiet_pairs(spark.createDataFrame(rows, "item long, member long"))
    assert ", 18), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.a, r.b): r.quiet for r in pairs.collect()} == Counter(
        (a, b) for m in range(40) for a in range(m, m + 10) for b in range(a + 1, m + 10)
    )
    sets = spark.createDataFrame(rows, "item long, member long")
    found = [{tuple(r) for r in most_similar(sets, 3, busy_from).collect()} for busy_from in (5, 200)]
    assert found[0] == found[1] and len(found[0]) == 49 * 3


def kilometres(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p[:2]] for p in (a, b))
    square = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(square)))


def check_nearest(found, points, k):
    got = {}
    for row in found.collect():
        got.setdefault(row.id, {})[row.rank] = row
    for i, p in points.items():
        others = {j: kilometres(p, o) for j, o in points.items() if j != i and p[2] <= o[3] and o[2] <= p[3]}
        rows = got.pop(i, {})
        assert sorted(rows) == list(range(1, min(k, len(others)) + 1))
        assert len({row.neighbour_id for row in rows.values()}) == len(rows)
        for (rank, row), distance in zip(sorted(rows.items()), sorted(others.values())):
            assert row.distance_km == pytest.approx(distance, abs=1e-6)
            assert others[row.neighbour_id] == pytest.approx(row.distance_km, abs=1e-6)
    assert not got


def test_near_points_are_not_broadcast(spark, no_broadcasts):
    points = {i: (i % 9, i % 7 * 3.0, "a", "b") for i in range(100)}
    rows = [(i, float(lat), lon, start, end) for i, (lat, lon, start, end) in points.items()]
    check_nearest(nearest_overlapping(spark.createDataFrame(rows, "id long, lat double, lon double, starts string, ends string"), 3), points, 3)


def test_nearest_on_the_globe(spark):
    rng = random.Random(9)
    places = [(0.0, 180.0), (0.0, -180.0), (0.1, -179.9), (89.9, 10.0), (89.9, -170.0), (-90.0, 0.0)]
    places += [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(60)] + [(51.5, -0.1)] * 150
    places += [(51.5 + rng.random() / 1000, -0.1 + rng.random() / 1000) for _ in range(80)]
    points = {}
    for i, (lat, lon) in enumerate(places):
        start = rng.randint(10, 60)
        points[i] = (lat, lon, f"2014-{start}", f"2014-{start + rng.choice([0, 3, 30])}")
    points[1000] = (10.0, 10.0, "1999-01", "1999-02")
    rows = [(i, *p) for i, p in points.items()] + [(2000, None, 1.0, "2014-10", "2014-90"), (2001, 1.0, 1.0, None, "2014-90")]
    found = nearest_overlapping(spark.createDataFrame(rows, "id long, lat double, lon double, starts string, ends string"), 4)
    check_nearest(found, points, 4)


def test_few_cells_hold_all_points_within_an_edge(spark):
    rng = random.Random(2)
    places = [(90.0, 0.0), (-90.0, 7.0), (0.0, 0.0), (0.0, 180.0), (0.0, -180.0), (0.0, 90.0)]
    places += [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(100)]
    rows = []
    for level in range(nearby.LEVELS):
        reach = math.degrees(0.999 * nearby.COARSEST / nearby.FINER**level)
        for lat, lon in places:
            near = max(-90.0, min(90.0, lat + rng.uniform(-1, 1) * reach))
            rows.append((len(rows), level, lat, lon, near, lon))
    points = spark.createDataFrame(rows, "id long, level int, lat double, lon double, near_lat double, near_lon double")
    searched = nearby._with_cells_around(points.select("id", "level", "lat", "lon"))
    near = points.select("id", "level", F.col("near_lat").alias("lat"), F.col("near_lon").alias("lon"))
    assert near.withColumn("cell", nearby._cell(F.col("level"))).join(searched.select("id", "cell"), ["id", "cell"]).count() == len(rows)
    # A cell and those that touch it are 27; the sphere passes through about half of them.
    assert searched.count() < 15 * len(rows)


def test_near_points_without_rows_and_with_repeated_rows(spark):
    kind = "id long, lat double, lon double, starts string, ends string"
    assert nearest_overlapping(spark.createDataFrame([], kind), 2).count() == 0
    rows = [(1, 1.0, 1.0, "a", "c"), (2, 1.0, 2.0, "b", "d"), (3, 50.0, 1.0, "x", "z")] * 2 + [(None, 1.0, 1.0, "a", "c")]
    found = nearest_overlapping(spark.createDataFrame(rows, kind), 3)
    assert sorted((r.id, r.rank, r.neighbour_id) for r in found.collect()) == [(1, 1, 2), (1, 2, 2), (1, 3, 2), (2, 1, 1), (2, 2, 1), (2, 3, 1)]


def test_nearby_deals(spark, medium):
    table = spark.read.parquet(f"{medium}/deals.parquet")
    lat, lon = offers.coordinates(F.col("lat_long_array"))
    rows = table.select("id", lat.alias("lat"), lon.alias("lon"), "offer_starts_at", "offer_ends_at").dropna().collect()
    check_nearest(offers.nearby_deals(spark, medium), {r[0]: tuple(r)[1:] for r in rows}, 5)


def test_market_share(spark, odd, medium):
    for folder in (odd, medium):
        ok, message = compare(offers.deal_market_share(spark, folder), duck(folder), offers.SHARE_OF_CITY_BUYERS_SQL)
        assert ok, message


def test_ranges_of_any_length_meet_an_event_once(spark):
    rng = random.Random(2)
    day = 86_400
    ranges = [(i, rng.choice("ab"), start, start + rng.choice([-1, 0, 5, day, 40 * day, 400 * day, 4000 * day])) for i, start in enumerate(rng.choices(range(-50 * day, 900 * day), k=80))]
    events = [(rng.choice("ab"), v, rng.choice([rng.randint(-60 * day, 1000 * day), rng.randint(0, 1000) * day])) for v in range(400)]
    found = in_ranges(
        spark.createDataFrame(ranges, "id long, place string, starts long, ends long"),
        spark.createDataFrame(events * 2, "place string, value long, at long"),
        "place",
        ["value"],
    )
    want = sorted((i, v) for i, p, s, e in ranges for q, v, at in events if p == q and s <= at <= e)
    assert sorted((r.id, r.value) for r in found.collect()) == want


def test_times_in_both_forms(spark):
    texts = ["1970-01-02 00:00:01", "1970-01-02T00:00:01Z", "1970-01-02", "1970-13-02 00:00:00", "1970-01-02 24:00:00", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(utc_seconds("t").alias("s")).collect()
    assert [r.s for r in rows] == [86_401, 86_401, None, None, None, None, None]


def test_members_in_ranges_of_any_length(spark, monkeypatch):
    # Places are split by item, as large ones are.
    monkeypatch.setattr(ranges, "PLACE_EVENTS", 100)
    draw, day = random.Random(4), 86_400
    events = [(draw.randrange(12), draw.randrange(25), draw.randrange(2), draw.randrange(900 * day)) for _ in range(600)]
    asked = [(item, item % 2, start := draw.randrange(800 * day), start + draw.choice([0, 5, 32, 33, 128, 600]) * day) for item in range(40)]
    want = set()
    for item, place, starts, ends in asked:
        inside = {(what, who) for what, who, where, at in events if where == place and starts <= at <= ends}
        counts = Counter(what for what, _ in inside)
        own = counts.pop(item, 0)
        rival = min(counts, key=lambda what: (-counts[what], what), default=None)
        if inside:
            want.add((item, place, starts, ends, len({who for _, who in inside}), own, rival, counts.get(rival, 0)))
    found = members_in_ranges(
        spark.createDataFrame(asked, "item long, place long, starts long, ends long"),
        spark.createDataFrame(events + events[:50], "item long, member long, place long, at long"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
