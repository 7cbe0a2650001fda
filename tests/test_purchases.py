"""Ratings, splits, latest state and the feed merge on small inline rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dealflow.operators import purchases as ops
from dealflow.operators.deals import deal_series
from dealflow.operators.relational import hash_split
from dealflow.plans import purchases as plans
from dealflow.schemas import PURCHASES

COLS = [f.name for f in PURCHASES.fields]


def rows(spark, dicts):
    full = [tuple(d.get(c) for c in COLS) for d in dicts]
    return spark.createDataFrame(full, PURCHASES)


def test_implicit_ratings(spark):
    # Purchase rows made up for the test.
    df = rows(
        spark,
        [
            {"purchase_id": 1, "person_id": 1, "deal_id": 2, "aasm_state": "paid"},
            {"purchase_id": 2, "person_id": 1, "deal_id": 2, "aasm_state": "authorized"},
            {"purchase_id": 3, "person_id": 1, "deal_id": 3, "aasm_state": "Paid"},
            {"purchase_id": 4, "person_id": 1, "deal_id": 3, "aasm_state": " paid"},
            {"purchase_id": 5, "person_id": 1, "deal_id": 3, "aasm_state": None},
            {"purchase_id": 6, "person_id": None, "deal_id": 3, "aasm_state": "paid"},
        ],
    )
    got = sorted(tuple(r) for r in ops.ratings(df).collect())
    assert got == [(1, 2, 1.0), (1, 2, 1.0), (1, 3, 0.0), (1, 3, 0.0), (1, 3, 0.0)]


def test_ids_outside_32_bits_fail(spark):
    df = rows(spark, [{"purchase_id": 1, "person_id": 2**40, "deal_id": 2, "aasm_state": "paid"}])
    with pytest.raises(Exception, match="outside 32 bits"):
        ops.ratings(df).collect()


def test_latest_state_order(spark):
    # Purchase versions made up for the test.
    df = rows(
        spark,
        [
            {"purchase_id": 1, "charged_at": "2014-01-01", "aasm_state": "paid", "city_id": 1},
            {"purchase_id": 1, "charged_at": "2014-01-02", "aasm_state": "refunded", "city_id": 1},
            {"purchase_id": 1, "charged_at": "2014-01-02", "aasm_state": "refunded", "city_id": 1},
            {"purchase_id": 2, "charged_at": None, "aasm_state": "paid"},
            {"purchase_id": 2, "charged_at": "2014-01-01", "aasm_state": None},
            {"purchase_id": 3, "charged_at": "x", "aasm_state": "a", "city_id": 9},
            {"purchase_id": 3, "charged_at": "x", "aasm_state": "a", "city_id": 10},
            {"purchase_id": None, "charged_at": "z"},
        ],
    )
    got = {r["purchase_id"]: r for r in ops.latest_state(df).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["aasm_state"] == "refunded"
    assert got[2]["charged_at"] == "2014-01-01"
    assert got[3]["city_id"] == 9  # "9" > "10" as text


def test_latest_state_shuffles_each_value_once_and_keeps_it_exact(spark):
    # Purchases with extreme and empty values made up for the test.
    extremes = [
        {"purchase_id": 1, "person_id": -(2**63), "city_id": 2**31 - 1, "latitude": -0.0, "longitude": 1.401298464324817e-45, "revenue_at_offer_end": 0.1 + 0.2},
        {"purchase_id": 2, "latitude": math.inf, "longitude": 16777216.0, "revenue_at_offer_end": 5e-324, "promo_code": "", "deal_type": "null"},
        {"purchase_id": 3, "net_revenue_at_offer_end": 1.7976931348623157e308, "revenue_at_offer_end": 2e-3, "discount": 0.10000000149011612},
        {"purchase_id": 4},
        {"purchase_id": 5, "revenue_at_offer_end": math.nan, "latitude": -math.inf},
    ]
    df = rows(spark, extremes * 3)
    latest = ops.latest_state(df)
    assert latest.dtypes == df.dtypes
    assert sorted(map(str, latest.collect())) == sorted(map(str, rows(spark, extremes).collect()))
    # Spark names the columns that it computes for a window's order _w0, _w1, ...
    assert "_w0" not in latest._jdf.queryExecution().optimizedPlan().toString()


def test_feed_merge(spark):
    # Current rows and feed rows made up for the test.
    base = rows(
        spark,
        [
            {"purchase_id": 1, "charged_at": "2014-01-01 10:00:00", "aasm_state": "paid", "deal_id": 5},
            {"purchase_id": 2, "charged_at": "2014-01-01 10:00:00", "aasm_state": "paid", "deal_id": 6},
        ],
    )
    feed = rows(
        spark,
        [
            {"purchase_id": 1, "charged_at": "2014-01-03 00:00:00", "aasm_state": "refunded"},
            {"purchase_id": 1, "charged_at": "2014-01-02 00:00:00", "aasm_state": "voided"},
            {"purchase_id": 2, "charged_at": "2014-01-01 10:00:00", "aasm_state": "paid", "deal_id": 7},
            {"purchase_id": 3, "charged_at": "2014-01-05", "aasm_state": "paid", "deal_id": 8},
            {"purchase_id": 4, "charged_at": "2014-01-05", "aasm_state": "voided"},
        ],
    )
    got = {r["purchase_id"]: r for r in ops.merge_feed(base, feed).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1]["aasm_state"], got[1]["charged_at"], got[1]["deal_id"]) == ("refunded", "2014-01-03 00:00:00", 5)
    assert got[2]["deal_id"] == 7  # a full record wins a tie with the current row
    again = {r["purchase_id"]: tuple(r) for r in ops.merge_feed(ops.merge_feed(base, feed), feed).collect()}
    assert again == {k: tuple(v) for k, v in got.items()}


def test_hash_split_is_per_pair_and_balanced(spark):
    df = spark.range(20000).select(
        (F.col("id") % 4000).cast("int").alias("user_id"), (F.col("id") % 7).cast("int").alias("deal_id")
    )
    parts = hash_split(df, ["user_id", "deal_id"], plans.SPLIT_WEIGHTS, seed=0)
    per_pair = parts.groupBy("user_id", "deal_id").agg(F.countDistinct("part").alias("n"))
    assert per_pair.filter("n > 1").count() == 0
    pairs = parts.select("user_id", "deal_id", "part").distinct()
    p = pairs.count()
    shares = {r["part"]: r["count"] for r in pairs.groupBy("part").count().collect()}
    for name, s in plans.SPLIT_WEIGHTS:
        assert abs(shares[name] - p * s) <= 4 * math.sqrt(p * s * (1 - s))
    again = hash_split(df.repartition(3), ["user_id", "deal_id"], plans.SPLIT_WEIGHTS, seed=0)
    assert again.exceptAll(parts).count() == 0


def test_rating_sample_size(spark, medium):
    n = plans.purchase_ratings(spark, medium).count()
    got = plans.rating_sample(spark, medium)
    k = got.count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    assert got.exceptAll(plans.purchase_ratings(spark, medium)).count() == 0
    assert plans.rating_sample(spark, medium).exceptAll(got).count() == 0


def test_approx_distinct_buyers(spark, medium):
    est = plans.approx_distinct_buyers_per_deal(spark, medium)
    exact = (
        plans.purchases(spark, medium).filter("deal_id IS NOT NULL").groupBy("deal_id")
        .agg(F.countDistinct("person_id").alias("c"))
    )
    joined = est.join(exact, "deal_id").collect()
    assert len(joined) == est.count() == exact.count()
    within = sum(abs(r["buyers_est"] - r["c"]) <= 0.05 * r["c"] + 1 for r in joined)
    assert within >= 0.99 * len(joined)
    assert all(abs(r["buyers_est"] - r["c"]) <= 0.15 * r["c"] + 1 for r in joined)


def test_sample_does_not_depend_on_file_splits(spark, medium):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    whole = plans.rating_sample(spark, medium).collect()
    try:
        spark.conf.set(size, "200000")
        split = plans.rating_sample(spark, medium).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(whole) == sorted(split)


def test_series_join_chains_circles_and_absent_originals(spark):
    # 1 <- 2 <- 3; 4 and 5 in a circle with 6 behind it; 8 and 9 from the absent 7; 10 alone.
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 5), (8, 7), (9, 7), (10, None)]
    series = deal_series(spark.createDataFrame(rows, "id long, cloned_from long"))
    assert dict(series.collect()) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 8: 8, 9: 8, 10: 10}
