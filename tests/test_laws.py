"""Stated laws of the jobs, checked on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.functions.warehouse import decode_line
from dealflow.operators import clustering
from dealflow.operators import text as text_ops
from dealflow.plans import deals, geo, purchases, text
from dealflow.schemas import DEALS
from dealflow.session import read_table


def test_approx_distinct_words(spark, medium):
    exact = text.distinct_word_count(spark, medium).first()["distinct_words"]
    est = text.approx_distinct_words(spark, medium).first()["distinct_words_est"]
    assert abs(est - exact) <= 0.03 * exact


def test_approx_top_words_bounds(spark, medium):
    s = 0.001
    counts = {r["word"]: r["count"] for r in text.word_count(spark, medium).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["est_count"] for r in text.approx_top_words(spark, medium, s).collect()}
    for word, c in counts.items():
        if c >= s * total:
            assert word in got
        if c < s * total / 2:
            assert word not in got
    assert all(abs(got[w] - counts[w]) <= s * total / 2 for w in got)


def test_approx_price_quantiles_ranks(spark, medium):
    rows = deals.approx_price_quantiles(spark, medium).collect()
    prices = {}
    for r in deals.deals(spark, medium).filter("avg_price IS NOT NULL").collect():
        prices.setdefault(r["category"], []).append(r["avg_price"])
    assert len(rows) == len(prices)
    for r in rows:
        values = sorted(prices[r["category"]])
        n = len(values)
        assert r["priced"] == n
        for x, q in (("p25", 25), ("p50", 50), ("p75", 75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[x]]
            assert ranks and min(abs(k - q / 100 * n) for k in ranks) <= 0.01 * n + 1


def _centre_is_mean(points, model):
    assigned = clustering.assign(points, model)
    means = assigned.groupBy(*model.group, "cluster").agg(F.avg("lat").alias("mlat"), F.avg("lon").alias("mlon"))
    joined = model.centers.join(means, [*model.group, "cluster"]).collect()
    assert joined
    for r in joined:
        assert math.hypot(r["lat"] - r["mlat"], r["lon"] - r["mlon"]) <= 1e-4


def test_geo_centres_are_means(spark, medium):
    points = geo.category_points(read_table(spark, medium, "deals"))
    model = geo.fit_category(points)
    assert model.centers.count() == 2
    _centre_is_mean(points, model)


def test_kmeans_per_category_laws(spark, medium):
    result = geo.kmeans_per_category(spark, medium).collect()
    pts = deals.deal_coordinates(spark, medium).join(deals.deals(spark, medium).select("id", "category"), "id")
    pts = pts.filter("category IS NOT NULL AND lat IS NOT NULL")
    per_cat = {r["category"]: r["count"] for r in pts.groupBy("category").count().collect()}
    sums = {}
    for r in result:
        sums[r["category"]] = sums.get(r["category"], 0) + r["points"]
    for cat, n in sums.items():
        assert n == per_cat[cat]
    for cat in set(per_cat) - set(sums):
        assert pts.filter(F.col("category") == cat).select("lat", "lon").distinct().count() < 2


def test_purchase_geo_clusters_points(spark, medium):
    rows = geo.purchase_geo_clusters(spark, medium).collect()
    assert [r["cluster"] for r in rows] == [0, 1] or sorted(r["cluster"] for r in rows) == [0, 1]
    bh = deals.deals(spark, medium).filter(F.col("category") == geo.CATEGORY).select(F.col("id").alias("deal_id"))
    n = (
        purchases.purchases(spark, medium).join(bh, "deal_id", "left_semi")
        .filter("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    )
    assert sum(r["points"] for r in rows) == n


def test_geo_cluster_job_publishes(spark, medium):
    table = "kmeans_category_check"
    out = geo.geo_cluster_job(spark, medium, table=table, created_by="tester")
    rows = out.collect()
    assert len(rows) == 2 and {r["job_id"] for r in rows} == {23}
    assert all(r["cluster_centers"].startswith("[") and r["created_by"] == "tester" for r in rows)
    assert spark.table(table).count() == 2


def test_deal_tsv_load_and_upsert(spark, medium):
    lines = read_table(spark, medium, "deal_tsv")
    loaded = deals.deal_tsv_load(spark, medium, table="deals_loaded_check")
    assert loaded.count() == lines.count()
    assert spark.table("deals_loaded_check").count() >= lines.count()
    merged = deals.deal_upsert(spark, medium)
    assert merged.count() == merged.select("id").distinct().count()
    incoming = loaded.filter("id IS NOT NULL").select("id").distinct()
    ids = deals.deals(spark, medium).select("id").union(incoming).distinct()
    assert merged.select("id").exceptAll(ids).count() == 0 and ids.exceptAll(merged.select("id")).count() == 0


def test_deal_sample_export(spark, medium, tmp_folder):
    out = deals.deal_sample_export(spark, medium, n=100, folder=f"{tmp_folder}/export")
    assert out.count() == 100
    back = out.select(*decode_line(F.col("line"), DEALS, "\t"))
    assert back.select("id").distinct().count() == 100
    assert back.drop("lat_long_array").exceptAll(deals.deals(spark, medium).to(DEALS).drop("lat_long_array")).count() == 0


def test_word_count_by_file_sums_to_word_count(spark, medium):
    by_file = text.word_count_by_file(spark, medium).groupBy("word").agg(F.sum("count").alias("c"))
    whole = text_ops.word_count(read_table(spark, medium, "copy_lines"))
    joined = by_file.join(whole, "word", "full_outer")
    assert joined.filter(F.col("c").isNull() | F.col("count").isNull() | (F.col("c") != F.col("count"))).count() == 0


def test_deal_limit_rows(spark, small):
    total = deals.deals(spark, small).count()
    for n in (5, total + 10):
        got = deals.deal_limit_rows(spark, small, n=n)
        assert got.count() == min(n, total) == got.select("id").distinct().count()
    first = [r["id"] for r in deals.deal_limit_rows(spark, small, n=3, ordered=True).collect()]
    assert first == sorted(r["id"] for r in deals.deals(spark, small).orderBy("id").limit(3).collect())


def test_deal_cluster_assignment_is_nearest(spark, small):
    rows = geo.deal_cluster_assignment(spark, small).collect()
    points = geo.category_points(read_table(spark, small, "deals"))
    centres = {r["cluster"]: (r["lat"], r["lon"]) for r in geo.fit_category(points).centers.collect()}
    assert rows and len(rows) == points.count()
    for r in rows:
        d = {c: math.hypot(r["lat"] - lat, r["lon"] - lon) for c, (lat, lon) in centres.items()}
        assert r["distance"] == pytest.approx(d[r["cluster"]], abs=1e-9)
        assert all(r["distance"] <= other + 1e-12 for other in d.values())


def test_pagerank_until_stable_law(spark, small):
    from dealflow.operators import graph
    from dealflow.plans import links

    got = links.pagerank_until_stable(spark, small).collect()
    rounds = {r["rounds"] for r in got}
    assert len(rounds) == 1 and 0 < next(iter(rounds)) <= 100
    final = {r["node"]: r["rank"] for r in got}
    one_more = {
        r["node"]: r["rank"]
        for r in graph.pagerank(links.links(spark, small), next(iter(rounds)) + 1).collect()
    }
    assert one_more.keys() == final.keys()
    assert max(abs(one_more[n] - final[n]) for n in final) <= 1e-5
