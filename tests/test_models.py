"""k-means, factor scoring and ALS checked against brute force and the model equations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from dealflow.operators import clustering


def blobs(spark, n=200, seed=1):
    rng = np.random.default_rng(seed)
    a = rng.normal([30.0, -97.0], 0.5, size=(n, 2))
    b = rng.normal([41.0, -75.0], 0.5, size=(n // 2, 2))
    pts = [("x", float(p[0]), float(p[1])) for p in np.vstack([a, b])]
    # A second group with exactly two distinct points, and one with a single point.
    pts += [("y", 1.0, 1.0), ("y", 1.0, 1.0), ("y", 3.0, 5.0), ("z", 7.0, 7.0), ("z", None, 1.0)]
    return spark.createDataFrame(pts, "g string, lat double, lon double"), a, b


def test_kmeans_recovers_group_means(spark):
    df, a, b = blobs(spark)
    model = clustering.kmeans(df.filter("g = 'x'"), ["lat", "lon"], k=2, runs=3)
    centers = sorted((r["lat"], r["lon"]) for r in model.centers.collect())
    assert centers[0] == pytest.approx(tuple(a.mean(axis=0)), abs=1e-6)
    assert centers[1] == pytest.approx(tuple(b.mean(axis=0)), abs=1e-6)


def test_kmeans_per_group_and_counts(spark):
    df, a, b = blobs(spark)
    model = clustering.kmeans(df, ["lat", "lon"], group=["g"], k=2, runs=4)
    got = {(r["g"], r["cluster"]): r for r in clustering.centers_with_counts(df, model).collect()}
    assert set(got) == {("x", 0), ("x", 1), ("y", 0), ("y", 1)}
    assert got[("x", 0)]["points"] == len(a) and got[("x", 1)]["points"] == len(b)
    assert (got[("y", 0)]["lat"], got[("y", 0)]["lon"], got[("y", 0)]["points"]) == (1.0, 1.0, 2)
    assert (got[("y", 1)]["lat"], got[("y", 1)]["lon"], got[("y", 1)]["points"]) == (3.0, 5.0, 1)


def test_assign_nearest_ties_to_lower(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (2.0, 0.0), (2.0, 0.0), (1.0, 0.0)], "lat double, lon double")
    model = clustering.kmeans(df, ["lat", "lon"], k=2, runs=2)
    assigned = {(r["lat"], r["cluster"]) for r in clustering.assign(df, model).collect()}
    assert (1.0, 0) in assigned


def brute_top_k(u, i, k):
    out = {}
    for uid, uv in u.items():
        scores = sorted(((-float(np.dot(uv, iv)), iid) for iid, iv in i.items()))
        out[uid] = [(iid, -s) for s, iid in scores[:k]]
    return out


@pytest.fixture(scope="module")
def ratings(spark, small):
    from dealflow.plans.purchases import purchase_ratings

    return purchase_ratings(spark, small).persist()
