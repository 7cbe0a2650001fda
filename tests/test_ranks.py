"""Ranks within groups that spread over many tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dealflow.operators.relational import rank_within_groups


def test_ranks_count_on_over_tasks(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randint(0, 500), i) for i in range(4000)]
    frame = spark.createDataFrame(rows, "g string, v int, i int").repartition(5)
    found = rank_within_groups(frame, "g", [F.desc("v"), F.col("i")]).collect()
    want = {}
    for g, v, i in sorted(rows, key=lambda r: (-r[1], r[2])):
        want[i] = want.get(("n", g), 0) + 1
        want["n", g] = want[i]
    assert {r.i: r["rank"] for r in found} == {i: n for i, n in want.items() if isinstance(i, int)}
    assert len(found) == len(rows)
