"""Attempts to buy, against a plain walk through every user's events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dealflow.operators.attempts import attempts, in_pieces
from dealflow.plans.visitors import purchase_attempts
from dealflow.session import read_table


def walked(events):
    """Attempts by user, in order, with their times."""
    found, open_attempts = {}, {}
    for user, ts, _, kind in sorted(e for e in events if e[0] is not None and e[1] is not None):
        now = open_attempts.get(user)
        if now and (ts - now[0] > dt.timedelta(days=1) or now[2]):
            now = open_attempts[user] = None
        if not now:
            if kind == "view":
                open_attempts[user] = [ts, None, None]
                found.setdefault(user, []).append(open_attempts[user])
        elif not now[1]:
            now[1] = ts if kind == "click" else None
        elif kind == "purchase":
            now[2] = ts
    return {(user, place, *times) for user, all_times in found.items() for place, times in enumerate(all_times, 1)}


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_attempts_of_all_users(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = read_table(spark, path, "events").select("user_id", "ts", "event_id", F.coalesce("event_type", F.lit("")))
    got = [tuple(r) for r in purchase_attempts(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == walked([tuple(r) for r in rows.collect()])


def test_busy_users_and_long_pauses(spark):
    # Made-up events: equal times, repeated rows, pauses of exactly a day, and users who only view.
    draw, start = random.Random(5), dt.datetime(2024, 1, 1)
    hours = [0, 0, 0.01, 1, 5, 12, 24, 30]
    rows = []
    for user, kinds in enumerate((["view", "click", "purchase", "other"], ["view"], ["view", "view", "click"], ["click", "purchase"], ["view", "purchase", "click"])):
        at = start
        for event in range(1500):
            at += dt.timedelta(hours=draw.choice(hours[:4] if event % 500 < 400 else hours))
            rows.append((user, at, event, draw.choice(kinds)))
    rows += rows[::7]
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_id long, event_type string")
    got = attempts(events).orderBy("user_id", "viewed_at", "view_id").collect()
    want = sorted(walked(rows))
    assert [(r.user_id, r.viewed_at, r.clicked_at, r.purchased_at) for r in got] == [(user, *times) for user, _, *times in want]
    pieces = in_pieces(events).where("user_id = 0").select("piece_day", "piece_no").distinct().count()
    assert pieces > 50
    assert attempts(events.limit(0)).isEmpty()
