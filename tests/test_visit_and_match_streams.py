"""Visits and matched status updates: any batches, any order, restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dealflow.operators.visits import visit_parts, visits
from dealflow.streaming import jobs
from tests.oracle import compare, duck
from tests.test_streaming import split_into_files


def test_jobs_match_reference_sql(spark, odd, medium):
    for folder in (odd, medium):
        for job, sql in (
            (jobs.stream_visit_sessions, jobs.VISITS_SQL),
            (jobs.stream_status_update_match, jobs.UPDATES_WITH_PURCHASES_SQL),
        ):
            ok, message = compare(job(spark, folder), duck(folder), sql)
            assert ok, message


def test_visits_of_events_in_any_order_over_a_restart(spark, small, tmp_folder):
    events = spark.read.parquet(f"{small}/events.parquet")
    source, state = os.path.join(tmp_folder, "in"), os.path.join(tmp_folder, "state")
    mixed = events.orderBy(F.xxhash64("event_id"))
    first, second = mixed.where("event_id % 3 = 0"), mixed.where("event_id % 3 != 0")
    split_into_files(first, source, 3)
    jobs.visit_stream(spark, source, state, 1, pause_minutes=600)
    split_into_files(second.unionByName(first.limit(50)), source, 2)
    got = jobs.visit_stream(spark, source, state, 1, pause_minutes=600)
    want = visits(visit_parts(events, 36_000), 36_000)
    assert got.count() == want.count() < events.count()
    assert got.exceptAll(want).count() == 0
    assert spark.table("site_visits").exceptAll(want).count() == 0


def test_updates_meet_purchases_that_come_later(spark, small, tmp_folder):
    bought, feed = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("purchases", "purchase_text"))
    folders = [os.path.join(tmp_folder, name) for name in ("purchases", "feed", "state")]
    split_into_files(bought.where("purchase_id % 2 = 0"), folders[0], 1)
    split_into_files(feed, folders[1], 3)
    before = jobs.update_match_stream(spark, *folders, 1)
    unmatched = before.where("purchase_time IS NULL").count()
    split_into_files(bought.where("purchase_id % 2 != 0"), folders[0], 2)
    after = jobs.update_match_stream(spark, *folders, 1)
    ok, message = compare(after, duck(small), jobs.UPDATES_WITH_PURCHASES_SQL)
    assert ok, message
    assert after.where("purchase_time IS NULL").count() < unmatched
