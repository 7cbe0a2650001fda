"""Physical plans: filters reach the Parquet scan, scans read only the needed
columns, and no plan evaluates Python row by row."""

from __future__ import annotations

import pytest

from dealflow.plans import deals, feed, geo, links, purchases, text
from dealflow.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = {
    "word_count": text.word_count,
    "matching_lines": text.matching_lines,
    "top_words": text.top_words,
    "link_degrees": links.link_degrees,
    "deal_purchase_counts": purchases.deal_purchase_counts,
    "category_purchase_summary": purchases.category_purchase_summary,
    "top_deals_per_city": purchases.top_deals_per_city,
    "purchase_latest_state": purchases.purchase_latest_state,
    "deal_coordinates": deals.deal_coordinates,
    "deal_tsv_rejects": deals.deal_tsv_rejects,
    "purchase_feed_merge": feed.purchase_feed_merge,
    "late_feed_lines": feed.late_feed_lines,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, small, name):
    text_plan = plan(JOBS[name](spark, small))
    assert not any(node in text_plan for node in PYTHON_NODES), name


def test_filters_reach_the_scan(spark, small):
    p = plan(purchases.top_deals_per_city(spark, small))
    assert "PushedFilters: [IsNotNull(city_id), IsNotNull(deal_id)]" in p
    p = plan(text.matching_lines(spark, small))
    assert "StringContains(value,of the)" in p
    p = plan(geo.category_points(read_table(spark, small, "deals")))
    assert "EqualTo(category,Beauty/Health)" in p and "IsNotNull(lat_long_array)" in p


def test_scans_read_only_needed_columns(spark, small):
    p = plan(purchases.approx_distinct_buyers_per_deal(spark, small))
    assert "ReadSchema: struct<person_id:bigint,deal_id:bigint>" in p
    p = plan(purchases.monthly_revenue_by_country(spark, small))
    assert "ReadSchema: struct<purchase_month:string,deal_country_id:int,revenue_at_offer_end_usd:double>" in p


def test_top_k_limits_before_the_shuffle(spark, small):
    p = plan(purchases.top_deals_per_city(spark, small))
    assert "WindowGroupLimit" in p and "Partial" in p
