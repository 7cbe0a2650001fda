"""Unusual days of a city's sales."""

from __future__ import annotations

import datetime as dt

import pytest

from dealflow.plans.alerts import UNUSUAL_CITY_DAYS_SQL, city_sales_alerts
from dealflow.session import read_table
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_alerts_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    ok, message = compare(city_sales_alerts(spark, path), duck(path), UNUSUAL_CITY_DAYS_SQL)
    assert ok, message


def test_a_day_at_exactly_three_deviations_is_no_alert(spark, small, tmp_folder):
    # Made-up sales: 1 and 3 purchases in turn have mean 2 and deviation 1, so 5 is usual and 6 is not.
    schema = read_table(spark, small, "purchases").schema
    rows = []
    for city, last in ((1, 5), (2, 6), (3, 0)):
        for place, count in enumerate([1, 3] * 14 + [last]):
            day = str(dt.date(2014, 1, 1) + dt.timedelta(days=place))
            values = {"city_id": city, "purchase_day": day}
            rows += [tuple(len(rows) + i if f.name == "purchase_id" else values.get(f.name) for f in schema) for i in range(count)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_folder}/purchases.parquet")
    assert [tuple(r) for r in city_sales_alerts(spark, tmp_folder).collect()] == [(2, "2014-01-29", 6, 2.0, 1.0)]


def test_no_sales_no_alerts(spark, small, tmp_folder):
    read_table(spark, small, "purchases").limit(0).write.parquet(f"{tmp_folder}/purchases.parquet")
    assert city_sales_alerts(spark, tmp_folder).isEmpty()
