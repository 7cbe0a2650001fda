"""Reading coordinates from location text, by default and by the legacy rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dealflow.functions.coords import center_text, coordinates, legacy_coordinates

CASES = [
    # text, default (lat, lon), legacy (lat, lon)
    ("[51.5,0.12]", (51.5, 0.12), (51.5, 0.12)),
    ("[38.9072,-77.0369]", (38.9072, -77.0369), (38.9072, 77.0369)),
    ("[34.05,-118.24]", (34.05, -118.24), (34.05, None)),
    ("[-33.86,151.20]", (-33.86, 151.2), (None, None)),
    ("[40.7, -74.0]", (40.7, -74.0), (40.7, None)),
    ("[40,-74]", (40.0, -74.0), (None, None)),
    ("[40.1,-100.2],[41.1,-73.2]", (40.1, -100.2), (40.1, 73.2)),
    ("", (None, None), (None, None)),
    ("n/a", (None, None), (None, None)),
    ("[95.0,10.0]", (None, None), (95.0, 10.0)),
    ("[10.0,-190.0]", (None, None), (10.0, None)),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([([t],) for t, _, _ in CASES] + [([],), (None,)], "a array<string>")
    lat, lon = coordinates(F.col("a"))
    llat, llon = legacy_coordinates(F.col("a"))
    return [tuple(r) for r in df.select(lat, lon, llat, llon).collect()]


def test_default_reading(parsed):
    for (text, want, _), got in zip(CASES, parsed):
        assert got[:2] == pytest.approx(want) if want[0] is not None else got[:2] == (None, None), text


def test_legacy_reading(parsed):
    for (text, _, want), got in zip(CASES, parsed):
        assert tuple(got[2:]) == want, text


def test_empty_and_null_arrays(parsed):
    assert parsed[-2] == (None, None, None, None)
    assert parsed[-1] == (None, None, None, None)


def test_center_text(spark):
    df = spark.createDataFrame([(31.442901, -99.541467), (40.0, 1e-7)], "lat double, lon double")
    got = [r[0] for r in df.select(center_text(F.col("lat"), F.col("lon"))).collect()]
    assert got == ["[31.442901,-99.541467]", "[40.0,0.0000001]"]
