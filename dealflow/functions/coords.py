"""Latitude and longitude from a deal's location text.

A deal keeps its locations in ``lat_long_array``; element 0 is text such as
``[38.9072,-77.0369]``.  Two readings exist:

* the default reads the first ``[lat,lon]`` pair with signs, optional spaces and
  optional fractions, and drops values outside the valid degree ranges;
* the legacy reading makes two separate searches, one per value, which
  miss negative latitudes, whole numbers and longitudes of 100 degrees or more,
  and drop the longitude's sign.  It exists to reproduce earlier published
  centres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First "[lat,lon]" pair: optional spaces, optional minus, digits, optional fraction.
PAIR_PATTERN = r"\[\s*(-?\d+(?:\.\d+)?)\s*,\s*(-?\d+(?:\.\d+)?)\s*\]"

# Legacy patterns: latitude after "[", longitude before "]", each
# one or two digits, a point and a fraction; the longitude's minus is outside
# the group, so its sign is lost.
LEGACY_LAT_PATTERN = r"\[(\d{1,2}\.\d+?),"
LEGACY_LON_PATTERN = r",-?(\d{1,2}\.\d+?)\]"


def location_text(lat_long_array: Column) -> Column:
    """Element 0 of the location array; null for a null or empty array."""
    return F.get(lat_long_array, 0)


def _group_as_double(text: Column, pattern: str, group: int) -> Column:
    found = F.regexp_extract(text, pattern, group)
    return F.when(found != "", found.try_cast("double"))


def coordinates(lat_long_array: Column) -> tuple[Column, Column]:
    """(lat, lon) by the default reading; both null on a miss or out of range."""
    text = location_text(lat_long_array)
    lat = _group_as_double(text, PAIR_PATTERN, 1)
    lon = _group_as_double(text, PAIR_PATTERN, 2)
    valid = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    return F.when(valid, lat), F.when(valid, lon)


def legacy_coordinates(lat_long_array: Column) -> tuple[Column, Column]:
    """(lat, lon) by the legacy rules; each is null on its own miss."""
    text = location_text(lat_long_array)
    return (
        _group_as_double(text, LEGACY_LAT_PATTERN, 1),
        _group_as_double(text, LEGACY_LON_PATTERN, 1),
    )


def decimal_text(value: Column, digits: int = 10) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros trimmed."""
    fixed = F.format_string(f"%.{digits}f", value)
    trimmed = F.regexp_replace(fixed, r"0+$", "")
    return F.regexp_replace(trimmed, r"\.$", ".0")


def center_text(lat: Column, lon: Column) -> Column:
    """A centre as the text ``[lat,lon]`` in decimals."""
    return F.concat(F.lit("["), decimal_text(lat), F.lit(","), decimal_text(lon), F.lit("]"))
