"""Implicit feedback from purchase states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purchase states that count as a positive signal, matched exactly.
POSITIVE_STATES = ("paid", "authorized")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def is_positive(state: Column) -> Column:
    """True only for the exact states ``paid`` and ``authorized`` (null is false)."""
    return F.coalesce(state.isin(*POSITIVE_STATES), F.lit(False))


def implicit_rating(state: Column) -> Column:
    """1.0 for a positive purchase state, else 0.0."""
    return F.when(is_positive(state), F.lit(1.0)).otherwise(F.lit(0.0))


def positive_flag(state: Column) -> Column:
    """1 for a positive purchase state, else 0, for summing."""
    return F.when(is_positive(state), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def checked_int32(value: Column, name: str) -> Column:
    """Cast an id to int, failing the job on an id outside 32 bits.

    The check runs inside the scan that reads the id, so it costs no extra pass.
    """
    in_range = value.between(INT32_MIN, INT32_MAX)
    return F.when(value.isNull() | in_range, value.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} outside 32 bits: "), value.cast("string")))
    ).cast("int")
