"""DuckDB renderings of the warehouse text decoding, for the jobs' reference SQL.

Each helper returns SQL text over a list column ``f`` that holds the fields of
one line (``string_split(value, sep)``); the job modules build their reference
SQL constants from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

from dealflow.functions.warehouse import DOUBLE_FORM, INTEGER_FORM

_INT = INTEGER_FORM.removeprefix("^").removesuffix(r"\z")
_DOUBLE = DOUBLE_FORM.removeprefix("^").removesuffix(r"\z")


def decoded(i: int, field: T.StructField) -> str:
    """The typed value of field ``i`` (1-based) of ``f``, named after the column."""
    raw = f"f[{i}]"
    t = field.dataType
    if isinstance(t, T.StringType):
        value = raw
    elif isinstance(t, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(t, T.LongType) else "INTEGER"
        value = f"CASE WHEN regexp_full_match({raw}, '{_INT}') THEN TRY_CAST({raw} AS {sql_type}) END"
    elif isinstance(t, (T.DoubleType, T.FloatType)):
        value = f"CASE WHEN regexp_full_match({raw}, '{_DOUBLE}') THEN TRY_CAST({raw} AS DOUBLE) END"
        if isinstance(t, T.FloatType):
            value = f"({value})::FLOAT"
    elif isinstance(t, T.BooleanType):
        value = f"CASE lower({raw}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    elif isinstance(t, T.ArrayType):
        value = f"CASE WHEN {raw} = '' THEN []::VARCHAR[] ELSE string_split({raw}, chr(2)) END"
    else:
        raise TypeError(t)
    return f"CASE WHEN {raw} IS NULL OR {raw} = '\\N' THEN NULL ELSE {value} END AS {field.name}"


def decoded_columns(schema: T.StructType) -> str:
    """Every column of ``schema`` decoded from ``f``, as a select list."""
    return ",\n  ".join(decoded(i + 1, f) for i, f in enumerate(schema.fields))


def fits(i: int, field: T.StructField) -> str:
    """Field ``i`` is missing, empty, ``\\N`` or reads whole as its type."""
    raw = f"f[{i}]"
    t = field.dataType
    blank = f"{raw} IS NULL OR {raw} = '' OR {raw} = '\\N'"
    if isinstance(t, (T.LongType, T.IntegerType)):
        sql_type = "BIGINT" if isinstance(t, T.LongType) else "INTEGER"
        ok = f"regexp_full_match({raw}, '{_INT}') AND TRY_CAST({raw} AS {sql_type}) IS NOT NULL"
    elif isinstance(t, (T.DoubleType, T.FloatType)):
        ok = f"regexp_full_match({raw}, '{_DOUBLE}')"
    elif isinstance(t, T.BooleanType):
        ok = f"lower({raw}) IN ('true', 'false')"
    else:
        ok = "true"
    return f"(({blank}) OR ({ok}))"


def id_ok(i: int = 1) -> str:
    """Field ``i`` is an optional minus and digits within 64 bits."""
    return f"(regexp_full_match(f[{i}], '{_INT}') AND TRY_CAST(f[{i}] AS BIGINT) IS NOT NULL)"
