"""The warehouse text encoding: delimited lines with typed fields.

This is the default text format of Hive tables, which the deal export and the
daily purchase feed use:

* fields are separated by one character (tab for deals, U+0001 for purchases);
* ``\\N`` is null, and a missing field (short line) is null too;
* array items are separated by U+0002, and an empty field is an empty array;
* booleans are ``true`` / ``false`` in any case (``1`` is not a boolean);
* numbers that do not parse whole are null;
* quotes and the word ``NULL`` are plain text, extra fields are ignored.

Decoding and validation are column expressions, so a whole file is parsed in
one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.text import split_fields

NULL_TOKEN = "\\N"  # the two characters backslash and N
ARRAY_ITEM_SEPARATOR = "\x02"
DEAL_FIELD_SEPARATOR = "\t"
PURCHASE_FIELD_SEPARATOR = "\x01"

# Whole-field forms accepted for each type.
INTEGER_FORM = r"^-?[0-9]+\z"
DOUBLE_FORM = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def fields(line: Column, separator: str) -> Column:
    """The fields of a line, empty ones kept."""
    return split_fields(line, separator)


def raw_field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) as text; null when the line is too short."""
    return F.get(parts, index)


def decode_value(raw: Column, data_type: T.DataType) -> Column:
    """Decode one field's text into ``data_type``; bad or ``\\N`` fields give null."""
    is_null = raw.isNull() | (raw == F.lit(NULL_TOKEN))
    if isinstance(data_type, T.StringType):
        value = raw
    elif isinstance(data_type, _INTEGRAL):
        value = F.when(raw.rlike(INTEGER_FORM), raw.try_cast(data_type))
    elif isinstance(data_type, _FRACTIONAL):
        value = F.when(raw.rlike(DOUBLE_FORM), raw.try_cast("double")).cast(data_type)
    elif isinstance(data_type, T.BooleanType):
        lowered = F.lower(raw)
        value = F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    elif isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StringType):
        value = F.when(raw == "", F.array().cast(data_type)).otherwise(
            split_fields(raw, ARRAY_ITEM_SEPARATOR)
        )
    else:
        raise TypeError(f"no warehouse text decoding for {data_type.simpleString()}")
    return F.when(~is_null, value).cast(data_type)


def value_fits(raw: Column, data_type: T.DataType) -> Column:
    """True when a present field is empty, ``\\N`` or reads whole as ``data_type``.

    Strings and arrays always fit.  A missing field (null) also counts as
    fitting; short lines are a separate reason.
    """
    blankish = raw.isNull() | (raw == "") | (raw == F.lit(NULL_TOKEN))
    if isinstance(data_type, _INTEGRAL):
        ok = raw.rlike(INTEGER_FORM) & raw.try_cast(data_type).isNotNull()
    elif isinstance(data_type, _FRACTIONAL):
        ok = raw.rlike(DOUBLE_FORM)
    elif isinstance(data_type, T.BooleanType):
        ok = F.lower(raw).isin("true", "false")
    else:
        ok = F.lit(True)
    return blankish | ok


def is_int64_text(raw: Column) -> Column:
    """True when the text is an optional minus and decimal digits within 64 bits."""
    return F.coalesce(raw.rlike(INTEGER_FORM) & raw.try_cast("bigint").isNotNull(), F.lit(False))


def decode_line(line: Column, schema: T.StructType, separator: str) -> list[Column]:
    """One typed column per schema field, decoded from a delimited line."""
    parts = fields(line, separator)
    return [
        decode_value(raw_field(parts, i), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def encode_value(col: Column, data_type: T.DataType) -> Column:
    """Render one typed value as warehouse text (null as ``\\N``)."""
    if isinstance(data_type, T.StringType):
        text = col
    elif isinstance(data_type, T.ArrayType):
        text = F.array_join(col, ARRAY_ITEM_SEPARATOR, NULL_TOKEN)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TOKEN))


def encode_line(schema: T.StructType, separator: str) -> Column:
    """A delimited line holding every column of ``schema`` in order."""
    return F.concat_ws(
        separator, *[encode_value(F.col(f.name), f.dataType) for f in schema.fields]
    )
