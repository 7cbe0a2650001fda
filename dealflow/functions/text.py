"""Text expressions: lines and space-separated tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CR LF, a lone CR or a lone LF, as in Hadoop's line reader.
LINE_BREAK = r"\r\n|\r|\n"


def tokens(value: Column) -> Column:
    """Array of the tokens of a text value.

    Every single space (U+0020) separates two tokens, so leading, trailing and
    repeated spaces, and blank lines, give empty-string tokens.  A value that
    holds line breaks is one line per piece; a break separates tokens exactly
    like a space does, so it is turned into one before the split (only lines
    that hold a break pay for the regular expression).  Tabs and other
    whitespace are part of tokens.
    """
    has_break = value.contains("\n") | value.contains("\r")
    one_line = F.when(has_break, F.regexp_replace(value, LINE_BREAK, " ")).otherwise(value)
    return F.split(one_line, " ", -1)


def token_count(value: Column) -> Column:
    """Number of tokens of a value: its spaces and line breaks plus one."""
    return F.size(tokens(value)).cast("bigint")


def literal_pattern(separator: str) -> str:
    """A regular expression that matches ``separator`` literally (for ``split``)."""
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in separator)


def split_fields(value: Column, separator: str) -> Column:
    """Split on every occurrence of a literal separator, keeping empty fields."""
    return F.split(value, literal_pattern(separator), -1)
