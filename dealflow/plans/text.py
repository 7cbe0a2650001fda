"""Jobs over the deal copy text (``copy_lines``: file_name, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import text as ops
from dealflow.session import read_table
from dealflow.sources.files import read_lines

COPY = "copy_lines"


def copy_text(spark: SparkSession, data_dir: str | None, text_path: str | None = None) -> DataFrame:
    """The deal copy lines of ``data_dir``, or the lines of the text files ``text_path``."""
    return read_lines(spark, text_path) if text_path else read_table(spark, data_dir, COPY)


def word_count(spark: SparkSession, data_dir: str | None = None, text_path: str | None = None) -> DataFrame:
    """How often each space-separated token occurs in the deal copy: (word, count)."""
    return ops.word_count(copy_text(spark, data_dir, text_path))


def sorted_word_count(spark: SparkSession, data_dir: str | None = None, text_path: str | None = None) -> DataFrame:
    """Token counts of the deal copy in ascending binary word order."""
    return ops.sorted_word_count(copy_text(spark, data_dir, text_path))


def filter_count(
    spark: SparkSession, data_dir: str | None = None, phrase: str = "Lorem ipsum", text_path: str | None = None
) -> DataFrame:
    """Number of copy lines that contain ``phrase`` literally: one row (matching_lines)."""
    return ops.count_matching(copy_text(spark, data_dir, text_path), phrase)


def filter_count_of_the(spark: SparkSession, data_dir: str) -> DataFrame:
    """``filter_count`` for the phrase ``of the``, which the copy text does contain."""
    return filter_count(spark, data_dir, "of the")


def matching_lines(spark: SparkSession, data_dir: str, phrase: str = "of the") -> DataFrame:
    """Copy lines that contain ``phrase``: (file_name, line_no, value)."""
    return ops.matching(copy_text(spark, data_dir), phrase).select("file_name", "line_no", "value")


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per copy file: (file_name, word, count)."""
    return ops.word_count(copy_text(spark, data_dir), by=["file_name"])


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens, ties by word: (word, count, rank)."""
    return ops.top_words(copy_text(spark, data_dir), k)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy lines occurring at least twice: (value, count, files)."""
    return ops.repeated_lines(copy_text(spark, data_dir))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the copy text: one row (lines, tokens, distinct_words)."""
    return ops.text_size(copy_text(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, 1% relative deviation)."""
    return ops.approx_distinct_words(copy_text(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, s: float = 0.001) -> DataFrame:
    """Tokens holding at least a share ``s`` of all tokens: (word, est_count)."""
    return ops.frequent_words(copy_text(spark, data_dir), s)


# Reference SQL (DuckDB) for the jobs above.  string_split keeps empty pieces,
# like the single-space split of the jobs.
TOKENS_CTE = """
WITH tok AS (
  SELECT file_name, unnest(string_split(value, ' ')) AS word FROM copy_lines
)"""

WORD_COUNTS_SQL = TOKENS_CTE + """
SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word
"""

SORTED_WORD_COUNTS_SQL = WORD_COUNTS_SQL + " ORDER BY word"

LINES_WITH_OF_THE_COUNT_SQL = """
SELECT count(*)::BIGINT AS matching_lines FROM copy_lines WHERE contains(value, 'of the')
"""

LINES_WITH_OF_THE_SQL = """
SELECT file_name, line_no, value FROM copy_lines WHERE contains(value, 'of the')
"""

WORD_COUNTS_BY_FILE_SQL = TOKENS_CTE + """
SELECT file_name, word, count(*)::BIGINT AS count FROM tok GROUP BY file_name, word
"""

TOP_100_WORDS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word)
SELECT word, count, rank::INTEGER AS rank FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM c
) WHERE rank <= 100
"""

REPEATED_LINES_SQL = """
SELECT value, count(*)::BIGINT AS count, count(DISTINCT file_name)::BIGINT AS files
FROM copy_lines GROUP BY value HAVING count(*) >= 2
"""

TEXT_SIZE_SQL = TOKENS_CTE + """
SELECT (SELECT count(*) FROM copy_lines)::BIGINT AS lines,
       count(*)::BIGINT AS tokens,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM tok
"""

FREQUENT_WORDS_SQL = TOKENS_CTE + """
, c AS (SELECT word, count(*)::BIGINT AS est_count FROM tok GROUP BY word)
SELECT word, est_count FROM c
WHERE est_count >= 0.001 * (SELECT sum(est_count) FROM c)
"""
