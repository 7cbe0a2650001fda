"""Reading and writing text, delimited, LZO-compressed and Avro files.

Every reader returns a lazy DataFrame, so filters and projections written
after it are planned together with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.text import split_fields

# Hadoop codec that reads and writes .lzo (lzop) files; it ships with Spark.
LZO_CODEC = "io.airlift.compress.lzo.LzopCodec"
# The Avro data source by its short name, and by class name for installs that
# do not register the short name.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``); blank lines are kept."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, column: str = "value", compression: str | None = None) -> None:
    """Write one text line per row as part files in the new folder ``path``."""
    writer = lines.select(F.col(column).alias("value")).write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    separator: str = ",",
    on_malformed: str = "drop",
) -> DataFrame:
    """Split each line on every ``separator`` into string columns ``names``.

    No quoting, trimming or header handling; empty fields stay empty strings and
    extra fields are ignored.  Lines with too few fields are dropped
    (``on_malformed="drop"``) or fail the job (``"error"``).
    """
    return split_lines(read_lines(spark, path), names, separator, on_malformed)


def split_lines(
    lines: DataFrame,
    names: Sequence[str],
    separator: str = ",",
    on_malformed: str = "drop",
    value: str = "value",
) -> DataFrame:
    """The delimited split of :func:`read_delimited` applied to a lines DataFrame."""
    parts = split_fields(F.col(value), separator)
    short = F.size(parts) < len(names)
    if on_malformed == "drop":
        keep = ~short
    elif on_malformed == "error":
        failure = F.raise_error(F.concat(F.lit("malformed line: "), F.col(value)))
        keep = F.when(short, failure.cast("boolean")).otherwise(F.lit(True))
    else:
        raise ValueError(f"on_malformed must be 'drop' or 'error', not {on_malformed!r}")
    return lines.filter(keep).select(*[parts[i].alias(n) for i, n in enumerate(names)])


def read_lzo_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of LZO-compressed text files.

    The codec must be named: without it Spark would return the compressed bytes
    as lines without any error.  An .lzo file is not splittable, so each file is
    read by one task; daily files keep the tasks small.
    """
    return spark.read.option("io.compression.codecs", LZO_CODEC).text(path)


def write_lzo_lines(lines: DataFrame, path: str, column: str = "value", partition_by: Sequence[str] = ()) -> None:
    """Write lines as LZO-compressed text files, optionally one folder per value
    of ``partition_by`` columns."""
    writer = lines.select(*partition_by, F.col(column).alias("value")).write.mode("errorifexists")
    writer = writer.option("compression", LZO_CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def _avro_attempts(action):
    last = None
    for fmt in AVRO_FORMATS:
        try:
            return action(fmt)
        except AnalysisException as exc:
            if "avro" not in str(exc).lower():
                raise
            last = exc
    raise last


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Records of Avro container files, typed by the writer schema they embed."""
    return _avro_attempts(lambda fmt: spark.read.format(fmt).load(path))


def write_avro(df: DataFrame, path: str) -> None:
    """Write Avro container files; every column is declared nullable."""
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
    out = df.to(nullable)
    _avro_attempts(lambda fmt: out.write.mode("errorifexists").format(fmt).save(path))
