"""Catalog tables: publish, append, insert by name, load staged text, list.

Tables are data-source (Parquet) tables in the session catalog, so they work
with or without a Hive metastore.  Tables this module creates keep their files
in a new per-run folder under the shared folder (external tables): replacing a
table swaps only the catalog entry, and a catalog that forgets its tables
between sessions never collides with files an earlier session left behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.functions.warehouse import decode_line, encode_line
from dealflow.schemas import struct_of
from dealflow.session import run_dir
from dealflow.sources.files import read_lines, write_lines


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def new_location(spark: SparkSession, table: str) -> str:
    """A new folder under the shared folder for the files of ``table``."""
    return run_dir(spark, "tables/" + table.replace(".", "/"))


def publish(df: DataFrame, table: str) -> DataFrame:
    """Create or replace ``table`` with ``df``; the old content stays until the
    new result is fully written.

    The result is first written as a new table in a new folder; only then is
    the old table dropped and the new one renamed into its place.  A failure
    while computing the result leaves the old table untouched.
    """
    spark = df.sparkSession
    db, _, name = table.rpartition(".")
    staging = f"{db + '.' if db else ''}{name}_new_{uuid.uuid4().hex[:8]}"
    df.write.format("parquet").option("path", new_location(spark, table)).saveAsTable(staging)
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    spark.sql(f"ALTER TABLE {quoted(staging)} RENAME TO {quoted(table)}")
    return spark.table(table)


def with_audit_columns(df: DataFrame, created_at, created_by: str) -> DataFrame:
    """Add the run's time and author to every row (``created_at``, ``created_by``).

    Both are fixed once per run, so every row of one result carries the same
    values.  A time without a zone is UTC.
    """
    if created_at.tzinfo is None:
        created_at = created_at.replace(tzinfo=dt.timezone.utc)
    return df.withColumns(
        {"created_at": F.lit(created_at).cast("timestamp"), "created_by": F.lit(created_by)}
    )


def create_empty(spark: SparkSession, table: str, schema: T.StructType | str) -> None:
    """Create ``table`` with ``schema`` if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(
            table, path=new_location(spark, table), schema=_as_struct(spark, schema), source="parquet"
        )


def _as_struct(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return struct_of(schema)


def append(df: DataFrame, table: str) -> None:
    """Append rows to ``table``, creating it from ``df``'s schema if missing."""
    if df.sparkSession.catalog.tableExists(table):
        df.write.format("parquet").mode("append").saveAsTable(table)
    else:
        df.write.format("parquet").option("path", new_location(df.sparkSession, table)).saveAsTable(table)


def point_to(spark: SparkSession, table: str, folder: str, schema: T.StructType) -> None:
    """Make ``table`` show the Parquet files of ``folder``, creating it if missing."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {quoted(table)} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(table, path=folder, schema=schema, source="parquet")
    spark.catalog.refreshTable(table)


def append_once(df: DataFrame, table: str, staging: str) -> None:
    """Append ``df`` to the existing unpartitioned Parquet ``table``, once for each
    ``staging`` folder, however often the call is repeated after a failure.

    The rows are first written to ``staging``; a complete folder is never written
    again.  Its files, whose names are unique, then move into the table's folder one
    by one, and a repeated call moves those that are still left.  ``staging``
    must lie in the table's file system.
    """
    spark = df.sparkSession
    details = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()}
    if details["Provider"].lower() != "parquet" or "# Partition Information" in details:
        raise ValueError(f"{table} is not an unpartitioned Parquet table")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(details["Location"])
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(staging, "_SUCCESS")):
        df.to(spark.table(table).schema).write.mode("overwrite").parquet(staging)
    files.mkdirs(target)
    for part in files.globStatus(path(staging, "part-*")):
        moved = path(target, part.getPath().getName())
        if not files.rename(part.getPath(), moved) and not files.exists(moved):
            raise OSError(f"cannot move {part.getPath()} to {moved}")
    spark.catalog.refreshTable(table)


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append ``df`` into the existing ``table``, matching columns by name.

    ``insertInto`` is positional, so the columns are first put in the table's
    order; a missing or unknown column is an error.
    """
    target = df.sparkSession.table(table).columns
    missing = sorted(set(target) - set(df.columns))
    extra = sorted(set(df.columns) - set(target))
    if missing or extra:
        raise ValueError(f"columns do not match {table}: missing {missing}, unknown {extra}")
    df.select(*target).write.insertInto(table)


def stage_text(df: DataFrame, folder: str, separator: str = "\t") -> None:
    """Write rows as warehouse text lines (null as ``\\N``) into the new ``folder``."""
    write_lines(df.select(encode_line(df.schema, separator).alias("value")), folder)


def load_staged(spark: SparkSession, folder: str, table: str, separator: str = "\t") -> None:
    """Append the warehouse text files of ``folder`` into the existing ``table``.

    The staged files are read, never moved or removed.
    """
    schema = spark.table(table).schema
    rows = read_lines(spark, folder).select(*decode_line(F.col("value"), schema, separator))
    rows.write.insertInto(table)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables and views of ``database``: (namespace, tableName, isTemporary).

    ``SHOW TABLES`` also lists the session's temporary views, which belong to
    no database; they are left out.
    """
    listed = spark.sql(f"SHOW TABLES IN {quoted(database)}")
    return listed.filter(F.lower("namespace") == database.lower())
