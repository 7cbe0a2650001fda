"""Catalog tables kept by the values of one column, of which single values can be replaced.

Every value has its own folder.  A replaced value gets a new folder and the catalog
then points to it: the files of all other values stay as they are, and the old
files stay in place for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sources.tables import quoted, new_location


def publish_by(df: DataFrame, table: str, by: str) -> DataFrame:
    """Create or replace ``table`` with ``df``, kept by the column ``by``.

    The files are complete before the old table gives way.
    """
    spark, folder = df.sparkSession, new_location(df.sparkSession, table)
    _write(df, folder, by)
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    location = folder.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {quoted(table)} ({columns}) USING parquet PARTITIONED BY (`{by}`) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {quoted(table)}")
    return spark.table(table)


def _write(df: DataFrame, folder: str, by: str) -> None:
    """Few files for each value; adaptive execution splits values with very many rows."""
    df.hint("rebalance", by).write.partitionBy(by).parquet(folder)


def has_value(by: str, values: Iterable[str | None]) -> F.Column:
    """Whether ``by`` is one of the values, null included; Spark reads only their folders."""
    values = set(values)
    known = F.col(by).isin(sorted(values - {None}))
    return known | F.col(by).isNull() if None in values else known


def _spec(by: str, value: str | None) -> str:
    text = "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION (`{by}` = {text})"


def replace_values(df: DataFrame, table: str, by: str, values: Iterable[str | None]) -> None:
    """Make ``df`` the content of ``table`` for the given values of its text column ``by``.

    ``df`` may read from the table.  Values of which it has no row leave the table.
    """
    spark: SparkSession = df.sparkSession
    values = list(values)
    if not values:
        return
    folder = new_location(spark, table)
    _write(df.select(*spark.table(table).columns), folder, by)
    hadoop, escaped = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    files = hadoop.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for value in values:
        path = hadoop.Path(folder, escaped.getPartitionPathString(by, value))
        if files.exists(path):
            location = path.toString().replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {quoted(table)} ADD IF NOT EXISTS {_spec(by, value)} LOCATION '{location}'")
            spark.sql(f"ALTER TABLE {quoted(table)} {_spec(by, value)} SET LOCATION '{location}'")
        else:
            spark.sql(f"ALTER TABLE {quoted(table)} DROP IF EXISTS {_spec(by, value)}")
    spark.catalog.refreshTable(table)
