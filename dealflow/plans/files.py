"""Jobs over delimited text files and catalog tables.

``delimited_sql_join`` loads two comma-separated files (members' weights and
ages) as named tables and joins them; the other functions stage
results as warehouse text and load them into tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.sources import tables
from dealflow.sources.files import read_delimited, split_lines
from dealflow.session import read_table


def join_named_tables(spark: SparkSession, weight: DataFrame, age: DataFrame, show: int = 20) -> DataFrame:
    """Register (name, weight) and (name, age) as the tables ``weight`` and
    ``age``, list each, and return their inner join on exact name equality."""
    weight.createOrReplaceTempView("weight")
    age.createOrReplaceTempView("age")
    spark.sql("SELECT name, weight FROM weight").show(show, truncate=False)
    spark.sql("SELECT name, age FROM age").show(show, truncate=False)
    return spark.table("weight").join(spark.table("age"), "name")


def delimited_file_join(spark: SparkSession, weight_path: str, age_path: str) -> DataFrame:
    """``delimited_sql_join`` over two comma-separated text files."""
    weight = read_delimited(spark, weight_path, ["name", "weight"])
    age = read_delimited(spark, age_path, ["name", "age"])
    return join_named_tables(spark, weight, age)


def delimited_sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weight and age lines of ``data_dir`` on name: (name, weight, age).

    Lines split on every comma without quoting or trimming; lines with fewer
    than two fields are left out; values stay strings.
    """
    weight = split_lines(read_table(spark, data_dir, "weight_lines"), ["name", "weight"])
    age = split_lines(read_table(spark, data_dir, "age_lines"), ["name", "age"])
    return join_named_tables(spark, weight, age)


def stage_and_load(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` as tab-separated text into the new ``folder``, then append
    that folder into the existing ``table``; the staged files stay."""
    tables.stage_text(df, folder)
    tables.load_staged(df.sparkSession, folder, table)
    return df.sparkSession.table(table)


# Reference SQL (DuckDB).
WEIGHT_AGE_JOIN_SQL = """
WITH w AS (SELECT string_split(value, ',') AS p FROM weight_lines),
     a AS (SELECT string_split(value, ',') AS p FROM age_lines)
SELECT w.p[1] AS name, w.p[2] AS weight, a.p[2] AS age
FROM w JOIN a ON w.p[1] = a.p[1]
WHERE len(w.p) >= 2 AND len(a.p) >= 2
"""
