"""Session helpers: the shared work folder, per-run folders and table paths."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged files.

    It is read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local temporary folder, because executors on other hosts could not
    read it back after a failure.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/dealflow/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as Parquet in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    This cuts the lineage: later stages restart from the written files rather
    than recomputing the plan, which also survives the loss of executors.  Copies of
    whole texts are most of what jobs keep on disk, so files are packed with Zstandard.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def utc_now() -> _dt.datetime:
    """The run time used for audit columns: naive UTC, whole seconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
