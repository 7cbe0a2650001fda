"""Exactly-once sinks for streaming jobs, and reading tables as streams.

* :func:`run_batches` hands each micro-batch to a function that may see a batch
  again after a failure; a restarted query resumes after the last finished batch.
* :func:`run_running_table` keeps the current result of a running aggregation in a
  catalog table, without a state store.  Each micro-batch is folded into the result
  so far and written as a new snapshot, which the table then points to.  A replayed
  batch starts from the snapshot before it, so it never counts twice, and reads
  take one snapshot however many batches there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.sources.tables import point_to


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (a file or a folder of files) as a stream.

    Files are taken in the order of their modification time, so rows arrive
    in table order; ``max_files_per_trigger`` bounds each micro-batch.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def run_batches(stream: DataFrame, write_batch, checkpoint: str) -> None:
    """Call ``write_batch`` (of a batch DataFrame and its number) for every
    micro-batch until the input available now is processed."""
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshots(spark: SparkSession, path: str):
    """The file system of ``path`` and the numbers of the snapshots in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return fs, sorted(int(status.getPath().getName()) for status in found)


def run_running_table(
    stream: DataFrame, per_batch, fold, path: str, checkpoint: str, table: str, present=None
) -> DataFrame:
    """Keep ``table`` equal to the running result of ``stream`` and return its rows.

    ``per_batch`` aggregates one micro-batch; ``fold`` combines rows of several such
    results into rows of the same columns.  Where the table shows something else than
    these rows, ``present`` makes it from them after every batch.  Snapshots are numbered
    by batch under ``path``; the two newest stay, so that running reads of the last
    one can finish.
    """
    spark = stream.sparkSession
    made: list[int] = []
    folders = [path, f"{path}-shown"] if present else [path]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fs, numbers = _snapshots(session, path)
        result = per_batch(batch)
        earlier = [n for n in numbers if n < batch_id]
        if earlier:
            result = fold(session.read.schema(result.schema).parquet(f"{path}/{earlier[-1]}").unionByName(result))
        result.write.mode("overwrite").parquet(f"{path}/{batch_id}")
        if present:
            result = present(session.read.schema(result.schema).parquet(f"{path}/{batch_id}"))
            result.write.mode("overwrite").parquet(f"{folders[-1]}/{batch_id}")
        point_to(session, table, f"{folders[-1]}/{batch_id}", result.schema)
        made.append(batch_id)
        if len(made) > 2:
            old = made.pop(0)
            for folder in folders:
                fs.delete(session.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{old}"), True)

    run_batches(stream, write_batch, checkpoint)
    _, numbers = _snapshots(spark, folders[-1])
    shown = per_batch(empty_like(spark, stream.schema))
    schema = (present(shown) if present else shown).schema
    if not numbers:
        return empty_like(spark, schema)
    point_to(spark, table, f"{folders[-1]}/{numbers[-1]}", schema)
    return spark.read.schema(schema).parquet(f"{folders[-1]}/{numbers[-1]}")


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    return spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition ``batch_id=<n>`` of ``path``, replacing it
    if the micro-batch is replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch_partition` (none if nothing was)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return empty_like(spark, schema)
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(with_batch).parquet(path).drop("batch_id")
