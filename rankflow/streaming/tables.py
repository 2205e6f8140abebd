"""Stream sources and idempotent sinks shared by the streaming jobs.

Sources are Structured Streaming file sources over the folders the feeds
land in; the stream's checkpoint records which files are done, so a restart
never re-reads a finished file.

Sinks are *batch-versioned tables*: every micro-batch writes its rows to
``<table>/batch_id=<n>``, overwriting that one folder.  A micro-batch that is
replayed after a failure therefore replaces its own earlier attempt instead
of adding rows twice.  Upserted tables are read back with the latest version
of each key (merge on read).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow.session import path_exists

#: Files of one micro-batch: bounds its work, and what a stop can lose.
FILES_PER_BATCH = 200


def read_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of a folder, or a single Parquet file.

    The schema is taken from the files' footers once; a streaming source
    never infers it per batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if path.rstrip("/").endswith(".parquet") and not _is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_batch(df: DataFrame, table: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's rows as version ``batch_id`` of ``table`` (idempotent), in a folder for each value of ``by``."""
    if by:  # all rows of a value go to few files, which adaptive execution keeps from getting too large
        df = df.hint("rebalance", by)
    df.write.mode("overwrite").partitionBy(*([by] if by else [])).parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def write_new_rows(df: DataFrame, table: str, batch_id: int, keys: Sequence[str], arrival: str) -> None:
    """Write the rows of a micro-batch that no other batch has written, each once.

    Rows are stored by the day of their arrival time, which is part of the
    keys, so that a batch is compared with the days that it touches only, however
    old they are.  An earlier attempt of the same batch doesn't count.
    """
    once = df.dropDuplicates(list(keys)).withColumn("day", F.to_date(arrival))
    if path_exists(df.sparkSession, table):
        days = [r.day for r in once.select("day").distinct().collect()]  # one value for each day
        stored = df.sparkSession.read.parquet(table).where((F.col("batch_id") != batch_id) & F.col("day").isin(days)).select(*keys)
        same = [once[k].eqNullSafe(stored[k]) for k in keys]
        once = once.join(stored, same, "left_anti")
    write_batch(once, table, batch_id, by="day")


def read_versions(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of a batch-versioned table, with ``batch_id``; empty if no batch was written yet."""
    if path_exists(spark, table):
        return spark.read.schema(f"{schema}, batch_id int").parquet(table)
    return spark.createDataFrame([], f"{schema}, batch_id int")


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], schema: str, before: int | None = None) -> DataFrame:
    """The latest version of every key of an upserted batch-versioned table, or the latest before a batch."""
    rows = read_versions(spark, table, schema)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_to_completion(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> StreamingQuery:
    """Process everything available now, micro-batch by micro-batch, then stop.

    The same call resumes from the checkpoint after a stop and processes
    only what arrived since.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
