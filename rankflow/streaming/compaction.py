"""Compaction of streamed upsert tables: one current version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.session import work_dir
from rankflow.sources.tables import read_table


def current_versions(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """The newest row of every ``(table_id, id)`` that a committed batch wrote, removals included.

    The result has the columns of ``versions``, so it can stand for all rows
    it was made from when later batches are added.  Of a batch written twice,
    the later attempt counts.
    """
    counting = versions.join(commits.select("table_id", "batch_id").distinct(), ["table_id", "batch_id"], "left_semi")
    newest = F.max(F.struct("batch_id", "written_at", "removed", "rank")).alias("v")
    return counting.groupBy("table_id", "id").agg(newest).select("table_id", "v.batch_id", "id", "v.rank", "v.removed", "v.written_at")


def compact_versions(versions: DataFrame, commits: DataFrame, path: str) -> DataFrame:
    """Write the current versions to the new folder ``path`` and read them back.

    The old versions stay until their owner drops them, which is safe once
    this returns.  A stopped run leaves no ``_SUCCESS`` file in ``path`` and is
    repeated with another folder.
    """
    current_versions(versions, commits).write.mode("errorifexists").parquet(path)
    return versions.sparkSession.read.parquet(path)


def compacted_rank_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored rank tables; returns the rows present in them."""
    path = work_dir(spark, "compacted")
    stored = compact_versions(read_table(spark, root, "rank_versions"), read_table(spark, root, "version_commits"), path)
    return stored.where(~F.col("removed")).select("table_id", "id", "rank", "batch_id")


COMPACTED_RANK_TABLES_SQL = """
SELECT table_id, id, rank, batch_id FROM (
  SELECT * FROM rank_versions SEMI JOIN version_commits USING (table_id, batch_id)
  QUALIFY row_number() OVER (PARTITION BY table_id, id ORDER BY batch_id DESC, written_at DESC) = 1)
WHERE NOT removed
"""
