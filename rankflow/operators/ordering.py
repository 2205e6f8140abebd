"""Ordering within groups without gathering a whole group in one task.

A window partitioned by a skewed key (a host with a third of all pages)
would sort that whole group in a single task.  The operators here split the
work: top-k keeps the best k rows per ``(group, salt)`` first and only then
per group; positions are derived from a global range-partitioned sort, which
spreads a large group over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.session import work_dir

DEFAULT_SALTS = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
    salt_on: str = "id",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1.

    Phase one ranks within ``(group, hash(salt_on) mod salts)`` and keeps k
    rows of each part; phase two ranks the at most ``k * salts`` survivors of
    every group.  ``order`` must be a total order for a deterministic result.
    """
    g = list(group_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salts)))
    first = salted.withColumn("_p", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order))).where(F.col("_p") <= k)
    second = first.withColumn(position_col, F.row_number().over(Window.partitionBy(*g).orderBy(*order)))
    return second.where(F.col(position_col) <= k).drop("_salt", "_p")


def positions_within_groups(
    spark: SparkSession,
    df: DataFrame,
    group_col: str,
    order: Sequence[Column],
    position_col: str = "position",
    total_of: str | None = None,
) -> DataFrame:
    """Number every row within its group by ``order`` (1 = first).

    ``total_of`` names a column whose sum over the group is added as ``total``.

    The rows are sorted globally by ``(group, order)`` with range
    partitioning and written once to the shared work folder, so each
    partition holds consecutive runs of a group.  Per partition and group the
    row count and smallest row id are aggregated into a small table whose
    running sums give each run's offset; a row's position is its offset plus
    its distance from the run's first row.
    """
    path = work_dir(spark, "group-positions")
    ordered = df.orderBy(F.col(group_col).asc_nulls_first(), *order)
    ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    sums = [] if total_of is None else [F.sum(total_of).alias("total")]
    runs = rows.groupBy("_pid", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"), *sums)
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    whole = [] if total_of is None else [F.sum("total").over(Window.partitionBy(group_col)).alias("total")]
    runs = runs.select(F.col("_pid").alias("_rpid"), F.col(group_col).alias("_rgroup"), "_first", "_offset", *whole)
    # a null group is a group of its own, so the join is null-safe
    cond = (rows["_pid"] == runs["_rpid"]) & rows[group_col].eqNullSafe(runs["_rgroup"])
    joined = rows.join(runs, cond, "inner")
    position = F.col("_offset") + F.col("_row") - F.col("_first") + 1
    return joined.withColumn(position_col, position).drop("_pid", "_row", "_first", "_offset", "_rpid", "_rgroup")
