"""The chain benchmark graph, generated on the executors.

k chains of k vertices, ids 1..k².  Vertex i links to i+1, except that the
last vertex of every chain (k divides i) links to the sink 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _check_k(k: int) -> int:
    if int(k) != k or k < 1:
        raise ValueError("k must be a positive integer")
    return int(k)


def chain_edges(spark: SparkSession, k: int, num_partitions: int | None = None) -> DataFrame:
    """``(src, dst)`` with k² rows."""
    k = _check_k(k)
    ids = spark.range(1, k * k + 1, numPartitions=num_partitions)
    return ids.select(
        F.col("id").alias("src"),
        F.when(F.col("id") % k == 0, F.lit(0).cast("long")).otherwise(F.col("id") + 1).alias("dst"),
    )


def chain_vertices(spark: SparkSession, k: int, num_partitions: int | None = None) -> DataFrame:
    """``(id, rank, neighbors)``: the chain as records with uniform rank 1/k²."""
    k = _check_k(k)
    return chain_edges(spark, k, num_partitions).select(
        F.col("src").alias("id"),
        F.lit(1.0 / (k * k)).alias("rank"),
        F.array(F.col("dst")).alias("neighbors"),
    )
