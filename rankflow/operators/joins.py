"""Lookup joins that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of up to so many narrow rows (some tens of MB) may be sent to every executor.
BROADCAST_ROWS = 200_000


def join_few(df: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to a table that usually has few rows, such as one for each run.

    The table is counted first.  Up to ``BROADCAST_ROWS`` rows it is broadcast,
    so that ``df`` stays in place and no key is hot.  A larger one takes a
    shuffle join, whose hot partitions adaptive execution splits.
    """
    small = few.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(few) if small else few, list(keys), how)


def skew_safe_lookup(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str, how: str = "inner") -> DataFrame:
    """Join ``df`` to a table with one row per ``lookup_key`` without hot tasks.

    Keys with more rows than one partition's fair share are *heavy*.  Their
    number is below the partition count (their rows would otherwise exceed
    the total), so their lookup rows have a proven bound and are broadcast to
    the rows that carry them; all other rows take an ordinary shuffle join.
    ``how`` is ``inner`` or ``left``.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("t")).first()["t"]
    threshold = max(1, math.ceil(total / parts))
    heavy = counts.where(F.col("_c") > threshold).select("_hk")
    side = lookup.withColumnRenamed(lookup_key, "_lk")
    heavy_side = side.join(heavy, F.col("_lk") == F.col("_hk"), "inner").drop("_hk")
    marked = df.join(F.broadcast(heavy), F.col(key) == F.col("_hk"), "left").withColumn("_heavy", F.col("_hk").isNotNull()).drop("_hk")
    hot = marked.where("_heavy").drop("_heavy").join(F.broadcast(heavy_side), F.col(key) == F.col("_lk"), how)
    cold = marked.where(~F.col("_heavy")).drop("_heavy").join(side, F.col(key) == F.col("_lk"), how)
    return hot.unionByName(cold).drop("_lk")
