"""Match every row with the latest earlier row of another table that has the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.session import LineageCutter


def join_as_of(rows: DataFrame, events: DataFrame, keys: Sequence[str], row_time: str, event_time: str, order: Sequence[str] = ()) -> DataFrame:
    """Add to every row the last event with its keys that isn't later than the row.

    ``events`` has the keys, ``event_time`` and any values; of events at one
    time the greatest by the ``order`` columns counts.  All columns of
    ``events`` but the keys are added; they are null for a row without an
    earlier event.  Every row stays, also with a null key or time, which match
    nothing.

    Both tables are sorted together by key and time, and the last event is
    carried along.  A key with many rows is spread over several partitions:
    each of them starts with the last event of those before it.  Keys that
    cross a border between partitions are at most as many as the borders, so
    what is carried over can be broadcast.
    """
    keys, values = list(keys), [c for c in events.columns if c not in keys]
    event = F.struct(F.col(event_time).alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*values).alias("_v"))
    left = rows.select(F.struct(*rows.columns).alias("_row"), *keys, F.col(row_time).alias("_time"), F.lit(1).alias("_kind"))
    right = events.where(F.col(event_time).isNotNull()).select(*keys, F.col(event_time).alias("_time"), F.lit(0).alias("_kind"), event.alias("_event"))
    both = left.unionByName(right, allowMissingColumns=True)
    # the struct breaks ties, so that copies of a time don't all go to one partition
    spread = F.xxhash64("_row")
    placed = both.repartitionByRange(*keys, "_time", "_kind", spread).withColumn("_part", F.spark_partition_id())
    placed = LineageCutter(rows.sparkSession, "as-of").cut(placed, "sorted")

    ends = placed.groupBy(*keys, "_part").agg(F.max("_event").alias("_carried"))
    crossing = Window.partitionBy(*keys)
    before = crossing.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_parts", F.count(F.lit(1)).over(crossing)).where("_parts > 1")
    carried = carried.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_part").alias("_to"), F.max("_carried").over(before).alias("_carried"))

    so_far = Window.partitionBy(*keys, "_part").orderBy("_time", "_kind").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = placed.withColumn("_last", F.max("_event").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("_kind = 1")
    same = [F.col("_part") == F.col("_to"), *[F.col(k) == F.col(f"_k{i}") for i, k in enumerate(keys)]]
    found = F.when(F.col("_time").isNotNull(), F.coalesce("_last", "_carried"))
    found = F.when(F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True), None).otherwise(found)
    return own.join(F.broadcast(carried), same, "left").withColumn("_found", found).select("_row.*", "_found._v.*")
