"""Rank operators on vertex records and rank tables.

Vertex records are ``(id, rank, neighbors)``; rank tables are ``(id, rank)``;
contributions are ``(dst, mass)``.  These are the building blocks of one
update, usable on their own; the ranking engine in
``rankflow.plans.pagerank`` runs the same arithmetic over flat, salted edge
tables so that no hub's list ever sits in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.graph import vertex_ids


def uniform_ranks(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """``(id, rank)``: every vertex of an edge table with rank 1/N."""
    ids = vertex_ids(edges, sink_id)
    n = ids.count()
    return ids.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def edge_contributions(vertices: DataFrame) -> DataFrame:
    """``(dst, mass)``: each record's rank split equally over its list entries."""
    return vertices.where(F.size("neighbors") > 0).select(
        F.explode("neighbors").alias("dst"), (F.col("rank") / F.size("neighbors").cast("double")).alias("mass")
    )


def inbound_mass(contributions: DataFrame) -> DataFrame:
    """``(id, mass)``: contributions summed per destination (combined map-side)."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(F.sum("mass").alias("mass"))


def fill_inbound(vertices: DataFrame, inbound: DataFrame) -> DataFrame:
    """Attach inbound mass to every vertex; 0.0 when nobody links to it."""
    return vertices.join(inbound, "id", "left").withColumn("mass", F.coalesce("mass", F.lit(0.0)))


def dangling_mass(vertices: DataFrame, sink_id: int | None = None) -> DataFrame:
    """One row ``(mass, share)``: rank held by dead ends and its share per vertex.

    A record with an empty list holds all its rank; a record listing the sink
    passes the sink's fraction of its list.  ``share`` divides by the number
    of records.  Both are 0.0 when there is no dead end.
    """
    size = F.size("neighbors")
    if sink_id is not None:
        to_sink = F.size(F.filter("neighbors", lambda x: x == F.lit(sink_id)))
        held = F.when(size == 0, F.col("rank")).otherwise(F.col("rank") * to_sink.cast("double") / size.cast("double"))
    else:
        held = F.when(size == 0, F.col("rank")).otherwise(F.lit(0.0))
    agg = vertices.agg(F.coalesce(F.sum(held), F.lit(0.0)).alias("mass"), F.count(F.lit(1)).alias("n"))
    return agg.select("mass", F.coalesce(F.try_divide(F.col("mass"), F.col("n").cast("double")), F.lit(0.0)).alias("share"))


def damped_update(filled: DataFrame, n: int, share: float, damping: float = 0.85) -> DataFrame:
    """``r' = (1 - d) / N + d * (D / N + mass)`` for every row of ``filled``."""
    rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (F.lit(float(share)) + F.col("mass"))
    return filled.withColumn("rank", rank).drop("mass")


def attach_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, rank, neighbors)``: structure joined with the current rank (inner)."""
    return adjacency.join(ranks.select("id", "rank"), "id", "inner").select("id", "rank", "neighbors")


def sort_by_id(ranks: DataFrame) -> DataFrame:
    """Global ascending order by id (range partitioned, so output files are in order too)."""
    return ranks.orderBy("id")


def first_by_id(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest ids, ascending (a distributed top-n)."""
    return ranks.orderBy("id").limit(n)
