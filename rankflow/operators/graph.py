"""Structural operators on edge tables ``(src, dst)`` and adjacency lists.

``sink_id`` names the id that stands for "dead end"; it is not a vertex.  With
``sink_id=None`` every id is an ordinary vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _not_sink(col, sink_id):
    return F.lit(True) if sink_id is None else (col != F.lit(sink_id))


def vertex_ids(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """``(id)``: every id occurring as a source or destination, the sink excluded."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.where(_not_sink(F.col("id"), sink_id)).distinct()


def vertex_count(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """One row ``n``: the number of distinct vertices, the sink excluded."""
    return vertex_ids(edges, sink_id).agg(F.count(F.lit(1)).alias("n"))


def out_degrees(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """``(id, out_degree)`` for every vertex; edges to the sink count, 0 for none."""
    rows = edges.select(F.col("src").alias("id"), F.lit(1).cast("long").alias("e")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).cast("long").alias("e"))
    )
    return rows.where(_not_sink(F.col("id"), sink_id)).groupBy("id").agg(F.sum("e").alias("out_degree"))


def in_degrees(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """``(id, in_degree, distinct_sources)`` for every destination but the sink.

    Distinct sources are counted from pre-aggregated ``(dst, src)`` pairs, so a
    destination with a huge in-degree is combined on the map side first.
    """
    pairs = edges.where(_not_sink(F.col("dst"), sink_id)).groupBy("dst", "src").agg(F.count(F.lit(1)).alias("c"))
    return pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("c").alias("in_degree"), F.count(F.lit(1)).alias("distinct_sources")
    )


def edges_to_adjacency(edges: DataFrame, sink_id: int | None = None) -> DataFrame:
    """``(id, neighbors)``: destinations of every vertex, ascending, repeats kept.

    A destination-only vertex gets an empty list; the sink gets no row but
    stays in the lists of the vertices that point to it.  The list of a hub
    is one row by definition; its parts are combined map-side before the
    final merge.
    """
    rows = edges.select(F.col("src").alias("id"), F.col("dst").alias("nb")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(None).cast("long").alias("nb"))
    )
    return (
        rows.where(_not_sink(F.col("id"), sink_id))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("nb")).alias("neighbors"))
    )


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per listed neighbour, repeats kept."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def records_to_links(records: DataFrame) -> DataFrame:
    """Edge-table form of vertex records: one row per list entry, and a row
    ``(id, null)`` for a record with an empty list so that the vertex survives."""
    listed = records.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))
    empty = records.where(F.size("neighbors") == 0).select(F.col("id").alias("src"), F.lit(None).cast("long").alias("dst"))
    return listed.unionByName(empty)


def drop_sink(df: DataFrame, sink_id: int = 0, column: str = "dst") -> DataFrame:
    """Rows whose ``column`` is present and not the sink."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != F.lit(sink_id)))


def add_sink(ranks: DataFrame, sink_id: int = 0) -> DataFrame:
    """Append the sink's row ``(sink_id, 0.0)`` to a rank table."""
    spark = ranks.sparkSession
    sink = spark.range(1).select(F.lit(sink_id).cast("long").alias("id"), F.lit(0.0).alias("rank"))
    return ranks.select("id", "rank").unionByName(sink)
