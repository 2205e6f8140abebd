"""Approximate summaries of the link graph, computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.plans.link_ranking import link_ranks
from rankflow.sources.links import SINK_ID, link_edges
from rankflow.sources.tables import read_table

QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_distinct_vertices(edges: DataFrame, sink_id: int | None = SINK_ID, rsd: float = 0.004) -> DataFrame:
    """One row ``n_estimate``: HyperLogLog++ estimate of the vertex count.

    Both endpoints feed one sketch per task; sketches merge without a
    shuffle of the ids.  A relative standard deviation of 0.4% keeps the
    estimate well within 2% of the true count.
    """
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    if sink_id is not None:
        ids = ids.where(F.col("id") != F.lit(sink_id))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_estimate"))


def link_vertex_estimate(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_vertices(link_edges(read_table(spark, root, "links")))


def approx_rank_quantiles(ranks: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """``(q, value)``: rank quantiles from a mergeable quantile sketch (rank error below N / accuracy)."""
    est = ranks.agg(F.percentile_approx("rank", quantiles, accuracy).alias("v")).first()["v"]
    values = est or [None] * len(quantiles)
    spark = ranks.sparkSession
    return spark.createDataFrame(list(zip([float(q) for q in quantiles], values)), "q double, value double")


def link_rank_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_rank_quantiles(link_ranks(spark, root))


def heavy_in_degree(links: DataFrame, share: float = 0.01, sink_id: int = SINK_ID) -> DataFrame:
    """Vertices receiving at least ``share`` of all links, with their in-link counts.

    In-degrees are counted with map-side combining, so a destination holding
    a large share of all rows is reduced inside every task; the report
    threshold sits halfway between ``share / 2`` and ``share``.
    """
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    total = edges.count()
    counts = edges.where(F.col("dst") != F.lit(sink_id)).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links_estimate"))
    return counts.where(F.col("in_links_estimate") >= F.lit(0.75 * share * total))


def link_hubs(spark: SparkSession, root: str) -> DataFrame:
    return heavy_in_degree(read_table(spark, root, "links"))
