"""Ranking jobs over the raw link feed.

The link feed has one row per sighting of a link.  Rows with a null endpoint,
or leaving the sink 0, are invalid; every other row is one edge: exact copies,
parallel edges and self-loops all count.  V is every id occurring as a source
or destination except the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import graph as graph_ops
from rankflow.plans.pagerank import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    RankResult,
    build_graph,
    edge_contributions,
    fill_inbound,
    inbound_mass,
    initial_state,
    read_history,
    run_ranking,
    vertex_messages,
)
from rankflow.session import LineageCutter, work_dir
from rankflow.sources.links import SINK_ID, link_edges, quarantine_links
from rankflow.sources.tables import read_table

CONVERGENCE_TOLERANCE = 1e-10
MAX_UPDATES = 200


def rank_link_feed(
    links: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    sink_id: int | None = SINK_ID,
    **kwargs,
) -> RankResult:
    """Rank the valid rows of a link feed; invalid rows are left out."""
    graph = build_graph(link_edges(links, sink_id), sink=sink_id, invalid_edges="drop")
    return run_ranking(graph, iterations, damping, **kwargs)


def link_ranks(spark: SparkSession, root: str) -> DataFrame:
    """``(id, rank)`` after 10 updates of the link graph (sink 0, d = 0.85)."""
    return rank_link_feed(read_table(spark, root, "links")).ranks


def rank_link_table(
    spark: SparkSession,
    links_path: str,
    ranks_path: str,
    rejected_path: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    mode: str = "errorifexists",
) -> DataFrame:
    """Validate a link feed, rank it and write the ranks table.

    Rejected rows go to ``rejected_path`` with their reason.  Invalid
    settings fail before any work is done.  Returns the written ranks table.
    """
    if iterations is None or int(iterations) != iterations or iterations < 0:
        raise ValueError("iterations must be a non-negative integer")
    if not (0.0 <= float(damping) <= 1.0):
        raise ValueError("damping must lie in [0, 1]")
    links = spark.read.parquet(links_path)
    tagged = quarantine_links(links, SINK_ID)
    tagged.where(F.col("reason").isNotNull()).write.mode(mode).parquet(rejected_path)
    result = rank_link_feed(links, iterations, damping)
    result.ranks.write.mode(mode).parquet(ranks_path)
    return spark.read.parquet(ranks_path)


def rank_link_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The ranks table of the link feed, written to a fresh work folder."""
    out = work_dir(spark, "rank-link-table")
    return rank_link_table(spark, f"{root.rstrip('/')}/links.parquet", f"{out}/ranks", f"{out}/rejected")


def _uniform_state(spark: SparkSession, root: str):
    graph = build_graph(link_edges(read_table(spark, root, "links")), sink=SINK_ID, invalid_edges="drop")
    n = int(graph.params.first()["n"])
    return graph, initial_state(graph, vertex_count=n), n


def uniform_link_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of the link graph with the start rank 1/N."""
    edges = link_edges(read_table(spark, root, "links"))
    ids = graph_ops.vertex_ids(edges, SINK_ID)
    n = ids.count()
    return ids.select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))


def link_start_with_sink(spark: SparkSession, root: str) -> DataFrame:
    """Start ranks 1/N plus the sink's zero row."""
    return graph_ops.add_sink(uniform_link_ranks(spark, root), SINK_ID)


def link_inbound_from_start(spark: SparkSession, root: str) -> DataFrame:
    """``(id, mass)`` per vertex: mass flowing in from the uniform start, 0.0 if none."""
    graph, state, _ = _uniform_state(spark, root)
    filled = fill_inbound(state, inbound_mass(edge_contributions(graph, vertex_messages(state))))
    stored = LineageCutter(spark, "inbound").cut(filled.select("id", "mass"), "mass")
    graph.release()
    return stored


def link_inbound_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """``(dst, mass)`` per distinct destination, the sink included, from the uniform start."""
    graph, state, _ = _uniform_state(spark, root)
    into_vertices = inbound_mass(edge_contributions(graph, vertex_messages(state))).select(F.col("id").alias("dst"), "mass")
    into_sink = (
        state.where((F.col("deg") > 0) & (F.col("leak") > 0))
        .agg(F.sum(F.col("rank") * F.col("leak")).alias("mass"), F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 0)
        .select(F.lit(SINK_ID).cast("long").alias("dst"), "mass")
    )
    stored = LineageCutter(spark, "inbound").cut(into_vertices.unionByName(into_sink), "mass")
    graph.release()
    return stored


def link_dangling_mass(spark: SparkSession, root: str) -> DataFrame:
    """One row ``(mass, share)``: dead-end mass of the uniform start and mass / N."""
    _, state, n = _uniform_state(spark, root)
    mass = F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0))
    return state.agg(mass.alias("mass")).select("mass", (F.col("mass") / F.lit(float(n) if n else 1.0)).alias("share"))


def link_one_update(spark: SparkSession, root: str) -> DataFrame:
    """``(id, rank)`` after a single damped update of the uniform start."""
    return rank_link_feed(read_table(spark, root, "links"), iterations=1).ranks


def link_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.out_degrees(link_edges(read_table(spark, root, "links")), SINK_ID)


def link_vertex_count(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.vertex_count(link_edges(read_table(spark, root, "links")), SINK_ID)


def link_adjacency(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.edges_to_adjacency(link_edges(read_table(spark, root, "links")), SINK_ID)


def links_without_sink(spark: SparkSession, root: str) -> DataFrame:
    """Link rows whose destination is present and not the sink, unchanged."""
    return graph_ops.drop_sink(read_table(spark, root, "links"), SINK_ID, "dst")


def link_ranks_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Link-graph ranks in ascending id order across the whole output."""
    return link_ranks(spark, root).orderBy("id")


def link_ranks_lowest_ids(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Ranks of the ``n`` lowest vertex ids, ascending by id."""
    return link_ranks(spark, root).orderBy("id").limit(n)


def _link_history(spark: SparkSession, root: str, iterations: int = DEFAULT_ITERATIONS):
    hist = work_dir(spark, "link-history")
    result = rank_link_feed(read_table(spark, root, "links"), iterations, history_dir=hist)
    return read_history(spark, hist), result


def link_dangling_trace(spark: SparkSession, root: str) -> DataFrame:
    """``(iteration, mass, share)``: dead-end mass each update redistributed.

    Update i spreads the mass held by dead ends in the state it starts from,
    i.e. in the stored state ``i - 1``.
    """
    history, result = _link_history(spark, root)
    n = float(result.vertex_count or 1)
    entering = history.where(F.col("iteration") < result.updates)
    return entering.groupBy((F.col("iteration") + 1).cast("int").alias("iteration")).agg(
        F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0)).alias("mass")
    ).select("iteration", "mass", (F.col("mass") / F.lit(n)).alias("share"))


def link_rank_mass_check(spark: SparkSession, root: str) -> DataFrame:
    """Per stored state 0..10: total rank, smallest rank and vertices below the teleport floor."""
    history, result = _link_history(spark, root)
    floor = (1.0 - DEFAULT_DAMPING) / float(result.vertex_count or 1)
    below = F.when((F.col("iteration") > 0) & (F.col("rank") < F.lit(floor)), 1).otherwise(0)
    return history.groupBy("iteration").agg(
        F.sum("rank").alias("rank_sum"), F.min("rank").alias("min_rank"), F.sum(below).cast("long").alias("below_floor")
    )


def link_ranks_until_converged(spark: SparkSession, root: str) -> DataFrame:
    """Ranks after updating until the total absolute change is at most 1e-10."""
    result = rank_link_feed(read_table(spark, root, "links"), MAX_UPDATES, tolerance=CONVERGENCE_TOLERANCE)
    return result.state.select("id", "rank", F.lit(result.updates).cast("int").alias("updates"))


def distinct_link_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Ranks of the graph of distinct links: re-crawled copies add no weight."""
    edges = link_edges(read_table(spark, root, "links")).distinct()
    graph = build_graph(edges, sink=SINK_ID)
    return run_ranking(graph).ranks


def rank_graph_without_sink(spark: SparkSession, root: str) -> DataFrame:
    """Flagship ranking: every id, 0 included, is a vertex; dead ends have no out-edges."""
    links = read_table(spark, root, "links")
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    return run_ranking(build_graph(edges, sink=None)).ranks


def dangling_trace(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    sink_id: int | None = None,
    initial_ranks: DataFrame | None = None,
) -> DataFrame:
    """``(iteration, mass, share)``: dead-end mass redistributed by each update of an edge table."""
    spark = edges.sparkSession
    hist = work_dir(spark, "trace-history")
    graph = build_graph(edges.select("src", "dst"), sink=sink_id)
    result = run_ranking(graph, iterations, damping, start=initial_ranks, history_dir=hist)
    n = float(result.vertex_count or 1)
    entering = read_history(spark, hist).where(F.col("iteration") < result.updates)
    return entering.groupBy((F.col("iteration") + 1).cast("int").alias("iteration")).agg(
        F.coalesce(F.sum(F.col("rank") * F.col("leak")), F.lit(0.0)).alias("mass")
    ).select("iteration", "mass", (F.col("mass") / F.lit(n)).alias("share"))


def link_convergence_profile(spark: SparkSession, root: str, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Per update of the link-graph ranking: total and largest absolute rank change.

    Shows how fast the ranking settles, to choose an iteration count or a
    tolerance from the data rather than by habit.
    """
    hist = work_dir(spark, "convergence-history")
    rank_link_feed(read_table(spark, root, "links"), iterations, history_dir=hist, keep_prev=True)
    change = F.abs(F.col("rank") - F.col("prev"))
    return (
        read_history(spark, hist)
        .where(F.col("iteration") >= 1)
        .groupBy("iteration")
        .agg(F.sum(change).alias("l1"), F.max(change).alias("max_change"))
    )
