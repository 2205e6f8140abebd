"""Jobs that combine new ranks with the scores of an earlier ranking."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.plans.link_ranking import link_ranks, rank_link_feed
from rankflow.plans.pagerank import build_graph, run_ranking
from rankflow.operators import graph as graph_ops
from rankflow.session import LineageCutter, work_dir
from rankflow.sources.links import SINK_ID, link_edges
from rankflow.sources.priors import dropped_prior_scores, latest_prior_rows, latest_prior_scores, normalized_prior_scores, usable_score
from rankflow.sources.tables import read_table


def normalize_scores(prior: DataFrame, dropped_path: str) -> DataFrame:
    """Positive latest scores scaled to sum to 1; ids left out are written with the reason."""
    dropped_prior_scores(prior).write.parquet(dropped_path)
    return normalized_prior_scores(prior)


def normalize_prior_ranks(spark: SparkSession, root: str) -> DataFrame:
    """The stored earlier scores as a valid start-rank table."""
    return normalize_scores(read_table(spark, root, "prior_ranks"), f"{work_dir(spark, 'normalized-ranks')}/dropped")


def attach_prior_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each vertex's sorted neighbour list joined with its latest earlier score (inner)."""
    adjacency = graph_ops.edges_to_adjacency(link_edges(read_table(spark, root, "links")), SINK_ID)
    scores = latest_prior_scores(read_table(spark, root, "prior_ranks"))
    return adjacency.join(scores, "id", "inner").select("id", "rank", "neighbors")


def rank_changes_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    """New rank, normalised earlier score (over ids of V that have one) and the change."""
    ranks = link_ranks(spark, root)
    scores = latest_prior_scores(read_table(spark, root, "prior_ranks")).select("id", usable_score(F.col("rank")).alias("score"))
    joined = ranks.join(scores, "id", "left")
    total = joined.agg(F.sum("score").alias("t")).first()["t"]
    prior = F.col("score") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return joined.select("id", "rank", prior.alias("prior")).withColumn("change", F.col("rank") - F.col("prior"))


def top_rank_movers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` largest rises and ``k`` largest falls against earlier scores."""
    changes = rank_changes_vs_prior(spark, root).where(F.col("change").isNotNull()).select("id", "change")
    up = changes.orderBy(F.col("change").desc(), F.col("id").asc()).limit(k).withColumn("direction", F.lit("up"))
    down = changes.orderBy(F.col("change").asc(), F.col("id").asc()).limit(k).withColumn("direction", F.lit("down"))
    both = up.unionByName(down)
    order = F.when(F.col("direction") == "up", -F.col("change")).otherwise(F.col("change"))
    # At most 2k rows remain; numbering them in one window is cheap.
    numbered = both.withColumn("position", F.row_number().over(Window.partitionBy("direction").orderBy(order, F.col("id"))))
    return numbered.select("direction", F.col("position").cast("int"), "id", "change")


def rank_from_prior_start(spark: SparkSession, root: str) -> DataFrame:
    """Rank the link graph starting from the earlier scores, as a resumed run would.

    A start score that is missing, null, NaN or negative is 0; the start is
    not normalised.
    """
    start = latest_prior_scores(read_table(spark, root, "prior_ranks"), tie_larger_rank=True).select(
        "id", F.coalesce(usable_score(F.col("rank")), F.lit(0.0)).alias("rank")
    )
    return rank_link_feed(read_table(spark, root, "links"), start=start).ranks


def prior_biased_rank(spark: SparkSession, root: str, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Rank with restarts weighted by earlier scores (uniform when none is usable)."""
    graph = build_graph(link_edges(read_table(spark, root, "links")), sink=SINK_ID, invalid_edges="drop")
    scores = latest_prior_scores(read_table(spark, root, "prior_ranks"))
    positive = scores.where(usable_score(F.col("rank")) > 0).join(graph.vertices.select("id"), "id", "left_semi")
    total = positive.agg(F.sum("rank").alias("t")).first()["t"]
    if total:
        teleport = positive.select("id", (F.col("rank") / F.lit(float(total))).alias("tele"))
    else:
        n = int(graph.params.first()["n"])
        teleport = graph.vertices.select("id", F.lit(1.0 / n if n else 0.0).alias("tele"))
    start = teleport.select("id", F.col("tele").alias("rank"))
    return run_ranking(graph, iterations, damping, start=start, teleport=teleport).ranks


def merge_rank_table(spark: SparkSession, ranks: DataFrame, prior: DataFrame, table_path: str, merged_at: datetime | None = None) -> DataFrame:
    """Upsert new ranks into a table of earlier scores, written as its next version.

    The new version has the score table's columns (``node_id``, ``rank``,
    ``computed_at``), so that the next merge can take it as input.  Ids ranked
    anew take the new rank, stamped with the merge time; others keep their
    latest earlier row.  Returns ``(id, rank, source)`` with source ``new`` or
    ``prior``; merging the same ranks again returns the same rows.
    """
    old = latest_prior_rows(prior).select("id", F.col("rank").alias("old_rank"), "computed_at")
    new = ranks.select("id", F.col("rank").alias("new_rank"))
    is_new = F.col("new_rank").isNotNull()
    merged = new.join(old, "id", "full").select(
        "id",
        F.when(is_new, F.col("new_rank")).otherwise(F.col("old_rank")).alias("rank"),
        F.when(is_new, F.lit(merged_at or datetime.now(timezone.utc))).otherwise(F.col("computed_at")).alias("computed_at"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("prior")).alias("source"),
    )
    merged = LineageCutter(spark, "merge").cut(merged, "rows")
    merged.select(F.col("id").alias("node_id"), "rank", "computed_at").write.parquet(table_path)
    return merged.select("id", "rank", "source")


def merge_link_ranks_into_prior(spark: SparkSession, root: str) -> DataFrame:
    """Upsert fresh link-graph ranks into the earlier scores; returns ``(id, rank, source)``."""
    ranks = link_ranks(spark, root)
    return merge_rank_table(spark, ranks, read_table(spark, root, "prior_ranks"), work_dir(spark, "merged-ranks"))
