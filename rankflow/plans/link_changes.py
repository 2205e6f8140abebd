"""Applying the edge change feed to the link graph, and re-ranking after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.plans.pagerank import build_graph, run_ranking
from rankflow.session import work_dir
from rankflow.sources.links import SINK_ID
from rankflow.sources.priors import latest_prior_scores, usable_score
from rankflow.sources.tables import read_table

VALID_OPS = ("add", "remove")


def normalized_op(col="op"):
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def change_rejection_reason():
    """Why a change cannot be applied, or null."""
    return (
        F.when(F.col("src").isNull(), F.lit("null_src"))
        .when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(F.col("op").isNull(), F.lit("null_op"))
        .when(~normalized_op().isin(*VALID_OPS), F.lit("bad_op"))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per edge the winning valid change: latest ``changed_at``, ties to the larger ``change_id``.

    Replayed changes are copies, which a maximum ignores.  Returns ``(src, dst,
    present, changed_at)``.
    """
    valid = changes.where(change_rejection_reason().isNull())
    pick = F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"), normalized_op().alias("op"))
    last = valid.groupBy("src", "dst").agg(F.max(pick).alias("w"))
    return last.select("src", "dst", (F.col("w.op") == "add").alias("present"), F.col("w.t").alias("changed_at"))


def apply_link_changes(links: DataFrame, changes: DataFrame) -> DataFrame:
    """The distinct edges present after applying the change feed to the link graph."""
    base = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    last = latest_changes(changes).select("src", "dst", "present")
    merged = base.withColumn("_base", F.lit(True)).join(last, ["src", "dst"], "full")
    present = F.coalesce(F.col("present"), F.col("_base"))
    return merged.where(present).select("src", "dst")


def apply_changes_job(spark: SparkSession, links_path: str, changes_path: str, edges_path: str, rejected_path: str) -> DataFrame:
    """Write the current edge table and the quarantined invalid changes."""
    changes = spark.read.parquet(changes_path)
    changes.withColumn("reason", change_rejection_reason()).where(F.col("reason").isNotNull()).write.parquet(rejected_path)
    apply_link_changes(spark.read.parquet(links_path), changes).write.parquet(edges_path)
    return spark.read.parquet(edges_path)


def current_edges(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "current-edges")
    r = root.rstrip("/")
    return apply_changes_job(spark, f"{r}/links.parquet", f"{r}/link_changes.parquet", f"{out}/edges", f"{out}/rejected")


def prior_start(prior: DataFrame) -> DataFrame:
    """Start ranks from earlier scores: unusable or missing scores start at 0."""
    return latest_prior_scores(prior).select("id", F.coalesce(usable_score(F.col("rank")), F.lit(0.0)).alias("rank"))


def incremental_rank_refresh(spark: SparkSession, root: str, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Re-rank the changed graph from the earlier scores instead of from uniform."""
    edges = apply_link_changes(read_table(spark, root, "links"), read_table(spark, root, "link_changes"))
    graph = build_graph(edges, sink=SINK_ID, invalid_edges="drop")
    start = prior_start(read_table(spark, root, "prior_ranks"))
    return run_ranking(graph, iterations, damping, start=start).ranks
