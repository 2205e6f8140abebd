"""Audits and restarts of stored ranking runs.

All runs are processed together: the ranking engine treats each run (or
each run and iteration) as its own graph keyed by group columns, with its
own vertex count, dead-end mass, damping, sink and number of updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import vertex_line
from rankflow.operators.joins import join_few
from rankflow.plans.pagerank import build_graph, run_ranking
from rankflow.session import work_dir
from rankflow.sources.snapshots import (
    committed_iterations,
    distinct_snapshots,
    last_committed,
    latest_run_state,
)
from rankflow.sources.tables import read_table


def _tables(spark: SparkSession, root: str):
    return read_table(spark, root, "rank_snapshots"), read_table(spark, root, "snapshot_commits")


def snapshot_run_status(runs: DataFrame, snapshots: DataFrame, commits: DataFrame) -> DataFrame:
    """Per stored (run, iteration): committed, vertices, rank total, complete."""
    rows = distinct_snapshots(snapshots)
    per_iter = rows.groupBy("run_id", "iteration").agg(F.count(F.lit(1)).alias("vertices"), F.sum("rank").alias("rank_sum"))
    first = per_iter.where(F.col("iteration") == 1).select("run_id", F.col("vertices").alias("_first"))
    marks = committed_iterations(commits).withColumn("committed", F.lit(True))
    return (
        per_iter.join(marks, ["run_id", "iteration"], "left")
        .join(first, "run_id", "left")
        .select(
            "run_id",
            "iteration",
            F.coalesce("committed", F.lit(False)).alias("committed"),
            "vertices",
            "rank_sum",
            F.coalesce(F.col("vertices") == F.col("_first"), F.lit(False)).alias("complete"),
        )
    )


def run_status(spark: SparkSession, root: str) -> DataFrame:
    snapshots, commits = _tables(spark, root)
    return snapshot_run_status(read_table(spark, root, "rank_runs"), snapshots, commits)


def _consecutive_committed(commits: DataFrame) -> DataFrame:
    marks = committed_iterations(commits)
    prev = marks.select("run_id", (F.col("iteration") + 1).alias("iteration"))
    return marks.join(prev, ["run_id", "iteration"], "inner").where(F.col("iteration") > 1)


def snapshot_rank_deltas(snapshots: DataFrame, commits: DataFrame) -> DataFrame:
    """Per run and committed iteration i > 1 (i - 1 committed): L1 and largest rank change."""
    pairs = _consecutive_committed(commits)
    rows = distinct_snapshots(snapshots).select("run_id", "iteration", "id", "rank")
    cur = join_few(rows, pairs, ["run_id", "iteration"], "left_semi")
    prev = rows.select("run_id", (F.col("iteration") + 1).alias("iteration"), "id", F.col("rank").alias("prev"))
    prev = join_few(prev, pairs, ["run_id", "iteration"], "left_semi")
    diff = F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("prev", F.lit(0.0)))
    both = cur.join(prev, ["run_id", "iteration", "id"], "full")
    return both.groupBy("run_id", "iteration").agg(F.sum(diff).alias("l1"), F.max(diff).alias("max_change"))


def rank_deltas(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_rank_deltas(*_tables(spark, root))


def latest_run_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each run's vertex state at its last committed iteration."""
    return latest_run_state(*_tables(spark, root))


def export_latest_snapshots(snapshots: DataFrame, commits: DataFrame, path: str) -> DataFrame:
    """Write each run's last committed state as vertex text, one folder per run."""
    state = latest_run_state(snapshots, commits)
    lines = state.select("run_id", "id", vertex_line(F.col("id"), F.col("rank"), F.col("neighbors")).alias("value"))
    lines.select("run_id", "value").write.partitionBy("run_id").text(path)
    return lines


def snapshot_vertex_text(spark: SparkSession, root: str) -> DataFrame:
    snapshots, commits = _tables(spark, root)
    path = work_dir(spark, "run-text")
    export_latest_snapshots(snapshots, commits, path)
    back = spark.read.text(path)
    return back.select(
        F.col("run_id").cast("long"), F.regexp_extract("value", r"^#(-?[0-9]+)@", 1).cast("long").alias("id"), "value"
    )


def _run_graph(state: DataFrame, runs: DataFrame, group_cols: list[str], steps: DataFrame | None = None):
    """Graph of snapshot rows keyed by ``group_cols`` with each run's sink and damping."""
    settings = runs.select("run_id", "damping", "sink_id")
    rows = join_few(state, settings, ["run_id"])
    edges = rows.select(*group_cols, F.col("id").alias("src"), F.explode("neighbors").alias("dst"), "sink_id")
    not_sink = F.col("sink_id").isNull() | (F.col("id") != F.col("sink_id"))
    extra = rows.where(not_sink).select(*group_cols, "id")
    params = rows.select(*group_cols, "damping").distinct()
    if steps is not None:
        params = params.join(steps, group_cols, "inner")
    graph = build_graph(edges, sink="sink_id", group_cols=group_cols, extra_vertices=extra, invalid_edges="drop", group_params=params)
    return graph, rows.select(*group_cols, "id", "rank")


def verify_snapshot_chain(runs: DataFrame, snapshots: DataFrame, commits: DataFrame) -> DataFrame:
    """Recompute every committed iteration from the previous one; largest disagreement per iteration."""
    pairs = _consecutive_committed(commits)
    rows = distinct_snapshots(snapshots)
    inputs = rows.select((F.col("iteration") + 1).alias("iteration"), "run_id", "id", "rank", "neighbors")
    inputs = join_few(inputs, pairs, ["run_id", "iteration"], "left_semi")
    graph, start = _run_graph(inputs, runs, ["run_id", "iteration"])
    recomputed = run_ranking(graph, 1, start=start).state.select("run_id", "iteration", "id", F.col("rank").alias("again"))
    stored = join_few(rows, pairs, ["run_id", "iteration"], "left_semi").select("run_id", "iteration", "id", "rank")
    both = recomputed.join(stored, ["run_id", "iteration", "id"], "full")
    err = F.abs(F.coalesce("again", F.lit(0.0)) - F.coalesce("rank", F.lit(0.0)))
    return both.groupBy("run_id", "iteration").agg(F.max(err).alias("max_error"))


def snapshot_chain_audit(spark: SparkSession, root: str) -> DataFrame:
    snapshots, commits = _tables(spark, root)
    return verify_snapshot_chain(read_table(spark, root, "rank_runs"), snapshots, commits)


def resume_rank_runs(spark: SparkSession, runs: DataFrame, snapshots: DataFrame, commits: DataFrame, output_path: str) -> DataFrame:
    """Continue every stopped run from its last committed snapshot to its target.

    New snapshots go to ``<output_path>/snapshots/step=<j>`` and, once a
    snapshot is completely written, its commit marks to
    ``<output_path>/commits/step=<j>``.  Uncommitted rows are never read.
    Returns ``(run_id, id, rank)`` after each run's target iteration.
    """
    out = output_path.rstrip("/")
    last = last_committed(commits)
    state = latest_run_state(snapshots, commits)
    steps = runs.join(last, "run_id", "inner").select(
        "run_id", (F.col("target_iterations") - F.col("iteration")).alias("steps"), F.col("iteration").alias("base")
    )
    graph, start = _run_graph(state, runs, ["run_id"], steps.select("run_id", "steps"))
    lists = state.select("run_id", "id", "neighbors")
    base = steps.select("run_id", "steps", "base")
    max_steps = steps.agg(F.max("steps").alias("m")).first()["m"] or 0

    def write_step(j: int, current: DataFrame) -> None:
        if j == 0:
            return
        snap = (
            join_few(current, base.where(F.col("steps") >= j), ["run_id"])
            .join(lists, ["run_id", "id"], "left")
            .select(
                "run_id",
                (F.col("base") + F.lit(j)).cast("int").alias("iteration"),
                "id",
                "rank",
                F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"),
                F.current_timestamp().alias("written_at"),
            )
        )
        snap.write.parquet(f"{out}/snapshots/step={j}")
        marks = base.where(F.col("steps") >= j).select(
            "run_id", (F.col("base") + F.lit(j)).cast("int").alias("iteration"), F.current_timestamp().alias("committed_at")
        )
        marks.write.parquet(f"{out}/commits/step={j}")

    result = run_ranking(graph, max(0, int(max_steps)), start=start, on_state=write_step)
    return result.state.select("run_id", "id", "rank")


def resume_stored_runs(spark: SparkSession, root: str) -> DataFrame:
    snapshots, commits = _tables(spark, root)
    return resume_rank_runs(spark, read_table(spark, root, "rank_runs"), snapshots, commits, work_dir(spark, "resumed-runs"))
