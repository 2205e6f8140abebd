"""Stored ranking runs: settings, per-iteration snapshots and commit marks.

A snapshot row is the state of one vertex after one iteration of one run.
An iteration counts only once its commit mark exists; a run that stopped may
have written its last iteration only in part, and such rows are never used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.joins import join_few

SNAPSHOT_KEY = ["run_id", "iteration", "id"]


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with exact copies removed (copies share run, iteration and id)."""
    return snapshots.dropDuplicates(SNAPSHOT_KEY)


def committed_iterations(commits: DataFrame) -> DataFrame:
    """``(run_id, iteration)`` of every commit mark, once each."""
    return commits.select("run_id", "iteration").distinct()


def last_committed(commits: DataFrame) -> DataFrame:
    """``(run_id, iteration)``: the highest committed iteration of every run."""
    return commits.groupBy("run_id").agg(F.max("iteration").alias("iteration"))


def latest_run_state(snapshots: DataFrame, commits: DataFrame) -> DataFrame:
    """``(run_id, iteration, id, rank, neighbors)`` of each run's last committed iteration."""
    state = join_few(snapshots, last_committed(commits), ["run_id", "iteration"])
    return distinct_snapshots(state).select("run_id", "iteration", "id", "rank", "neighbors")
