"""File-to-file jobs, snapshots, resumed runs and run audits."""

import os

import pytest
from pyspark.sql import functions as F

from rankflow.plans import runs, vertex_files
from rankflow.plans.pagerank import pagerank
from rankflow.sources.chain import chain_edges


def test_rank_text_is_sorted_across_files(spark, scratch):
    ranks = pagerank(chain_edges(spark, 10), iterations=2, sink_id=0)
    path = f"{scratch}/ranks"
    vertex_files.write_rank_text(ranks.repartition(5), path, num_files=4)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    ids = []
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            ids.extend(int(line[1:].split(",")[0]) for line in fh)
    assert ids == sorted(ids) == list(range(1, 101))
    one = f"{scratch}/one"
    vertex_files.rank_chain_graph(spark, 10, one, iterations=2)
    assert len([p for p in os.listdir(one) if p.startswith("part-")]) == 1
    again = vertex_files.rank_chain_graph(spark, 10, one, iterations=2)
    assert again.count() == 100


def _runs_fixture(spark, scratch):
    """Two made-up stored runs: run 1 stopped after a partly written iteration 3."""
    edges = [(1, 2), (2, 3), (3, 1), (3, 0), (4, 1)]
    nb = {}
    for s, t in edges:
        nb.setdefault(s, []).append(t)
    ranks1 = pagerank(spark.createDataFrame(edges, "src long, dst long"), iterations=1, sink_id=0).collect()
    ranks2 = pagerank(spark.createDataFrame(edges, "src long, dst long"), iterations=2, sink_id=0).collect()
    ts = "2026-01-01 00:00:00"
    rows = []
    for it, rk in ((1, ranks1), (2, ranks2)):
        for r in rk:
            rows.append((1, it, r["id"], r["rank"], nb.get(r["id"], []), ts))
    rows.append((1, 1, ranks1[0]["id"], ranks1[0]["rank"], nb.get(ranks1[0]["id"], []), ts))  # an exact copy
    rows.append((1, 3, 1, 0.9, [2], ts))  # uncommitted partial iteration
    snaps = spark.createDataFrame(rows, "run_id long, iteration int, id long, rank double, neighbors array<bigint>, written_at string").withColumn(
        "written_at", F.to_timestamp("written_at")
    )
    commits = spark.createDataFrame([(1, 1, ts), (1, 2, ts), (1, 2, ts)], "run_id long, iteration int, committed_at string").withColumn(
        "committed_at", F.to_timestamp("committed_at")
    )
    run_table = spark.createDataFrame([(1, ts, 0.85, 6, 0)], "run_id long, started_at string, damping double, target_iterations int, sink_id long")
    return edges, run_table, snaps, commits


def test_resumed_run_equals_straight_run(spark, scratch):
    edges, run_table, snaps, commits = _runs_fixture(spark, scratch)
    out = f"{scratch}/resumed"
    resumed = {r["id"]: r["rank"] for r in runs.resume_rank_runs(spark, run_table, snaps, commits, out).collect()}
    straight = {r["id"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src long, dst long"), iterations=6, sink_id=0).collect()}
    assert resumed == pytest.approx(straight, abs=1e-15)
    written = spark.read.parquet(f"{out}/snapshots")
    assert sorted({r["iteration"] for r in written.collect()}) == [3, 4, 5, 6]
    marks = spark.read.parquet(f"{out}/commits")
    assert sorted(r["iteration"] for r in marks.collect()) == [3, 4, 5, 6]


def test_snapshot_audits(spark, scratch):
    _, run_table, snaps, commits = _runs_fixture(spark, scratch)
    audit = runs.verify_snapshot_chain(run_table, snaps, commits).collect()
    assert [(r["run_id"], r["iteration"]) for r in audit] == [(1, 2)]
    assert audit[0]["max_error"] < 1e-15
    status = {r["iteration"]: r for r in runs.snapshot_run_status(run_table, snaps, commits).collect()}
    assert status[1]["committed"] and status[1]["complete"] and status[1]["vertices"] == 4
    assert not status[3]["committed"] and not status[3]["complete"]
    deltas = runs.snapshot_rank_deltas(snaps, commits).collect()
    assert [(r["run_id"], r["iteration"]) for r in deltas] == [(1, 2)]
    assert runs.latest_run_state(snaps, commits).count() == 4
