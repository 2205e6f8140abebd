"""Streaming jobs: a stop and restart gives the same final tables as one run."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankflow.plans.link_changes import apply_link_changes
from rankflow.streaming import jobs as streams


@pytest.mark.parametrize(
    "job,table,order_col,keys",
    [
        (streams.links_to_edges, "links", "loaded_at", None),
        (streams.new_vertices, "links", "loaded_at", ["id"]),
        (streams.in_degree_windows, "links", "loaded_at", ["window_start", "dst"]),
        (streams.link_change_state, "link_changes", "arrived_at", ["src", "dst"]),
        (streams.change_counts, "link_changes", "arrived_at", ["day"]),
        (streams.vertex_lines_ingest, "vertex_lines", "value", ["id"]),
    ],
    ids=["edges", "new_vertices", "windows", "change_state", "change_counts", "vertex_lines"],
)
def test_restart_gives_same_result(spark, data_dir, scratch, job, table, order_col, keys):
    source = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    whole = f"{scratch}/whole"
    source.coalesce(1).write.parquet(whole)
    once = job(spark, whole, f"{scratch}/once")

    parts = f"{scratch}/parts"
    ordered = source.withColumn("_n", F.row_number().over(Window.orderBy(order_col)))
    half = source.count() // 2
    ordered.where(F.col("_n") <= half).drop("_n").coalesce(1).write.parquet(parts)
    out = f"{scratch}/twice"
    job(spark, parts, out)
    ordered.where(F.col("_n") > half).drop("_n").coalesce(1).write.mode("append").parquet(parts)
    twice = job(spark, parts, out)
    a = sorted(repr(tuple(r)) for r in once.collect())
    b = sorted(repr(tuple(r)) for r in twice.collect())
    assert a == b


def _write_files(spark, path, files, columns):
    """One file for each list of rows, in the given order, each of which becomes a micro-batch."""
    for rows in files:
        spark.createDataFrame(rows, columns).selectExpr(*_casts(columns)).coalesce(1).write.mode("append").parquet(path)


def _casts(columns):
    return [f"cast({c.split()[0]} as timestamp) as {c.split()[0]}" if c.split()[0].endswith("_at") else c.split()[0] for c in columns.split(", ")]


LINKS = "src long, dst long, seen_at string, loaded_at string"
CHANGES = "change_id long, src long, dst long, op string, changed_at string, arrived_at string"
JAN = "2026-01-{:02} 10:00:00".format


def test_old_files_landing_last_lose_no_link(spark, scratch):
    newest = [(1, 2, JAN(28), JAN(28)), (1, 2, JAN(28), JAN(28)), (None, 2, JAN(28), JAN(28))]
    older = [(3, 2, JAN(2), JAN(2)), (1, 2, JAN(1), JAN(2)), (4, 2, JAN(1), JAN(9))]
    again = [newest[0], older[0], (5, 0, JAN(1), JAN(1)), (None, 2, JAN(28), JAN(28))]
    _write_files(spark, f"{scratch}/links", [newest, older, again], LINKS)
    edges = streams.links_to_edges(spark, f"{scratch}/links", f"{scratch}/edges", files_per_batch=1)
    found = sorted((r.src, r.dst, r.seen_at.day, r.loaded_at.day) for r in edges.collect())
    assert found == [(1, 2, 1, 2), (1, 2, 28, 28), (3, 2, 2, 2), (4, 2, 1, 9), (5, 0, 1, 1)]
    assert spark.read.parquet(f"{scratch}/edges/rejected").count() == 1

    windows = streams.in_degree_windows(spark, f"{scratch}/links", f"{scratch}/windows", files_per_batch=1)
    assert sorted((r.window_start.day, r.dst, r.links) for r in windows.collect()) == [(1, 2, 1), (2, 2, 2), (28, 2, 3)]
    late = spark.read.parquet(f"{scratch}/windows/late")
    assert [r.src for r in late.collect()] == [4]
    assert late.select("batch_id").first().batch_id == 1  # the files came as several batches


def test_each_window_is_final_once(spark, scratch):
    days = [[(i, 2, JAN(day), JAN(day)) for i in range(1, day + 1)] + [(9, 3, JAN(day), JAN(day + 2))] for day in range(1, 9)]
    path, out = f"{scratch}/links", f"{scratch}/out"
    for half in (days[:4], days[4:]):  # stopped in between
        _write_files(spark, path, half, LINKS)
        found = streams.in_degree_windows(spark, path, out, files_per_batch=1)
    assert sorted((r.window_start.day, r.dst, r.links) for r in found.collect()) == sorted([(d, 2, d) for d in range(1, 9)] + [(d, 3, 1) for d in range(1, 9)])
    final = sorted((r.window_start.day, r.dst, r.links) for r in spark.read.parquet(f"{out}/windows").collect())
    assert final == sorted([(d, 2, d) for d in range(1, 8)] + [(d, 3, 1) for d in range(1, 8)])


def test_changes_in_any_order_give_the_same_graph_and_ranks_sum_to_one(spark, scratch):
    newer = [(7, 1, 2, "remove", JAN(20), JAN(20)), (8, 9, 1, "add", JAN(20), JAN(20))]
    older = [(3, 1, 2, "add", JAN(3), JAN(28)), (4, 2, 3, " ADD ", JAN(4), JAN(4)), (7, 1, 2, "remove", JAN(20), JAN(20))]
    path = f"{scratch}/changes"
    links = spark.createDataFrame([(1, 2), (2, 1), (1, 5), (5, 1), (None, 1)], "src long, dst long")
    start = spark.createDataFrame([(1, 4.0), (2, 1.0), (77, 9.0)], "id long, rank double")
    refresh = lambda: streams.continuous_rank_refresh(spark, links, path, start, f"{scratch}/ranks", files_per_batch=1)
    _write_files(spark, path, [newer], CHANGES)
    assert sum(r.rank for r in refresh().collect()) == pytest.approx(1)
    _write_files(spark, path, [older], CHANGES)
    ranks = refresh()  # goes on where it stopped
    assert {r.id for r in ranks.collect()} == {1, 2, 3, 5, 9}
    assert sum(r.rank for r in ranks.collect()) == pytest.approx(1)
    last = spark.read.parquet(f"{scratch}/ranks/edges/batch_id=1").where("last.op = 'add'")
    expected = apply_link_changes(links, spark.read.parquet(path))
    assert {(r.src, r.dst) for r in last.collect()} == {(r.src, r.dst) for r in expected.collect()} == {(2, 1), (1, 5), (5, 1), (9, 1), (2, 3)}

    in_one_run = streams.continuous_rank_refresh(spark, links, path, start, f"{scratch}/again", files_per_batch=1)
    assert {r.id: r.rank for r in in_one_run.collect()} == pytest.approx({r.id: r.rank for r in ranks.collect()})
    _write_files(spark, f"{scratch}/many", [newer, older, newer, older], CHANGES)
    streams.continuous_rank_refresh(spark, links, f"{scratch}/many", start, f"{scratch}/kept", iterations=1, files_per_batch=1)
    assert {p.name for p in Path(scratch, "kept/edges").iterdir() if p.is_dir()} == {"batch_id=-1", "batch_id=2", "batch_id=3"}

    counts = streams.change_counts(spark, path, f"{scratch}/counts", files_per_batch=1)
    assert sorted((r.day.day, r.adds, r.removes, r.late) for r in counts.collect()) == [(3, 1, 0, 1), (4, 1, 0, 0), (20, 1, 1, 0)]
