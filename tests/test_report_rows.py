"""Reports over a few links whose results were worked out by hand."""

from datetime import date

import pytest

from rankflow.plans import link_reports as reports

# a repeated link, a link back, self-loops, a link to the sink, missing ends, a missing time and a lag of exactly a day
LINKS = [
    (1, 2, "2026-01-01 10:00:00", "2026-01-01 11:00:00"),
    (1, 2, "2026-01-01 10:00:00", "2026-01-01 11:00:00"),
    (1, 2, "2026-01-02 00:30:00", "2026-01-04 00:30:00"),
    (2, 1, "2026-01-02 05:00:00", "2026-01-02 05:00:01"),
    (2, 2, "2026-01-02 06:00:00", "2026-01-02 06:00:00"),
    (3, 0, None, "2026-01-05 00:00:00"),
    (4, 3, "2026-01-03 10:00:00", "2026-01-04 10:00:00"),
    (5, 5, "2026-01-03 11:00:00", "2026-01-03 11:00:00"),
    (None, 7, "2026-01-03 12:00:00", "2026-01-03 12:00:00"),
    (6, None, "2026-01-03 12:00:00", "2026-01-03 13:00:00"),
]
FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    links = spark.createDataFrame(LINKS, "src long, dst long, seen_at string, loaded_at string")
    links.selectExpr("src", "dst", "timestamp(seen_at) seen_at", "timestamp(loaded_at) loaded_at").write.parquet(f"{folder}/links.parquet")
    nodes = [(1, "http://a.example/", "a.example"), (3, "http://b.example/", None), (3, "http://b.example/", None)]
    spark.createDataFrame(nodes, "node_id long, url string, host string").write.parquet(f"{folder}/nodes.parquet")
    return folder


@pytest.mark.parametrize("report,columns,expected", [
    (reports.in_degree_report, "id in_degree distinct_sources", {(2, 4, 2), (1, 1, 1), (3, 1, 1), (5, 1, 1)}),
    (reports.link_degree_distribution, "kind degree vertices",
     {("out", 1, 3), ("out", 2, 1), ("out", 3, 1), ("in", 0, 1), ("in", 1, 3), ("in", 4, 1)}),
    (reports.link_reciprocal_pairs, "a b ab ba", {(1, 2, 3, 1)}),
    (reports.link_parallel_edges, "src self_loops repeated_pairs extra_edges", {(1, 0, 1, 2), (2, 1, 0, 0), (5, 1, 0, 0)}),
    (reports.link_activity_per_day, "day rows distinct_edges new_edges sources", {(FIRST, 2, 1, 1, 1), (SECOND, 3, 3, 2, 2), (THIRD, 2, 2, 2, 2)}),
    (reports.link_lateness, "day rows late_rows max_lag_seconds", {(FIRST, 2, 0, 3600), (SECOND, 3, 1, 172800), (THIRD, 4, 0, 86400)}),
    (reports.link_multiplicities, "src dst copies", {(1, 2, 3), (2, 1, 1), (2, 2, 1), (3, 0, 1), (4, 3, 1), (5, 5, 1)}),
    (reports.link_dead_ends, "id sink_edges", {(3, 1)}),
    (reports.link_orphans, "id out_degree", {(4, 1), (5, 1)}),
    (reports.link_unknown_targets, "id inlinks", {(2, 4), (5, 1), (7, 1)}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, root, report, columns, expected):
    rows = report(spark, root).select(*columns.split()).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
