"""Reports over the raw link feed: degrees, duplicates, daily activity, lateness.

All are aggregations with map-side combining, so a destination that receives
a large share of all links is reduced within each task before any shuffle.
Dates and hours are taken in UTC regardless of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import graph as graph_ops
from rankflow.session import work_dir
from rankflow.sources.links import SINK_ID, quarantine_links
from rankflow.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def _edges(links: DataFrame) -> DataFrame:
    return links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def in_degree_report(spark: SparkSession, root: str) -> DataFrame:
    """In-links and distinct linking sources of every linked vertex but the sink."""
    return graph_ops.in_degrees(_edges(read_table(spark, root, "links")).select("src", "dst"), SINK_ID)


def degree_distribution(edges: DataFrame, sink_id: int | None = SINK_ID) -> DataFrame:
    """``(kind, degree, vertices)``: histogram of out- and in-degrees over V."""
    not_sink = (lambda c: c != F.lit(sink_id)) if sink_id is not None else (lambda c: F.lit(True))
    rows = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.where(not_sink(F.col("dst"))).select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    per_vertex = rows.where(not_sink(F.col("id"))).groupBy("id").agg(F.sum("o").alias("out"), F.sum("i").alias("in"))
    kinds = per_vertex.select(
        F.explode(F.array(F.struct(F.lit("out").alias("kind"), F.col("out").alias("degree")), F.struct(F.lit("in").alias("kind"), F.col("in").alias("degree")))).alias("k")
    )
    return kinds.groupBy(F.col("k.kind").alias("kind"), F.col("k.degree").cast("long").alias("degree")).agg(
        F.count(F.lit(1)).alias("vertices")
    )


def link_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    links = read_table(spark, root, "links")
    edges = _edges(links).where(F.col("src") != F.lit(SINK_ID)).select("src", "dst")
    return degree_distribution(edges, SINK_ID)


def reciprocal_links(edges: DataFrame, sink_id: int | None = SINK_ID) -> DataFrame:
    """``(a, b, ab, ba)`` for vertex pairs linking both ways, a < b.

    Both directions of a pair meet under the key ``(least, greatest)`` in one
    aggregation, so no self-join of the edge table is needed.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    if sink_id is not None:
        e = e.where((F.col("src") != F.lit(sink_id)) & (F.col("dst") != F.lit(sink_id)))
    keyed = e.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), (F.col("src") < F.col("dst")).alias("fwd")
    )
    pairs = keyed.groupBy("a", "b").agg(
        F.sum(F.when(F.col("fwd"), 1).otherwise(0)).cast("long").alias("ab"),
        F.sum(F.when(F.col("fwd"), 0).otherwise(1)).cast("long").alias("ba"),
    )
    return pairs.where((F.col("ab") > 0) & (F.col("ba") > 0))


def link_reciprocal_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reciprocal_links(_edges(read_table(spark, root, "links")).select("src", "dst"), SINK_ID)


def parallel_edge_counts(edges: DataFrame) -> DataFrame:
    """Per source with a self-loop or a repeated pair: self_loops, repeated_pairs, extra_edges."""
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    per_src = pairs.groupBy("src").agg(
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("c")).otherwise(0)).cast("long").alias("self_loops"),
        F.sum(F.when(F.col("c") >= 2, 1).otherwise(0)).cast("long").alias("repeated_pairs"),
        F.sum(F.col("c") - 1).cast("long").alias("extra_edges"),
    )
    return per_src.where((F.col("self_loops") > 0) | (F.col("repeated_pairs") > 0))


def link_parallel_edges(spark: SparkSession, root: str) -> DataFrame:
    return parallel_edge_counts(_edges(read_table(spark, root, "links")).select("src", "dst"))


def links_per_day(links: DataFrame) -> DataFrame:
    """Per UTC day of sighting: rows, distinct edges, edges first seen, distinct sources."""
    seen = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("seen_at").isNotNull())
    per_edge_day = seen.groupBy(utc_date(F.col("seen_at")).alias("day"), "src", "dst").agg(F.count(F.lit(1)).alias("c"))
    daily = per_edge_day.groupBy("day").agg(F.sum("c").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_edges"))
    first_days = per_edge_day.groupBy("src", "dst").agg(F.min("day").alias("day"))
    new_edges = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_edges"))
    sources = per_edge_day.select("day", "src").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("sources"))
    return (
        daily.join(new_edges, "day", "left")
        .join(sources, "day", "left")
        .select("day", "rows", "distinct_edges", F.coalesce("new_edges", F.lit(0)).alias("new_edges"), "sources")
    )


def link_activity_per_day(spark: SparkSession, root: str) -> DataFrame:
    return links_per_day(read_table(spark, root, "links"))


def late_links_report(links: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of sighting: rows, rows arriving more than a day late, largest lag."""
    seen = links.where(F.col("seen_at").isNotNull())
    lag_micros = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
    return seen.groupBy(utc_date(F.col("seen_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(lag_micros > F.lit(late_after_seconds * 1_000_000), 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max(F.expr("(unix_micros(loaded_at) - unix_micros(seen_at)) div 1000000")).cast("long").alias("max_lag_seconds"),
    )


def link_lateness(spark: SparkSession, root: str) -> DataFrame:
    return late_links_report(read_table(spark, root, "links"))


def dedupe_links(links: DataFrame) -> DataFrame:
    """Distinct edges with their number of rows and first and last sighting."""
    return _edges(links).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def link_multiplicities(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_links(read_table(spark, root, "links"))


def dangling_vertices(edges: DataFrame, sink_id: int = SINK_ID) -> DataFrame:
    """Vertices without an edge to a non-sink vertex, with their number of sink edges."""
    to_sink = F.col("dst") == F.lit(sink_id)
    rows = edges.select(
        F.col("src").alias("id"),
        F.when(to_sink, 0).otherwise(1).alias("real_out"),
        F.when(to_sink, 1).otherwise(0).alias("sink_out"),
    ).unionByName(edges.where(~to_sink).select(F.col("dst").alias("id"), F.lit(0).alias("real_out"), F.lit(0).alias("sink_out")))
    per_vertex = rows.where(F.col("id") != F.lit(sink_id)).groupBy("id").agg(
        F.sum("real_out").alias("real_out"), F.sum("sink_out").cast("long").alias("sink_edges")
    )
    return per_vertex.where(F.col("real_out") == 0).select("id", "sink_edges")


def link_dead_ends(spark: SparkSession, root: str) -> DataFrame:
    return dangling_vertices(_edges(read_table(spark, root, "links")).select("src", "dst"), SINK_ID)


def orphan_vertices(edges: DataFrame, sink_id: int = SINK_ID) -> DataFrame:
    """Sources that no other vertex links to (self-loops are no in-links), with out-degree."""
    rows = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    per_vertex = rows.where(F.col("id") != F.lit(sink_id)).groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").alias("inl")
    )
    return per_vertex.where((F.col("out_degree") > 0) & (F.col("inl") == 0)).select("id", "out_degree")


def link_orphans(spark: SparkSession, root: str) -> DataFrame:
    return orphan_vertices(_edges(read_table(spark, root, "links")).select("src", "dst"), SINK_ID)


def unknown_link_targets(links: DataFrame, nodes: DataFrame, sink_id: int = SINK_ID) -> DataFrame:
    """Linked vertices without a node row, with their number of in-link rows."""
    targets = links.where(F.col("dst").isNotNull() & (F.col("dst") != F.lit(sink_id))).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("inlinks")
    )
    known = nodes.select(F.col("node_id").alias("id")).distinct()
    return targets.join(known, "id", "left_anti")


def link_unknown_targets(spark: SparkSession, root: str) -> DataFrame:
    return unknown_link_targets(read_table(spark, root, "links"), read_table(spark, root, "nodes"))


def quarantine_link_feed(spark: SparkSession, links_path: str, valid_path: str, rejected_path: str, mode: str = "errorifexists") -> DataFrame:
    """Split a link feed into a table of valid rows and one of rejected rows with reason.

    Returns both tables as one DataFrame with ``reason`` (null when valid).
    """
    tagged = quarantine_links(spark.read.parquet(links_path), SINK_ID)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(valid_path)
    tagged.where(F.col("reason").isNotNull()).write.mode(mode).parquet(rejected_path)
    valid = spark.read.parquet(valid_path).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(rejected_path))


def link_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "link-quarantine")
    return quarantine_link_feed(spark, f"{root.rstrip('/')}/links.parquet", f"{out}/valid", f"{out}/rejected")


# Reference SQL (DuckDB, tables registered as views under their names).
_EDGES = "(SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)"
_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

IN_DEGREES_SQL = f"""
SELECT dst AS id, COUNT(*) AS in_degree, COUNT(DISTINCT src) AS distinct_sources
FROM {_EDGES} WHERE dst <> 0 GROUP BY dst
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH e AS (SELECT * FROM {_EDGES} WHERE src <> 0),
v AS (SELECT id, SUM(o) AS out_d, SUM(i) AS in_d FROM (
  SELECT src AS id, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, 0, 1 FROM e WHERE dst <> 0) GROUP BY id)
SELECT 'out' AS kind, CAST(out_d AS BIGINT) AS degree, COUNT(*) AS vertices FROM v GROUP BY out_d
UNION ALL
SELECT 'in', CAST(in_d AS BIGINT), COUNT(*) FROM v GROUP BY in_d
"""

RECIPROCAL_LINKS_SQL = f"""
WITH e AS (SELECT * FROM {_EDGES} WHERE src <> 0 AND dst <> 0 AND src <> dst),
c AS (SELECT src, dst, COUNT(*) AS n FROM e GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, x.n AS ab, y.n AS ba FROM c x JOIN c y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
"""

PARALLEL_EDGE_COUNTS_SQL = f"""
WITH c AS (SELECT src, dst, COUNT(*) AS n FROM {_EDGES} GROUP BY src, dst)
SELECT src, CAST(SUM(CASE WHEN src = dst THEN n ELSE 0 END) AS BIGINT) AS self_loops,
  CAST(SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeated_pairs, CAST(SUM(n - 1) AS BIGINT) AS extra_edges
FROM c GROUP BY src HAVING SUM(CASE WHEN src = dst THEN n ELSE 0 END) > 0 OR SUM(CASE WHEN n >= 2 THEN 1 ELSE 0 END) > 0
"""

LINKS_PER_DAY_SQL = f"""
WITH r AS (SELECT src, dst, {_UTC_DAY.format(c='seen_at')} AS day FROM links
  WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL),
f AS (SELECT src, dst, MIN(day) AS day FROM r GROUP BY src, dst),
nf AS (SELECT day, COUNT(*) AS new_edges FROM f GROUP BY day)
SELECT r.day, COUNT(*) AS rows, COUNT(DISTINCT (r.src, r.dst)) AS distinct_edges,
  COALESCE(ANY_VALUE(nf.new_edges), 0) AS new_edges, COUNT(DISTINCT r.src) AS sources
FROM r LEFT JOIN nf ON nf.day = r.day GROUP BY r.day
"""

LATE_LINKS_REPORT_SQL = f"""
SELECT {_UTC_DAY.format(c='seen_at')} AS day, COUNT(*) AS rows,
  CAST(SUM(CASE WHEN epoch_us(loaded_at) - epoch_us(seen_at) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  MAX(CAST(trunc((epoch_us(loaded_at) - epoch_us(seen_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM links WHERE seen_at IS NOT NULL GROUP BY 1
"""

DEDUPE_LINKS_SQL = f"""
SELECT src, dst, COUNT(*) AS copies, MIN(seen_at) AS first_seen, MAX(seen_at) AS last_seen
FROM links WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""

DANGLING_VERTICES_SQL = f"""
WITH e AS {_EDGES},
ids AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT id, (SELECT COUNT(*) FROM e WHERE e.src = ids.id AND e.dst = 0) AS sink_edges FROM ids
WHERE id <> 0 AND NOT EXISTS (SELECT 1 FROM e WHERE e.src = ids.id AND e.dst <> 0)
"""

ORPHAN_VERTICES_SQL = f"""
WITH e AS {_EDGES}
SELECT src AS id, COUNT(*) AS out_degree FROM e
WHERE src <> 0 AND src NOT IN (SELECT dst FROM e WHERE src <> dst) GROUP BY src
"""

UNKNOWN_LINK_TARGETS_SQL = """
SELECT dst AS id, COUNT(*) AS inlinks FROM links
WHERE dst IS NOT NULL AND dst <> 0 AND dst NOT IN (SELECT node_id FROM nodes) GROUP BY dst
"""

QUARANTINE_BAD_LINKS_SQL = """
SELECT src, dst, seen_at, loaded_at,
  CASE WHEN src IS NULL THEN 'null_src' WHEN dst IS NULL THEN 'null_dst' WHEN src = 0 THEN 'leaves_sink' END AS reason
FROM links
"""
