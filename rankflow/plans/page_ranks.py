"""Rankings of prepared link graphs: months side by side, and duplicate pages merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.operators.graph import vertex_ids
from rankflow.operators.joins import skew_safe_lookup
from rankflow.plans.pagerank import build_graph, run_ranking
from rankflow.session import LineageCutter
from rankflow.sources.links import SINK_ID, link_edges, valid_links
from rankflow.sources.nodes import latest_nodes
from rankflow.sources.tables import read_table

_DAY_MICROS = 86_400_000_000


def monthly_edges(pairs: DataFrame) -> DataFrame:
    """``(month, src, dst, links)``: each pair once for every month from its first on, with its links up to then.

    ``pairs`` has ``src``, ``dst`` and ``counts``, an array of ``(seen, links)`` with a month at most once.
    """
    seen = pairs.select(F.explode("counts.seen").alias("seen")).distinct().collect()
    months = F.array(*[F.lit(r.seen) for r in seen]).cast("array<date>")  # a row per calendar month
    present = F.filter(months, lambda m: m >= F.array_min("counts.seen"))
    until = F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + F.when(c["seen"] <= F.col("month"), c["links"]).otherwise(0))
    return pairs.select(F.explode(present).alias("month"), "src", "dst", "counts").select("month", "src", "dst", until.alias("links"))


def rank_over_time(spark: SparkSession, root: str) -> DataFrame:
    """``(month, id, rank, previous_rank)``: ranks of the graph of all links seen up to each month's end.

    Each pair of pages is stored once, with its number of links in each month
    that has new ones.  The months' graphs are derived from that table, so they
    are never written out.  All months are ranked in one pass, each as a graph of its own.
    """
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("seen_at") / F.lit(_DAY_MICROS)).cast("int")), "month")
    links = valid_links(read_table(spark, root, "links"), SINK_ID).where(F.col("seen_at").isNotNull())
    counted = links.groupBy("src", "dst", month.alias("seen")).agg(F.count(F.lit(1)).alias("links"))
    pairs = counted.groupBy("src", "dst").agg(F.collect_list(F.struct("seen", "links")).alias("counts"))
    edges = monthly_edges(LineageCutter(spark, "monthly-links").cut(pairs, "counts"))
    ranks = run_ranking(build_graph(edges, sink=SINK_ID, group_cols=["month"], weight="links", stored_pairs=True)).ranks
    # links are never taken back, so a vertex is in every month after its first
    before = F.lag("rank").over(Window.partitionBy("id").orderBy("month"))
    return ranks.select("month", "id", "rank", before.alias("previous_rank"))


def page_address(url):
    """Address by which two vertices count as one page: no matter of http or https, nor of trailing slashes."""
    return F.regexp_replace(F.regexp_replace(url, "^http://", "https://"), "/+$", "")


def rank_merged_pages(spark: SparkSession, root: str) -> DataFrame:
    """``(id, vertices, rank)``: ranks of pages, each made of all vertices with the same address.

    A page goes by its smallest vertex id.  Only vertices that take another
    id are looked up, in pair counts rather than in single links.
    """
    store = LineageCutter(spark, "merged-pages", keep=5)
    links = link_edges(read_table(spark, root, "links"), SINK_ID)
    pairs = store.cut(links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")), "pairs")
    nodes = latest_nodes(read_table(spark, root, "nodes")).select(F.col("node_id").alias("id"), page_address(F.col("url")).alias("address"))
    known = store.cut(nodes.where("address <> ''").join(vertex_ids(pairs, SINK_ID), "id", "left_semi"), "addresses")
    pages = known.groupBy("address").agg(F.min("id").alias("page"), F.count(F.lit(1)).alias("vertices")).where("vertices > 1")
    pages = store.cut(pages, "pages")
    renamed = skew_safe_lookup(known, "address", pages.select(F.col("address").alias("of"), "page"), "of").where("id <> page")
    renamed = store.cut(renamed.select("id", "page"), "renamed")
    for end in ("src", "dst"):
        pairs = skew_safe_lookup(pairs, end, renamed, "id", "left").withColumn(end, F.coalesce("page", end)).drop("page")
        pairs = store.cut(pairs, f"by-{end}") if end == "src" else pairs
    ranks = run_ranking(build_graph(pairs, sink=SINK_ID, weight="links")).ranks
    sizes = pages.select(F.col("page").alias("id"), "vertices")
    return ranks.join(sizes, "id", "left").select("id", F.coalesce("vertices", F.lit(1)).cast("long").alias("vertices"), "rank")


_MONTH = "CAST(date_trunc('month', seen_at) AS DATE)"


def _month_rank_sql(updates: int) -> str:
    steps = [
        f"""e AS MATERIALIZED (SELECT m.month, src, dst FROM (SELECT DISTINCT {_MONTH} AS month FROM links
            WHERE src <> 0 AND dst IS NOT NULL AND seen_at IS NOT NULL) m
            JOIN links ON {_MONTH} <= m.month WHERE src <> 0 AND dst IS NOT NULL)""",
        """v AS MATERIALIZED (SELECT month, id, SUM(o) AS deg, COUNT(*) OVER (PARTITION BY month) AS n FROM (
            SELECT month, src AS id, 1 AS o FROM e UNION ALL SELECT month, dst, 0 FROM e WHERE dst <> 0) GROUP BY month, id)""",
        "r0 AS (SELECT month, id, 1.0::DOUBLE / n AS rank FROM v)",
    ]
    for i in range(1, updates + 1):
        steps += [
            f"""f{i} AS MATERIALIZED (SELECT e.month, e.dst AS id, SUM(r.rank / v.deg) AS mass FROM e
                JOIN v ON v.month = e.month AND v.id = e.src JOIN r{i - 1} r ON r.month = e.month AND r.id = e.src GROUP BY ALL)""",
            f"""d{i} AS MATERIALIZED (SELECT month, SUM(mass) AS dm FROM (SELECT month, mass FROM f{i} WHERE id = 0 UNION ALL
                SELECT r.month, r.rank FROM r{i - 1} r JOIN v USING (month, id) WHERE v.deg = 0) GROUP BY month)""",
            f"""r{i} AS MATERIALIZED (SELECT v.month, v.id, 0.15 / n + 0.85 * (COALESCE(dm, 0) / n + COALESCE(mass, 0)) AS rank
                FROM v LEFT JOIN d{i} USING (month) LEFT JOIN f{i} f ON f.month = v.month AND f.id = v.id)""",
        ]
    return f"WITH {', '.join(steps)} SELECT month, id, rank, LAG(rank) OVER (PARTITION BY id ORDER BY month) AS previous_rank FROM r{updates}"


RANK_OVER_TIME_SQL = _month_rank_sql(10)
