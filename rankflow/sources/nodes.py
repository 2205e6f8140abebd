"""The node dictionary: one clean row per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.functions.text import normalize_host, normalize_url, strip_ws

# Larger than any epoch microsecond value: a missing first_seen sorts as oldest.
_OLDEST = 2**62


def latest_nodes(nodes: DataFrame) -> DataFrame:
    """One row per ``node_id`` from its latest crawl.

    The row with the latest ``first_seen`` wins (a null one counts as oldest;
    ties go to the smallest cleaned url).  ``url`` is trimmed with scheme and
    host lower-cased, ``host`` trimmed and lower-cased.  A single aggregation
    with map-side combining picks the row, so a node crawled very often never
    gathers all its rows in one place.
    """
    order_key = F.coalesce(-F.unix_micros(F.col("first_seen")), F.lit(_OLDEST))
    pick = F.struct(
        order_key.alias("k"),
        normalize_url(F.col("url")).alias("url"),
        normalize_host(F.col("host")).alias("host"),
        F.col("first_seen").alias("first_seen"),
        strip_ws(F.col("url")).alias("trimmed_url"),
    )
    return (
        nodes.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(F.min(pick).alias("p"))
        .select("node_id", "p.url", "p.host", "p.first_seen", "p.trimmed_url")
    )


def node_hosts(nodes: DataFrame) -> DataFrame:
    """``(id, host, url, first_seen, trimmed_url)`` of the latest row of every node.

    ``trimmed_url`` is the address as crawled, only trimmed of white space.
    """
    return latest_nodes(nodes).select(F.col("node_id").alias("id"), "host", "url", "first_seen", "trimmed_url")
