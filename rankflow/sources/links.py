"""The raw link feed: validation, quarantine and the edge table for ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SINK_ID = 0


def link_rejection_reason(sink_id: int | None = SINK_ID):
    """Why a link row cannot be ranked, or null when it can.

    A null source or destination makes a row unusable; so does an edge that
    leaves the sink, which by definition has no out-links.
    """
    reason = F.when(F.col("src").isNull(), F.lit("null_src")).when(F.col("dst").isNull(), F.lit("null_dst"))
    if sink_id is not None:
        reason = reason.when(F.col("src") == F.lit(sink_id), F.lit("leaves_sink"))
    return reason.otherwise(F.lit(None).cast("string"))


def quarantine_links(links: DataFrame, sink_id: int | None = SINK_ID) -> DataFrame:
    """Every link row, copies included, with ``reason`` (null for valid rows)."""
    return links.withColumn("reason", link_rejection_reason(sink_id))


def valid_links(links: DataFrame, sink_id: int | None = SINK_ID) -> DataFrame:
    """Link rows fit for ranking, all columns kept."""
    cond = F.col("src").isNotNull() & F.col("dst").isNotNull()
    if sink_id is not None:
        cond = cond & (F.col("src") != F.lit(sink_id))
    return links.where(cond)


def link_edges(links: DataFrame, sink_id: int | None = SINK_ID) -> DataFrame:
    """Edge table ``(src, dst)`` of the valid rows; every row is one edge."""
    return valid_links(links, sink_id).select("src", "dst")
