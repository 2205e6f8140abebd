"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.session import LineageCutter


def _with_least(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, with the smallest number in the neighbourhood of ``a``."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a")


def component_roots(edges: DataFrame) -> DataFrame:
    """Lead every vertex of the edges (a, b) to the smallest vertex of its component.

    Returns ``vertex`` and ``root`` for all vertices but the roots.  In turn,
    larger neighbours and then smaller neighbours of every vertex are linked
    to the smallest one around it, until only stars are left; that takes a
    number of rounds logarithmic in the component's size, and every round's
    edges are written to the shared work folder.
    """
    cutter = LineageCutter(edges.sparkSession, "components")
    state = cutter.cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    turn = 0
    while True:
        larger = _with_least(state).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = cutter.cut(larger.where("a <> b").distinct(), f"larger-{turn}")
        # every edge now leads from a larger vertex to a smaller one
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        state = cutter.cut(smaller.where("a <> b").distinct(), f"smaller-{turn}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
        before = now
        turn += 1
