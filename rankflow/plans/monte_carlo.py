"""Rank estimation by simulated random walks (Monte Carlo PageRank).

Every vertex starts ``walks_per_vertex`` surfers.  At each step a surfer
continues with probability d; a continuing surfer follows a uniformly chosen
out-edge, and one standing on a dead end (or taking an edge to the sink)
jumps to a uniformly chosen vertex.  A vertex's estimate is its share of all
visits, which converges to the damped random-surfer rank with dead-end mass
spread evenly.

Surfers at one vertex are alike, so a step stores and moves their numbers, not
a row for each; they are told apart only while they choose.  Edges and vertices
are numbered through (both by a range-partitioned sort, so a hub's edges are
spread over many tasks), and a choice is an edge number or a vertex number.  The
tables they are looked up in are cached by that number and never move.  Random
draws come from a hash of (vertex, surfer, step, seed), so a re-executed task makes
the same choices, and each step's numbers are written to the shared work
folder, so a lost executor costs at most one step; the stored steps are
also the visit log from which the estimate is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.joins import skew_safe_lookup
from rankflow.operators.ordering import positions_within_groups
from rankflow.plans.pagerank import cache_keeping_partitioning
from rankflow.session import LineageCutter, work_dir
from rankflow.sources.links import SINK_ID, link_edges
from rankflow.sources.tables import read_table

_UNIT = float(2**53)
#: Surfers of one vertex that are told apart at a time.
CROWD = 10_000


def uniform_draw(*cols: Column, seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) from the given columns."""
    bits = F.xxhash64(*cols, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)


def monte_carlo_rank(
    edges: DataFrame,
    sink_id: int | None = SINK_ID,
    damping: float = 0.85,
    walks_per_vertex: int = 16,
    seed: int = 17,
) -> DataFrame:
    """``(id, rank)`` estimated from the visits of damped random walks."""
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    if sink_id is not None:
        ids = ids.where(F.col("id") != F.lit(sink_id))
    ids = ids.distinct()

    numbered = positions_within_groups(spark, ids.withColumn("_all", F.lit(0)), "_all", [F.col("id").asc()], "vno")
    vertices = numbered.select("id", (F.col("vno") - 1).cast("long").alias("vno"))
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")

    # edges are numbered through, those of one source in a row: a surfer's choice is one edge number
    tables = LineageCutter(spark, "walk-tables", keep=3)
    ordered = positions_within_groups(spark, e.withColumn("_all", F.lit(0)), "_all", [F.col("src"), F.col("dst")], "edge")
    indexed = tables.cut(ordered.select("edge", "src", "dst"), "edges")
    outs = indexed.groupBy(F.col("src").alias("id")).agg(F.min("edge").alias("first"), F.count(F.lit(1)).alias("deg"))
    places = tables.cut(vertices.join(outs, "id", "left").select("vno", "id", "first", F.coalesce("deg", F.lit(0)).alias("deg")), "places")
    # the sink is no place, so the far end of an edge to it is null
    ends = skew_safe_lookup(indexed.select("edge", "dst"), "dst", places.select("id", "vno"), "id", "left").select("edge", "vno")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ends = cache_keeping_partitioning(ends.repartition(parts, "edge"))
    exits = cache_keeping_partitioning(places.select("vno", "first", "deg").repartition(parts, "vno"))
    root = work_dir(spark, "random-walks")

    def keep(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{root}/step={step}")
        return spark.read.parquet(f"{root}/step={step}")

    def each(surfers: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), surfers - 1))

    def jump(*surfer: Column) -> Column:
        return F.floor(uniform_draw(*surfer, seed=seed) * F.lit(float(n))).cast("long").alias("vno")

    one = F.lit(1).cast("long").alias("surfers")
    here, step = keep(exits.withColumn("surfers", F.lit(walks_per_vertex).cast("long")), 0), 0
    while not here.isEmpty():
        step += 1
        now = F.lit(step)
        # a crowd is dealt in small parts, so that no row holds a long list
        crowds = here.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("surfers") - 1) / CROWD))))
        size = F.least(F.lit(CROWD).cast("long"), F.col("surfers") - F.col("part") * CROWD)
        alive = crowds.select("vno", "first", "deg", "part", each(size).alias("r")).withColumn("r", F.col("part") * CROWD + F.col("r"))
        alive = alive.where(uniform_draw(F.col("vno"), F.col("r"), now, F.lit(0), seed=seed) < F.lit(damping))
        pick = F.floor(uniform_draw(F.col("vno"), F.col("r"), now, F.lit(1), seed=seed) * F.col("deg")).cast("long")
        chosen = alive.where("deg > 0").groupBy((F.col("first") + pick).alias("edge")).agg(F.count(F.lit(1)).alias("surfers"))
        stuck = alive.where("deg = 0").select(jump(F.col("vno"), F.col("r"), now, F.lit(2)), one)
        # those who reach a page stay together, those who reach the sink jump one by one
        sunk = F.col("vno").isNull()
        moved = ends.join(chosen, "edge").withColumn("r", each(F.when(sunk, F.col("surfers")).otherwise(1)))
        moved = moved.select(F.coalesce("vno", jump(F.col("edge"), F.col("r"), now, F.lit(3))).alias("vno"), F.when(sunk, 1).otherwise(F.col("surfers")).alias("surfers"))
        arrived = moved.unionByName(stuck)
        here = keep(exits.join(arrived.groupBy("vno").agg(F.sum("surfers").alias("surfers")), "vno"), step)
    ends.unpersist()
    exits.unpersist()
    # every surfer at every stored step is one visit
    visits = spark.read.parquet(root).groupBy("vno").agg(F.sum("surfers").alias("v"))
    total = visits.agg(F.sum("v").alias("t")).first()["t"]
    return places.select("vno", "id").join(visits, "vno").select("id", (F.col("v") / F.lit(float(total))).alias("rank"))


def link_monte_carlo_rank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk estimate of the link-graph ranks (sink 0, d = 0.85)."""
    return monte_carlo_rank(link_edges(read_table(spark, root, "links")))
