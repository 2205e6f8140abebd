"""Damped random-surfer ranking with redistribution of dead-end mass.

For a directed multigraph with vertex set V (every id that occurs as a source
or destination, the sink excluded), N = |V|, damping d and out-degree deg(u)
(edges to the sink included), one synchronous update is::

    in(v)  = sum over edges u->v of r(u) / deg(u)
    D      = in(sink) + sum of r(u) over u with deg(u) = 0
    r'(v)  = (1 - d) / N + d * (D / N + in(v))

With a teleport vector t (personalised ranking) the update becomes
``r'(v) = (1 - d) * t(v) + d * (D * t(v) + in(v))``.

Execution plan, chosen for graphs far larger than memory:

* Parallel edges are collapsed once into a stored table ``(src, dst, weight)``,
  from which the vertices and the edge splits are derived.  It is
  hash-partitioned by ``(src, salt)``, sorted and cached, so no iteration
  shuffles or sorts the edges; only the small per-vertex messages move.
* A source with more destinations than one partition's fair share is split into
  several salts by a hash of the destination, and its message is replicated
  once per salt.  A hub holding a third of all edges is thereby spread over
  many tasks.  The table of such hubs is broadcast; it has fewer rows than
  there are partitions, because degrees sum to the edge count.
* Edges into the sink never enter the edge table.  Each vertex instead keeps
  ``leak`` = share of its rank that leaves to the sink or, for a vertex
  without out-edges, 1.  D is then a plain sum of ``rank * leak``.
* Inbound mass is summed with map-side partial aggregation, which keeps a
  destination receiving a third of all links from becoming one hot task.
  The state rows join that same aggregation (a union summed by vertex), so
  one shuffle and no sort-merge join brings mass and state together.
* Each state is written as a Parquet table in the shared checkpoint folder
  and read back, which cuts the lineage and survives lost executors.

Several independent graphs can be ranked in one pass by naming group columns;
every group has its own N, D, damping and number of updates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.joins import BROADCAST_ROWS
from rankflow.session import LineageCutter

DEFAULT_DAMPING = 0.85
DEFAULT_ITERATIONS = 10


def _sink_column(sink) -> Column | None:
    if sink is None:
        return None
    if isinstance(sink, Column):
        return sink
    if isinstance(sink, str):
        return F.col(sink)
    return F.lit(int(sink)).cast("long")


@dataclass
class RankGraph:
    """A graph prepared for ranking; its tables lie in the shared work folder.

    ``vertices``: group columns, ``id``, ``deg`` (weight of the out-edges, sink
    edges included), ``leak`` and ``salts`` (number of edge splits, 0 without
    non-sink out-edges).  ``params``: group columns and ``n``, plus any
    per-group settings.  ``hubs``: group columns, ``src`` and ``salts`` of the
    few vertices with several splits.
    """

    spark: SparkSession
    vertices: DataFrame
    params: DataFrame
    group_cols: tuple[str, ...]
    hubs: DataFrame = field(repr=False)
    _salted: DataFrame = field(repr=False)
    _partitions: int = field(repr=False)
    _few_groups: bool = field(default=True, repr=False)
    _links: DataFrame | None = field(default=None, repr=False)

    @property
    def links(self) -> DataFrame:
        """Group columns, ``src``, ``salt``, ``dst``, ``weight``.

        Cached on first use, hash-partitioned and sorted by group, src and
        salt, so that an update neither shuffles nor sorts the edges.
        """
        if self._links is None:
            keys = [*self.group_cols, "src", "salt"]
            self._links = cache_keeping_partitioning(self._salted.repartition(self._partitions, *keys).sortWithinPartitions(*keys))
        return self._links

    def join_groups(self, rows: DataFrame, values: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to one row of values for each group, which is broadcast unless there are very many groups."""
        return rows.join(F.broadcast(values) if self._few_groups else values, list(self.group_cols), how)

    def release(self) -> None:
        if self._links is not None:
            self._links.unpersist()
            self._links = None


def build_graph(
    edges: DataFrame,
    sink=None,
    group_cols: Sequence[str] = (),
    extra_vertices: DataFrame | None = None,
    partitions: int | None = None,
    split_threshold: int | None = None,
    invalid_edges: str = "error",
    group_params: DataFrame | None = None,
    weight: str | None = None,
    stored_pairs: bool = False,
) -> RankGraph:
    """Prepare an edge table ``(group..., src, dst)`` for ranking.

    ``sink`` is None (no sink: every id is a vertex), an id, or the name of a
    column of ``edges`` holding each row's sink id (null: no sink).
    ``extra_vertices`` ``(group..., id)`` adds vertices that have no edge at
    all; it must not contain sink ids.  ``invalid_edges`` decides what happens
    to edges with a null endpoint or leaving the sink: ``"error"`` raises,
    ``"drop"`` ignores them.  ``group_params`` adds per-group settings such as
    ``damping`` or ``steps`` to ``params``.  ``weight`` names a column with
    the positive whole number of parallel edges that a row stands for.

    ``edges`` is evaluated once: repeated pairs are combined map-side and the
    distinct pairs are written; everything else is derived from that table.
    With ``stored_pairs``, ``edges`` is such a table already: read from files,
    with each pair once.  It must then last as long as the graph.
    """
    if invalid_edges not in ("error", "drop"):
        raise ValueError("invalid_edges must be 'error' or 'drop'")
    spark = edges.sparkSession
    g = list(group_cols)
    store = LineageCutter(spark, "graph", keep=3)
    sink_col = _sink_column(sink)
    is_sink = (lambda end: F.coalesce(F.col(end) == sink_col, F.lit(False))) if sink_col is not None else (lambda end: F.lit(False))
    pairs = edges.select(
        *g, "src", "dst", is_sink("src").alias("_from_sink"), is_sink("dst").alias("_to_sink"),
        (F.lit(1) if weight is None else F.col(weight)).cast("long").alias("weight"),
    )
    if not stored_pairs:
        pairs = store.cut(pairs.groupBy(*g, "src", "dst", "_from_sink", "_to_sink").agg(F.sum("weight").alias("weight")), "pairs")

    null_end = F.col("src").isNull() | F.col("dst").isNull()
    checks = pairs.agg(
        F.count_if(~null_end & ~F.col("_from_sink")).alias("pairs"),
        F.coalesce(F.sum(F.when(null_end, F.col("weight"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("_from_sink"), F.col("weight"))), F.lit(0)).alias("from_sink"),
    ).first()
    if invalid_edges == "error":
        if checks["nulls"]:
            raise ValueError(f"{checks['nulls']} edges have a null endpoint")
        if checks["from_sink"]:
            raise ValueError(f"{checks['from_sink']} edges leave the sink")
    base = pairs.where(~null_end & ~F.col("_from_sink"))

    zero = F.lit(0).cast("long")
    into_sink = F.col("_to_sink").cast("long")
    rows = base.select(
        *g, F.col("src").alias("id"), F.col("weight").alias("deg"), (F.col("weight") * into_sink).alias("sink_edges"), (1 - into_sink).alias("fan")
    ).unionByName(base.where(~F.col("_to_sink")).select(*g, F.col("dst").alias("id"), zero.alias("deg"), zero.alias("sink_edges"), zero.alias("fan")))
    if extra_vertices is not None:
        extra = extra_vertices.select(*g, F.col("id").cast("long"), zero.alias("deg"), zero.alias("sink_edges"), zero.alias("fan"))
        if sink_col is not None and not isinstance(sink, str):
            extra = extra.where(F.col("id") != sink_col)
        rows = rows.unionByName(extra)
    counted = rows.groupBy(*g, "id").agg(*[F.sum(c).alias(c) for c in ("deg", "sink_edges", "fan")])

    nparts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    fair_share = max(1, math.ceil(checks["pairs"] / nparts))
    threshold = int(split_threshold or fair_share)
    vertices = counted.select(
        *g,
        "id",
        "deg",
        F.when(F.col("deg") == 0, F.lit(1.0))
        .otherwise(F.try_divide(F.col("sink_edges").cast("double"), F.col("deg").cast("double")))
        .alias("leak"),
        F.ceil(F.col("fan") / F.lit(threshold)).cast("int").alias("salts"),
    )
    vertices = store.cut(vertices, "vertices")

    # Sources split into several salts.  The distinct destinations of all
    # sources sum to the number of pairs, so fewer than nparts sources exceed
    # the fair share: their table is safe to broadcast.  A smaller threshold
    # has no such bound and takes an ordinary join.
    hubs = vertices.where(F.col("salts") > 1).select(*g, F.col("id").alias("src"), "salts")
    if threshold >= fair_share:
        hubs = F.broadcast(hubs)
    salted = base.where(~F.col("_to_sink")).join(hubs, [*g, "src"], "left").select(
        *g, "src", F.coalesce(F.pmod(F.xxhash64("dst"), F.col("salts")), F.lit(0)).cast("int").alias("salt"), "dst", "weight"
    )

    params = vertices.groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    if group_params is not None:
        params = params.join(group_params, g, "inner")
    few = True
    if g:
        params = store.cut(params, "params")
        few = params.count() <= BROADCAST_ROWS
    return RankGraph(spark, vertices, params, tuple(g), hubs, salted, nparts, few)


def cache_keeping_partitioning(df: DataFrame) -> DataFrame:
    """Cache ``df`` and materialise it so that later joins see its hash partitioning.

    Adaptive execution may otherwise re-plan the cached query and hide its
    partitioning, and every iteration would shuffle the whole edge table
    again.  The setting is read only while the cache entry is created.
    """
    spark = df.sparkSession
    key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    df.count()
    return df


@dataclass
class RankResult:
    """Final state of a ranking run.

    ``state`` has the group columns, ``id``, ``rank`` and the per-vertex
    columns used by the update; ``ranks`` projects group columns, id, rank.
    """

    state: DataFrame
    updates: int
    group_cols: tuple[str, ...]
    vertex_count: int | None = None
    dangling: list[float] = field(default_factory=list)

    @property
    def ranks(self) -> DataFrame:
        return self.state.select(*self.group_cols, "id", "rank")


def _validate(iterations: int, damping: float | None) -> None:
    if iterations is None or int(iterations) != iterations or iterations < 0:
        raise ValueError("iterations must be a non-negative integer")
    if damping is not None and not (0.0 <= float(damping) <= 1.0):
        raise ValueError("damping must lie in [0, 1]")


def initial_state(
    graph: RankGraph,
    start: DataFrame | None = None,
    teleport: DataFrame | None = None,
    vertex_count: int | None = None,
) -> DataFrame:
    """Start state: uniform 1/N, or the supplied ``(group..., id, rank)``.

    A vertex without a supplied start rank starts at 0.  ``teleport``
    ``(group..., id, tele)`` is carried along; a vertex without one gets 0.
    """
    g = list(graph.group_cols)
    v = graph.vertices
    if start is None and not g:
        n = vertex_count if vertex_count is not None else int(graph.params.first()["n"])
        state = v.withColumn("rank", F.lit(1.0 / n) if n else F.lit(0.0))
    elif start is None:
        state = v.join(graph.params.select(*g, "n"), g, "inner").withColumn(
            "rank", F.lit(1.0) / F.col("n").cast("double")
        ).drop("n")
    else:
        s = start.select(*g, F.col("id").cast("long"), F.col("rank").cast("double").alias("_start"))
        state = v.join(s, [*g, "id"], "left").withColumn("rank", F.coalesce("_start", F.lit(0.0))).drop("_start")
    if teleport is not None:
        t = teleport.select(*g, F.col("id").cast("long"), F.col("tele").cast("double").alias("_tele"))
        state = state.join(t, [*g, "id"], "left").withColumn("tele", F.coalesce("_tele", F.lit(0.0))).drop("_tele")
    return state


def _state_columns(has_tele: bool, keep_prev: bool) -> list[str]:
    cols = ["id", "rank", "deg", "leak", "salts"]
    if has_tele:
        cols.append("tele")
    if keep_prev:
        cols.append("prev")
    return cols


def vertex_messages(state: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per source and salt the mass each out-edge carries: ``rank / deg``."""
    g = list(group_cols)
    return state.where(F.col("salts") > 0).select(
        *g,
        F.col("id").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        (F.col("rank") / F.col("deg").cast("double")).alias("share"),
    )


def edge_contributions(graph: RankGraph, msgs: DataFrame) -> DataFrame:
    """``(group..., id, mass)``: the mass each non-sink edge delivers.

    The messages are shuffled to the partitioning of the cached edge table,
    which itself does not move.
    """
    g = list(graph.group_cols)
    return graph.links.join(msgs, [*g, "src", "salt"], "inner").select(
        *g, F.col("dst").alias("id"), (F.col("share") * F.col("weight").cast("double")).alias("mass")
    )


def inbound_mass(contrib: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum of contributions per destination, combined map-side first."""
    return contrib.groupBy(*group_cols, "id").agg(F.sum("mass").alias("mass"))


def fill_inbound(state: DataFrame, inbound: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Attach the inbound mass to every vertex; 0.0 when nothing flows in."""
    return state.join(inbound, [*group_cols, "id"], "left").withColumn("mass", F.coalesce("mass", F.lit(0.0)))


def gather_inbound(state: DataFrame, contrib: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every vertex's state with ``mass``, the sum of its inbound contributions.

    The state rows and the contributions are unioned and summed by vertex in
    one aggregation: contributions are combined map-side, and a single shuffle
    replaces the sum-then-join pair (and its sorts) of ``fill_inbound``.  The
    per-vertex columns occur only in the state row of a vertex.
    """
    g = list(group_cols)
    carried = [c for c in state.columns if c not in (*g, "id")]
    rows = state.select(*g, "id", F.lit(0.0).alias("mass"), *carried).unionByName(
        contrib.select(*g, "id", "mass"), allowMissingColumns=True
    )
    return rows.groupBy(*g, "id").agg(F.sum("mass").alias("mass"), *[F.max(c).alias(c) for c in carried])


def rank_step(
    graph: RankGraph,
    state: DataFrame,
    damping: float = DEFAULT_DAMPING,
    iteration: int = 1,
    keep_prev: bool = False,
    vertex_count: int | None = None,
) -> tuple[DataFrame, float | None]:
    """One synchronous update of ``state``; returns the new lazy state and D.

    Without group columns, D and N travel to the driver as two scalars.  With
    group columns they are joined per group; ``params`` may then carry
    ``damping`` and ``steps`` (groups past their steps keep their rank).
    """
    g = list(graph.group_cols)
    has_tele = "tele" in state.columns
    dangling = state.groupBy(*g).agg(F.sum(F.col("rank") * F.col("leak")).alias("D"))
    msgs = vertex_messages(state, g)
    if g and "steps" in graph.params.columns:
        active = graph.params.where(F.col("steps") >= iteration).select(*g)
        msgs = graph.join_groups(msgs, active, "left_semi")
    filled = gather_inbound(state, edge_contributions(graph, msgs), g)

    d_value = None
    if not g:
        d_value = float(dangling.first()["D"] or 0.0)
        n = float(vertex_count)
        d = float(damping)
        if has_tele:
            new_rank = (1.0 - d) * F.col("tele") + d * (F.lit(d_value) * F.col("tele") + F.col("mass"))
        else:
            new_rank = F.lit((1.0 - d) / n) + d * (F.lit(d_value / n) + F.col("mass"))
    else:
        coef = graph.params.join(dangling, g, "left").withColumn("D", F.coalesce("D", F.lit(0.0)))
        if "damping" not in coef.columns:
            coef = coef.withColumn("damping", F.lit(float(damping)))
        keep = ["n", "damping", "D"] + (["steps"] if "steps" in coef.columns else [])
        filled = graph.join_groups(filled, coef.select(*g, *keep))
        d = F.col("damping")
        n = F.col("n").cast("double")
        if has_tele:
            new_rank = (1.0 - d) * F.col("tele") + d * (F.col("D") * F.col("tele") + F.col("mass"))
        else:
            new_rank = (1.0 - d) / n + d * (F.col("D") / n + F.col("mass"))
        if "steps" in coef.columns:
            new_rank = F.when(F.col("steps") >= iteration, new_rank).otherwise(F.col("rank"))

    cols = _state_columns(has_tele, keep_prev)
    out = filled.withColumn("prev", F.col("rank")).withColumn("rank", new_rank) if keep_prev else filled.withColumn("rank", new_rank)
    return out.select(*g, *cols), d_value


def run_ranking(
    graph: RankGraph,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    start: DataFrame | None = None,
    teleport: DataFrame | None = None,
    tolerance: float | None = None,
    on_state: Callable[[int, DataFrame], None] | None = None,
    history_dir: str | None = None,
    keep_prev: bool = False,
) -> RankResult:
    """Run ``iterations`` updates (or fewer, if ``tolerance`` is reached).

    ``tolerance``: stop after the first update whose total absolute change is
    at most this value (single graph only).  ``on_state(i, state)`` is called
    with every materialised state, 0 being the start.  ``history_dir`` keeps
    every state as ``<history_dir>/iteration=<i>``; otherwise only the latest
    two are kept in the shared checkpoint folder.
    """
    _validate(iterations, damping)
    if tolerance is not None and graph.group_cols:
        raise ValueError("tolerance is supported for a single graph only")
    g = list(graph.group_cols)
    spark = graph.spark
    keep_prev = keep_prev or tolerance is not None

    vertex_count = None
    if not g:
        vertex_count = int(graph.params.first()["n"])
    if history_dir is not None:
        cutter = _HistoryWriter(spark, history_dir)
    else:
        cutter = LineageCutter(spark, "rank-state")

    state = initial_state(graph, start, teleport, vertex_count)
    if keep_prev:
        state = state.withColumn("prev", F.col("rank"))
    state = cutter.cut(state.select(*g, *_state_columns(teleport is not None, keep_prev)), "iteration=0")
    if on_state is not None:
        on_state(0, state)

    dangling: list[float] = []
    done = 0
    if vertex_count == 0:
        graph.release()
        return RankResult(state, 0, graph.group_cols, vertex_count, dangling)
    for it in range(1, int(iterations) + 1):
        new_state, d_value = rank_step(graph, state, damping, it, keep_prev, vertex_count)
        if d_value is not None:
            dangling.append(d_value)
        state = cutter.cut(new_state, f"iteration={it}")
        done = it
        if on_state is not None:
            on_state(it, state)
        if tolerance is not None:
            change = state.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("c")).first()["c"] or 0.0
            if change <= tolerance:
                break
    graph.release()
    return RankResult(state, done, graph.group_cols, vertex_count, dangling)


class _HistoryWriter:
    """Keeps every state as a partition ``iteration=<i>`` of one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def cut(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All states written by ``run_ranking(history_dir=...)``, with ``iteration``."""
    return spark.read.parquet(history_dir).withColumn("iteration", F.col("iteration").cast("int"))


def pagerank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    sink_id: int | None = None,
    initial_ranks: DataFrame | None = None,
    **kwargs,
) -> DataFrame:
    """Rank the vertices of an edge table ``(src, dst)``; returns ``(id, rank)``.

    Parallel edges count once each and self-loops are ordinary edges.  With
    ``sink_id`` an edge to that id marks mass to be redistributed and the id
    itself gets no rank.  ``initial_ranks`` ``(id, rank)`` replaces the uniform
    start; vertices missing from it start at 0.
    """
    _validate(iterations, damping)
    graph = build_graph(edges.select("src", "dst"), sink=sink_id, **kwargs)
    return run_ranking(graph, iterations, damping, start=initial_ranks).ranks
