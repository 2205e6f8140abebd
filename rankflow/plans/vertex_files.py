"""Jobs over vertex text records and text outputs.

Vertex records carry their own rank and neighbour list; the sink (0 by
default) may appear in lists and stands for "dead end".  A listed id without
a record of its own joins the graph with rank 0 and no out-edges.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import rank_line
from rankflow.operators import graph as graph_ops
from rankflow.operators import rank as rank_ops
from rankflow.plans.link_ranking import link_ranks
from rankflow.plans.pagerank import DEFAULT_DAMPING, build_graph, cache_keeping_partitioning, read_history, run_ranking
from rankflow.session import path_exists, put_in_place, work_dir
from rankflow.sources import vertex_text as vt
from rankflow.sources.chain import chain_edges, chain_vertices
from rankflow.sources.links import SINK_ID
from rankflow.sources.tables import read_table

CHAIN_SCALE = 4
BENCHMARK_CHAIN_SCALE = 40


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vertex_lines")


def parsed_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted vertex records ``(id, rank, neighbors)`` of the stored lines."""
    return vt.vertex_records(_lines(spark, root))


def read_vertex_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the stored lines; malformed and conflicting lines go to a quarantine table."""
    out = work_dir(spark, "vertex-read")
    lines = _lines(spark, root)
    vt.rejected_vertex_lines(lines).write.parquet(f"{out}/rejected")
    vt.vertex_records(lines).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def validate_lines(spark: SparkSession, root: str) -> DataFrame:
    return vt.validate_vertex_lines(_lines(spark, root)).select("value", "id", "ok")


def conflicting_records(spark: SparkSession, root: str) -> DataFrame:
    return vt.conflicting_vertex_records(_lines(spark, root))


def records_as_links(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.records_to_links(parsed_records(spark, root))


def records_as_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph_ops.adjacency_to_edges(parsed_records(spark, root))


def stored_record_contributions(spark: SparkSession, root: str) -> DataFrame:
    """``(dst, mass)``: each stored record's rank split equally over its list entries."""
    return rank_ops.edge_contributions(parsed_records(spark, root))


def written_vertex_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the accepted records as vertex text and return ``(id, value)`` as read back."""
    out = work_dir(spark, "vertex-text")
    vt.write_vertex_text(parsed_records(spark, root), out)
    back = spark.read.text(out)
    return back.select(F.regexp_extract("value", r"^#(-?[0-9]+)@", 1).cast("long").alias("id"), "value")


def _record_graph(records: DataFrame, sink_id: int | None):
    """Graph of vertex records: edges to every list entry, isolated records kept."""
    edges = graph_ops.adjacency_to_edges(records)
    ids = records.select("id")
    if sink_id is not None:
        ids = ids.where(F.col("id") != F.lit(sink_id))
    return build_graph(edges, sink=sink_id, extra_vertices=ids, invalid_edges="drop")


def _with_lists(state: DataFrame, records: DataFrame) -> DataFrame:
    lists = records.select("id", "neighbors")
    return state.join(lists, "id", "left").withColumn(
        "neighbors", F.coalesce("neighbors", F.array().cast("array<bigint>"))
    )


def rank_records(
    records: DataFrame,
    iterations: int,
    damping: float = DEFAULT_DAMPING,
    sink_id: int | None = SINK_ID,
    history_dir: str | None = None,
    on_state=None,
):
    """Update vertex records ``iterations`` times from their stored ranks."""
    graph = _record_graph(records, sink_id)
    return run_ranking(graph, iterations, damping, start=records.select("id", "rank"), history_dir=history_dir, on_state=on_state)


def record_rank_step(spark: SparkSession, root: str) -> DataFrame:
    """One update of the stored records; lists pass through unchanged."""
    records = parsed_records(spark, root)
    result = rank_records(records, 1)
    return _with_lists(result.ranks, records)


def record_rank_history(spark: SparkSession, root: str, iterations: int = 5) -> DataFrame:
    """Full vertex state after each of ``iterations`` updates, numbered from 1.

    Every state is written as it completes, so any of them can start a later run.
    """
    records = parsed_records(spark, root)
    hist = work_dir(spark, "record-history")
    rank_records(records, iterations, history_dir=hist)
    states = read_history(spark, hist).where(F.col("iteration") >= 1).select("iteration", "id", "rank")
    return _with_lists(states, records).select("iteration", "id", "rank", "neighbors")


def rank_vertex_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    iterations: int = 10,
    damping: float = DEFAULT_DAMPING,
    sink_id: int | None = SINK_ID,
    rejected_path: str | None = None,
) -> DataFrame:
    """File-to-file ranking of vertex text.

    Reads the lines under ``input_path``, quarantines rejected lines, applies
    ``iterations`` updates and writes the state after update i as vertex text
    to ``<output_path>/<i>``; any snapshot folder can be the input of a later
    run.  Fails before any work if a snapshot folder already exists.  Returns
    the records of the last snapshot.
    """
    out = output_path.rstrip("/")
    for i in range(1, iterations + 1):
        if path_exists(spark, f"{out}/{i}"):
            raise FileExistsError(f"snapshot folder {out}/{i} already exists")
    lines = spark.read.text(input_path)
    if rejected_path is not None:
        vt.rejected_vertex_lines(lines).write.parquet(rejected_path)
    staged = work_dir(spark, "vertex-records")
    vt.vertex_records(lines).write.parquet(staged)
    records = spark.read.parquet(staged)
    # The neighbour lists never change: hash-partition and cache them once so
    # that writing a snapshot shuffles only the small (id, rank) state.
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = cache_keeping_partitioning(records.select("id", "neighbors").repartition(nparts, "id"))
    final = {}

    def write_snapshot(i: int, state: DataFrame) -> None:
        final["state"] = state
        if i > 0:
            vt.write_vertex_text(_with_lists(state.select("id", "rank"), lists), f"{out}/{i}")

    rank_records(records, iterations, damping, sink_id, on_state=write_snapshot)
    if iterations == 0:
        lists.unpersist()
        return records
    result = _with_lists(final["state"].select("id", "rank"), lists).select("id", "rank", "neighbors")
    result.write.parquet(f"{staged}-final")
    lists.unpersist()
    return spark.read.parquet(f"{staged}-final")


def rank_stored_vertex_lines(spark: SparkSession, root: str) -> DataFrame:
    """The file-to-file job over the stored vertex lines, 10 snapshots."""
    out = work_dir(spark, "vertex-files")
    lines = work_dir(spark, "vertex-lines-text")
    _lines(spark, root).select("value").write.text(lines)
    return rank_vertex_files(spark, lines, f"{out}/snapshots", rejected_path=f"{out}/rejected")


def _chain_k(spark: SparkSession, root: str, scale: int) -> int:
    return scale * read_table(spark, root, "nation").count()


def chain_edge_table(spark: SparkSession, root: str) -> DataFrame:
    return chain_edges(spark, _chain_k(spark, root, CHAIN_SCALE))


def chain_vertex_table(spark: SparkSession, root: str) -> DataFrame:
    return chain_vertices(spark, _chain_k(spark, root, CHAIN_SCALE))


def generate_chain_vertex_file(spark: SparkSession, k: int, path: str) -> DataFrame:
    """Write the chain graph as vertex text (uniform rank 1/k²); returns ``(id, value)``."""
    vt.write_vertex_text(chain_vertices(spark, k), path)
    back = spark.read.text(path)
    return back.select(F.regexp_extract("value", r"^#(-?[0-9]+)@", 1).cast("long").alias("id"), "value")


def benchmark_chain_file(spark: SparkSession, root: str) -> DataFrame:
    return generate_chain_vertex_file(spark, _chain_k(spark, root, BENCHMARK_CHAIN_SCALE), work_dir(spark, "chain-file"))


def write_rank_text(ranks: DataFrame, path: str, mode: str = "errorifexists", num_files: int | None = None) -> None:
    """Write ``(id,rank)`` lines in ascending id order across all part files.

    Range partitioning keeps the files in id order; ``num_files=1`` gives a
    single file.
    """
    lines = ranks.select("id", rank_line(F.col("id"), F.col("rank")).alias("value"))
    if num_files is not None:
        lines = lines.repartitionByRange(num_files, "id")
    else:
        lines = lines.repartitionByRange("id")
    lines.sortWithinPartitions("id").select("value").write.mode(mode).text(path)


def read_rank_text(spark: SparkSession, path: str) -> DataFrame:
    """``(id, rank, value)`` of rank text lines."""
    pattern = r"^\((-?[0-9]+),([^)]*)\)$"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).cast("long").alias("id"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("rank"),
        "value",
    )


def export_rank_text(spark: SparkSession, root: str) -> DataFrame:
    """Write the link-graph ranks as rank text; returns ``(id, value)`` in id order."""
    path = work_dir(spark, "rank-text")
    write_rank_text(link_ranks(spark, root), path, mode="overwrite")
    return read_rank_text(spark, path).select("id", "value").orderBy("id")


def rank_chain_graph(spark: SparkSession, k: int, output_path: str, iterations: int = 3, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Generate the chain graph, rank it and save one rank-text file sorted by id.

    The new output takes the place of an earlier one once it is complete; the
    earlier one is moved aside, not deleted.
    """
    graph = build_graph(chain_edges(spark, k), sink=0)
    ranks = run_ranking(graph, iterations, damping).ranks
    written = f"{output_path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    write_rank_text(ranks, written, num_files=1)
    put_in_place(spark, written, output_path)
    return read_rank_text(spark, output_path).select("id", "rank")


def chain_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_chain_graph(spark, _chain_k(spark, root, CHAIN_SCALE), work_dir(spark, "chain-ranks"))


def pagerank_step(vertices: DataFrame, damping: float = DEFAULT_DAMPING, sink_id: int | None = None) -> DataFrame:
    """One update of vertex records ``(id, rank, neighbors)`` from their stored ranks.

    Lists pass through unchanged; a listed id without a record first gets one
    with rank 0 and an empty list.
    """
    result = rank_records(vertices, 1, damping, sink_id)
    return _with_lists(result.ranks, vertices)


def pagerank_history(
    vertices: DataFrame, iterations: int, damping: float = DEFAULT_DAMPING, sink_id: int | None = None, history_dir: str | None = None
) -> DataFrame:
    """``(iteration, id, rank, neighbors)`` after every update, numbered from 1.

    Each state is written to ``history_dir`` (a fresh shared work folder when
    not given) as it completes.
    """
    spark = vertices.sparkSession
    hist = history_dir or work_dir(spark, "history")
    rank_records(vertices, iterations, damping, sink_id, history_dir=hist)
    states = read_history(spark, hist).where(F.col("iteration") >= 1).select("iteration", "id", "rank")
    return _with_lists(states, vertices).select("iteration", "id", "rank", "neighbors")
