"""Streaming jobs over the link feed, the change feed and vertex text.

Each job is a Structured Streaming query with its own checkpoint folder; it
can be stopped at any point and started again with the same folders, and the
final tables come out the same.  Each function takes the input path and an
output folder, runs everything available now and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.ordering import top_k_per_group
from rankflow.plans.link_changes import change_rejection_reason, normalized_op, prior_start
from rankflow.plans.link_reports import utc_date
from rankflow.plans.pagerank import build_graph, run_ranking
from rankflow.session import path_exists, remove_own_folder, work_dir
from rankflow.sources.links import SINK_ID, link_rejection_reason
from rankflow.sources.vertex_text import parse_vertex_lines
from rankflow.streaming.tables import FILES_PER_BATCH, read_latest, read_stream, read_versions, run_to_completion, write_batch, write_new_rows

LATE_LIMIT_SECONDS = 2 * 86_400
LINK_ROW = "src bigint, dst bigint, seen_at timestamp, loaded_at timestamp"


def links_to_edges(spark: SparkSession, links_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Ingest the link feed into a clean edge table and a quarantine table.

    A re-delivered row (all four columns equal) is kept once, also if it comes
    again much later or files land out of order.  Parallel edges with other
    times stay separate rows.
    """
    stream = read_stream(spark, links_path, files_per_batch).withColumn("reason", link_rejection_reason(SINK_ID))
    keys = ["src", "dst", "seen_at", "loaded_at"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_new_rows(batch.where(F.col("reason").isNull()).drop("reason"), f"{out}/edges", batch_id, keys, "loaded_at")
        write_new_rows(batch.where(F.col("reason").isNotNull()), f"{out}/rejected", batch_id, keys, "loaded_at")

    run_to_completion(stream, f"{out}/checkpoint", on_batch, "append")
    return read_versions(spark, f"{out}/edges", LINK_ROW).select("src", "dst", "seen_at", "loaded_at")


def _counted_links(stream: DataFrame) -> DataFrame:
    lag = F.unix_micros("loaded_at") - F.unix_micros("seen_at")
    ok = (
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("seen_at").isNotNull()
        & (F.col("dst") != F.lit(SINK_ID))
    )
    return stream.withColumn("_usable", ok).withColumn("_late", lag > F.lit(LATE_LIMIT_SECONDS * 1_000_000))


def in_degree_windows(spark: SparkSession, links_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly in-link counts per destination by event time; late rows go to a side table.

    A row arriving more than two days after it was seen is late, which each
    row shows by itself.  Every micro-batch stores its own partial counts.  Once
    arrivals have passed the end of a window by these two days, the window is
    final and written once to ``windows``; those still open when the input ends
    are written to ``open``, as things stand, and wait for later input.
    Should files land out of order, what they add to a final window is written
    there as a further row, and the result has the sum.
    """
    stream = _counted_links(read_stream(spark, links_path, files_per_batch)).where("_usable")
    row, hour = "window_start timestamp, dst bigint, links bigint", 3600 * 1_000_000
    start = F.unix_micros("window_start")

    def final_before(batches: Column) -> int:
        """Windows that start before this time, in microseconds, can get no further row in time."""
        latest = read_versions(spark, f"{out}/progress", "loaded_at timestamp").where(batches).agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        return (latest or 0) - LATE_LIMIT_SECONDS * 1_000_000 - hour

    def counted(partial: DataFrame) -> DataFrame:
        return partial.groupBy("window_start", "dst").agg(F.sum("links").alias("links"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        window = F.timestamp_micros(F.floor(F.unix_micros("seen_at") / F.lit(hour)) * F.lit(hour)).alias("window_start")
        new = batch.where(~F.col("_late")).groupBy(window, "dst").agg(F.count(F.lit(1)).alias("links"))
        write_batch(new.withColumn("day", F.to_date("window_start")), f"{out}/partial", batch_id, by="day")
        write_batch(batch.where("_late").drop("_usable", "_late"), f"{out}/late", batch_id)
        write_batch(batch.agg(F.max("loaded_at").alias("loaded_at")), f"{out}/progress", batch_id)
        batch.unpersist()

        until, done = final_before(F.col("batch_id") <= batch_id), final_before(F.col("batch_id") < batch_id)
        waited = (start >= F.lit(done)) & (F.col("day") >= F.to_date(F.timestamp_micros(F.lit(done))))
        partial = read_versions(spark, f"{out}/partial", f"{row}, day date").where(F.col("batch_id") <= batch_id)
        write_batch(counted(partial.where((start < F.lit(until)) & (waited | (F.col("batch_id") == batch_id)))), f"{out}/windows", batch_id)

    run_to_completion(stream, f"{out}/checkpoint", on_batch, "append")
    until = final_before(F.lit(True))
    last = read_versions(spark, f"{out}/progress", "loaded_at timestamp").agg(F.max("batch_id")).first()[0] or 0
    partial = read_versions(spark, f"{out}/partial", f"{row}, day date")
    still_open = partial.where((start >= F.lit(until)) & (F.col("day") >= F.to_date(F.timestamp_micros(F.lit(until)))))
    write_batch(counted(still_open), f"{out}/open", last)
    unfinished = read_versions(spark, f"{out}/open", row).where(F.col("batch_id") == last)
    return counted(read_versions(spark, f"{out}/windows", row).unionByName(unfinished))


def top_linked_hourly(spark: SparkSession, links_path: str, out: str, k: int = 10, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The ``k`` most-linked destinations of every hour, from the streamed window counts."""
    windows = in_degree_windows(spark, links_path, out, files_per_batch)
    top = top_k_per_group(windows, ["window_start"], [F.col("links").desc(), F.col("dst").asc()], k, salt_on="dst")
    return top.select("window_start", "position", "dst", "links")


def link_change_state(spark: SparkSession, changes_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Present/absent state of every changed edge, kept by a streaming aggregation.

    The winning change of an edge is the one with the latest ``changed_at``
    (ties: larger ``change_id``), a maximum that replays, late rows and
    arrival order cannot change.  Invalid changes go to a quarantine table.
    """
    stream = read_stream(spark, changes_path, files_per_batch).withColumn("reason", change_rejection_reason())
    valid = stream.where(F.col("reason").isNull())
    pick = F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"), normalized_op().alias("op"))
    state = valid.groupBy("src", "dst").agg(F.max(pick).alias("w")).select(
        "src", "dst", (F.col("w.op") == "add").alias("present"), F.col("w.t").alias("changed_at")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/state", batch_id)

    run_to_completion(state, f"{out}/checkpoint", on_batch, "update")
    rejected = stream.where(F.col("reason").isNotNull())

    def on_rejected(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rejected", batch_id)

    run_to_completion(rejected, f"{out}/rejected-checkpoint", on_rejected, "append")
    return read_latest(spark, f"{out}/state", ["src", "dst"], "src bigint, dst bigint, present boolean, changed_at timestamp")


def new_vertices(spark: SparkSession, links_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """First arrival of every vertex and the number of rows naming it."""
    stream = read_stream(spark, links_path, files_per_batch)
    ids = stream.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"), "loaded_at").where(
        F.col("id").isNotNull() & (F.col("id") != F.lit(SINK_ID))
    )
    firsts = ids.groupBy("id").agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("rows"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/vertices", batch_id)

    run_to_completion(firsts, f"{out}/checkpoint", on_batch, "update")
    return read_latest(spark, f"{out}/vertices", ["id"], "id bigint, first_loaded_at timestamp, rows bigint")


def change_counts(spark: SparkSession, changes_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Daily counts of valid additions, removals and late changes by event time.

    Replays are exact copies with the same arrival time; each change is stored
    once, whenever its copies come, and counted when the table is read.
    """
    stream = read_stream(spark, changes_path, files_per_batch).where(change_rejection_reason().isNull())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("change_id", "arrived_at", "changed_at", normalized_op().alias("op"))
        write_new_rows(changes, f"{out}/changes", batch_id, ["change_id", "arrived_at"], "arrived_at")

    run_to_completion(stream, f"{out}/checkpoint", on_batch, "append")
    changes = read_versions(spark, f"{out}/changes", "change_id bigint, arrived_at timestamp, changed_at timestamp, op string")
    late = (F.unix_micros("arrived_at") - F.unix_micros("changed_at")) > F.lit(86_400 * 1_000_000)
    return changes.groupBy(utc_date(F.col("changed_at")).alias("day")).agg(
        F.count_if(F.col("op") == "add").alias("adds"), F.count_if(F.col("op") == "remove").alias("removes"), F.count_if(late).alias("late")
    )


def vertex_lines_ingest(spark: SparkSession, lines_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parse vertex text as it lands; records whose lines disagree are held back.

    Per id the smallest and largest parsed record are kept as streaming
    state, so a conflicting line arriving much later still removes the id.
    Malformed lines go to a quarantine table.
    """
    parsed = parse_vertex_lines(read_stream(spark, lines_path, files_per_batch))
    rec = F.struct("rank", "neighbors")
    per_id = parsed.where(F.col("reason").isNull()).groupBy("id").agg(F.min(rec).alias("lo"), F.max(rec).alias("hi"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/records", batch_id)

    run_to_completion(per_id, f"{out}/checkpoint", on_batch, "update")
    bad = parsed.where(F.col("reason").isNotNull()).select("value", "line_id", "reason")

    def on_bad(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rejected", batch_id)

    run_to_completion(bad, f"{out}/rejected-checkpoint", on_bad, "append")
    latest = read_latest(
        spark,
        f"{out}/records",
        ["id"],
        "id bigint, lo struct<rank:double,neighbors:array<bigint>>, hi struct<rank:double,neighbors:array<bigint>>",
    )
    return latest.where(F.col("lo") == F.col("hi")).select("id", F.col("lo.rank").alias("rank"), F.col("lo.neighbors").alias("neighbors"))


def _share_of_mass(graph, prior: DataFrame) -> DataFrame | None:
    """Earlier ranks of the graph's vertices, scaled to sum to 1; none if they hold no mass."""
    known = prior.join(graph.vertices.select("id"), "id", "left_semi")
    total = known.agg(F.sum("rank")).first()[0]
    return known.select("id", (F.col("rank") / total).alias("rank")) if total else None


def continuous_rank_refresh(
    spark: SparkSession,
    links: DataFrame,
    changes_path: str,
    start: DataFrame,
    out: str,
    iterations: int = 10,
    damping: float = 0.85,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep link-graph ranks current while edge changes stream in.

    The edge table starts as the distinct links.  Every edge keeps its latest
    change, removals included, so that an older change arriving late can't
    undo a newer one.  After each micro-batch the graph is re-ranked from the
    previous ranks, scaled to sum to 1.  A stopped job goes on with the same
    folder; the latest ranks are returned.  Of the edge tables that a run writes
    it keeps the last two, which is what a repeated micro-batch needs.
    """
    edges_root, ranks_root = f"{out}/edges", f"{out}/ranks"
    if not path_exists(spark, f"{ranks_root}/batch_id=-1/_SUCCESS"):
        base = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
        never = F.struct(F.lit(None).cast("timestamp").alias("t"), F.lit(None).cast("long").alias("c"), F.lit("add").alias("op"))
        write_batch(base.withColumn("last", never), edges_root, -1)
        write_batch(start.select("id", "rank"), ranks_root, -1)
    pick = F.struct(F.col("changed_at").alias("t"), F.col("change_id").alias("c"), normalized_op().alias("op"))
    written: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        previous = max(n for n in _batches(spark, ranks_root) if n < batch_id)
        changed = batch.where(change_rejection_reason().isNull()).select("src", "dst", pick.alias("last"))
        both = spark.read.parquet(f"{edges_root}/batch_id={previous}").unionByName(changed)
        write_batch(both.groupBy("src", "dst").agg(F.max("last").alias("last")), edges_root, batch_id)
        present = spark.read.parquet(f"{edges_root}/batch_id={batch_id}").where("last.op = 'add'").select("src", "dst")
        graph = build_graph(present.where(F.col("src") != F.lit(SINK_ID)), sink=SINK_ID, invalid_edges="drop")
        prior = _share_of_mass(graph, spark.read.parquet(f"{ranks_root}/batch_id={previous}"))
        write_batch(run_ranking(graph, iterations, damping, start=prior).ranks, ranks_root, batch_id)
        written.append(batch_id)
        if len(written) > 2:
            remove_own_folder(spark, f"{edges_root}/batch_id={written.pop(0)}")

    run_to_completion(read_stream(spark, changes_path, files_per_batch), f"{out}/checkpoint", on_batch, "append")
    return spark.read.parquet(f"{ranks_root}/batch_id={max(_batches(spark, ranks_root))}")


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written versions of a table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return [int(n.split("=")[1]) for n in names if "=" in n and path_exists(spark, f"{folder}/{n}/_SUCCESS")]


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_links_to_edges(spark: SparkSession, root: str) -> DataFrame:
    return links_to_edges(spark, _path(root, "links"), work_dir(spark, "stream-edges"))


def stream_in_degree_windows(spark: SparkSession, root: str) -> DataFrame:
    return in_degree_windows(spark, _path(root, "links"), work_dir(spark, "stream-windows"))


def stream_top_linked_hourly(spark: SparkSession, root: str) -> DataFrame:
    return top_linked_hourly(spark, _path(root, "links"), work_dir(spark, "stream-top-hourly"))


def stream_link_change_state(spark: SparkSession, root: str) -> DataFrame:
    return link_change_state(spark, _path(root, "link_changes"), work_dir(spark, "stream-change-state"))


def stream_new_vertices(spark: SparkSession, root: str) -> DataFrame:
    return new_vertices(spark, _path(root, "links"), work_dir(spark, "stream-new-vertices"))


def stream_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return change_counts(spark, _path(root, "link_changes"), work_dir(spark, "stream-change-counts"))


def stream_vertex_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    return vertex_lines_ingest(spark, _path(root, "vertex_lines"), work_dir(spark, "stream-vertex-lines"))


def stream_rank_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Ranks kept current over the change feed, starting from the earlier scores."""
    links = spark.read.parquet(_path(root, "links"))
    start = prior_start(spark.read.parquet(_path(root, "prior_ranks")))
    return continuous_rank_refresh(spark, links, _path(root, "link_changes"), start, work_dir(spark, "stream-rank-refresh"))
