"""Streams over what the crawler reports: sessions of each host, and link changes with their first sighting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.operators.as_of import join_as_of
from rankflow.plans.crawl_sessions import PAUSE, VISIT_ROW, host_visits, page_hosts, sessions_of_visits
from rankflow.plans.link_changes import change_rejection_reason, normalized_op
from rankflow.session import LineageCutter, path_exists, work_dir
from rankflow.sources.tables import read_table
from rankflow.streaming.tables import FILES_PER_BATCH, read_latest, read_stream, read_versions, run_to_completion, write_batch, write_new_rows

DAY = 86_400 * 1_000_000
#: A row that arrives later than this after its event counts nowhere.
LATE = 2 * DAY
#: How long after a change a sighting of the link still belongs to it.
WITHIN = 7 * DAY

SESSION_ROW = "host string, started_at timestamp, ended_at timestamp, pages long, sightings long, replaced boolean"
CHANGE_ROW = "change_id long, src long, dst long, op string, changed_at timestamp"
SIGHTING_ROW = "src long, dst long, seen_at timestamp"
RESULT_ROW = f"{CHANGE_ROW}, seen_at timestamp"


def day_of(micros: Column) -> Column:
    """Day number of a time, which doesn't depend on the session's time zone."""
    return F.floor(micros / F.lit(DAY)).cast("int")


def host_sessions(spark: SparkSession, links_path: str, nodes: DataFrame, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the crawl sessions of every host while links stream in.

    A micro-batch stores its visits and works out again only the sessions that
    they touch, from the visits of those days.  Sessions that a late sighting
    joins are marked as replaced.  The hosts of pages are those known when the
    stream was first started.
    """
    if not path_exists(spark, f"{out}/hosts/_SUCCESS"):
        page_hosts(nodes).write.mode("overwrite").parquet(f"{out}/hosts")
    hosts = spark.read.parquet(f"{out}/hosts")
    table, keys = f"{out}/sessions", ["host", "started_at"]
    slot = lambda column: F.floor(F.unix_micros(column) / F.lit(PAUSE))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        visits = host_visits(batch, hosts).withColumn("day", day_of(F.col("slot") * F.lit(PAUSE)))
        write_batch(visits, f"{out}/visits", batch_id, by="day")
        new = read_versions(spark, f"{out}/visits", VISIT_ROW).where(F.col("batch_id") == batch_id)
        new = new.groupBy("host", "slot").agg(F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"))

        stored = read_latest(spark, table, keys, SESSION_ROW, before=batch_id).where("not replaced").join(new.select("host").distinct(), "host", "left_semi")
        spans = stored.select(*keys, "ended_at", F.lit(False).alias("new")).unionByName(new.select(*keys, "ended_at", F.lit(True).alias("new")))
        order = Window.partitionBy("host").orderBy("started_at", "ended_at", "new")
        before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) > F.lit(PAUSE), F.lit(True))
        spans = spans.withColumn("number", F.sum(begins.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        whole = Window.partitionBy("host", "number")
        spans = spans.withColumn("touched", F.max("new").over(whole)).where("touched")
        write_batch(spans, f"{out}/touched", batch_id)
        spans = spark.read.parquet(f"{out}/touched/batch_id={batch_id}")

        slots = spans.select("host", F.explode(F.sequence(slot("started_at"), slot("ended_at"))).alias("slot")).distinct()
        days = [r.day for r in slots.select(day_of(F.col("slot") * F.lit(PAUSE)).alias("day")).distinct().collect()]  # one value for each day
        known = read_versions(spark, f"{out}/visits", f"{VISIT_ROW}, day int").where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        sessions = sessions_of_visits(known.join(slots, ["host", "slot"], "left_semi")).withColumn("replaced", F.lit(False))
        gone = spans.where("not new").join(sessions, keys, "left_anti").select(*keys, "ended_at", F.lit(True).alias("replaced"))
        write_batch(sessions.unionByName(gone, allowMissingColumns=True), table, batch_id)

    run_to_completion(read_stream(spark, links_path, files_per_batch), f"{out}/checkpoint", on_batch, "append")
    return read_latest(spark, table, keys, SESSION_ROW).where("not replaced").drop("replaced")


def first_sightings(changes: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every change with the first sighting of its link from then on, null if there is none within the time allowed."""
    # looking back in negated time is looking ahead
    rows = changes.withColumn("_at", -F.unix_micros("changed_at"))
    events = sightings.select("src", "dst", (-F.unix_micros("seen_at")).alias("_seen"))
    found = join_as_of(rows, events, ["src", "dst"], "_at", "_seen")
    seen = F.when(F.col("_at") - F.col("_seen") <= F.lit(WITHIN), F.timestamp_micros(-F.col("_seen")))
    return found.select("change_id", "src", "dst", "op", "changed_at", seen.alias("seen_at"))


def changes_with_sighting(spark: SparkSession, links_path: str, changes_path: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Match each link change with the crawler's first sighting of that link in the following week.

    Both feeds are read as one stream.  A change is final once the link feed has
    passed the last arrival that could still matter, and is then written once
    to ``results``, under ``matched=true`` or ``matched=false``.  A change that
    arrives after that moment is final at once, so either feed may run ahead.
    Changes still open when the input ends are written to ``open``, as
    things stand, and wait for later input.  Late rows of both feeds go to ``late``.
    """
    links = read_stream(spark, links_path, files_per_batch).where("src is not null and dst is not null and seen_at is not null")
    changes = read_stream(spark, changes_path, files_per_batch).where(change_rejection_reason().isNull())
    both = links.select("src", "dst", F.col("seen_at").alias("at"), F.col("loaded_at").alias("arrived")).unionByName(
        changes.select("src", "dst", F.col("changed_at").alias("at"), F.col("arrived_at").alias("arrived"), "change_id", normalized_op().alias("op")),
        allowMissingColumns=True,
    )
    is_change = F.col("change_id").isNotNull()
    late = F.unix_micros("arrived") - F.unix_micros("at") > F.lit(LATE)
    changed = F.unix_micros("changed_at")

    def progress() -> DataFrame:
        return read_versions(spark, f"{out}/progress", "arrived timestamp")

    def final_before(batches: Column) -> int | None:
        """Changes before this time, in microseconds, can get no further sighting."""
        latest = progress().where(batches).agg(F.max(F.unix_micros("arrived"))).first()[0]
        return None if latest is None else latest - WITHIN - LATE

    def resolve(due: DataFrame, table: str, batch_id: int) -> None:
        due = LineageCutter(spark, "due-changes").cut(due.select("change_id", "src", "dst", "op", "changed_at"), "due")
        first, last = due.agg(F.min(changed), F.max(changed)).first()
        days = F.col("day").between((first or 0) // DAY, ((last or 0) + WITHIN) // DAY)
        seen = read_versions(spark, f"{out}/sightings", f"{SIGHTING_ROW}, day int").where((F.col("batch_id") <= batch_id) & days)
        write_batch(first_sightings(due, seen).withColumn("matched", F.col("seen_at").isNotNull()), table, batch_id, by="matched")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("late", late).persist()
        in_time = batch.where(~F.col("late")).drop("late")
        write_batch(batch.where("late").drop("late"), f"{out}/late", batch_id)
        seen = in_time.where(~is_change).select("src", "dst", F.col("at").alias("seen_at"), day_of(F.unix_micros("at")).alias("day"))
        write_batch(seen.distinct(), f"{out}/sightings", batch_id, by="day")
        new = in_time.where(is_change).select("change_id", "src", "dst", "op", F.col("at").alias("changed_at"))
        write_new_rows(new, f"{out}/changes", batch_id, ["change_id"], "changed_at")
        write_batch(batch.where(~is_change).agg(F.max("arrived").alias("arrived")), f"{out}/progress", batch_id)
        batch.unpersist()

        until, done = final_before(F.col("batch_id") <= batch_id), final_before(F.col("batch_id") < batch_id)
        if until is not None:
            waited = F.lit(True) if done is None else (changed >= F.lit(done)) & (F.col("day") >= F.to_date(F.timestamp_micros(F.lit(done))))
            stored = read_versions(spark, f"{out}/changes", f"{CHANGE_ROW}, day date").where(F.col("batch_id") <= batch_id)
            resolve(stored.where((changed < F.lit(until)) & (waited | (F.col("batch_id") == batch_id))), f"{out}/results", batch_id)

    run_to_completion(both, f"{out}/checkpoint", on_batch, "append")
    until, last = final_before(F.lit(True)), progress().agg(F.max("batch_id")).first()[0] or 0
    stored = read_versions(spark, f"{out}/changes", CHANGE_ROW)
    resolve(stored if until is None else stored.where(changed >= F.lit(until)), f"{out}/open", last)
    columns = ["change_id", "src", "dst", "op", "changed_at", "seen_at"]
    final = read_versions(spark, f"{out}/results", RESULT_ROW).select(columns)
    return final.unionByName(read_versions(spark, f"{out}/open", RESULT_ROW).where(F.col("batch_id") == last).select(columns))


def stream_host_sessions(spark: SparkSession, root: str) -> DataFrame:
    return host_sessions(spark, f"{root.rstrip('/')}/links.parquet", read_table(spark, root, "nodes"), work_dir(spark, "stream-host-sessions"))


def stream_changes_with_sighting(spark: SparkSession, root: str) -> DataFrame:
    folder = root.rstrip("/")
    return changes_with_sighting(spark, f"{folder}/links.parquet", f"{folder}/link_changes.parquet", work_dir(spark, "stream-changes-seen"))


CHANGES_WITH_SIGHTING_SQL = """
WITH changes AS (
  SELECT DISTINCT ON (change_id) change_id, src, dst, lower(trim(op)) AS op, changed_at FROM link_changes
  WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(op)) IN ('add', 'remove') AND arrived_at <= changed_at + INTERVAL 2 DAY)
SELECT change_id, c.src, c.dst, op, changed_at, min(l.seen_at) AS seen_at
FROM changes c LEFT JOIN links l
  ON l.src = c.src AND l.dst = c.dst AND l.seen_at BETWEEN changed_at AND changed_at + INTERVAL 7 DAY AND l.loaded_at <= l.seen_at + INTERVAL 2 DAY
GROUP BY ALL
"""
