"""What was true when the crawler saw a link, or when its report arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.as_of import join_as_of
from rankflow.operators.ordering import positions_within_groups
from rankflow.plans.link_changes import change_rejection_reason, normalized_op
from rankflow.sources.links import SINK_ID
from rankflow.sources.tables import read_table


def scores_when_seen(links: DataFrame, scores: DataFrame) -> DataFrame:
    """Every sighting of a link with the score that its target had at that moment.

    A later score never counts.  An unusable one still replaces those before
    it; without any, ``rank`` and ``computed_at`` are null.
    """
    sightings = links.where(F.col("src").isNotNull() & F.col("seen_at").isNotNull() & (F.col("dst") != SINK_ID)).select("src", "dst", "seen_at")
    events = scores.select(F.col("node_id").alias("dst"), "rank", "computed_at")
    return join_as_of(sightings, events, ["dst"], "seen_at", "computed_at").select("src", "dst", "seen_at", "rank", "computed_at")


def overtaken_sightings(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Sightings whose page changed after they were made and before they arrived.

    ``changes`` counts these changes of the page; ``removed`` says whether the
    last of them to the link itself took it away.  The changes up to each of
    the two moments are looked up by their running number, so that no pair of
    sighting and change is ever formed.
    """
    seen = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("seen_at").isNotNull())
    seen = seen.select("src", "dst", "seen_at", "loaded_at").distinct()
    valid = changes.where(change_rejection_reason().isNull()).dropDuplicates(["change_id"])
    valid = valid.select("src", "dst", "change_id", "changed_at", (normalized_op() == "remove").alias("removal"))
    numbered = positions_within_groups(changes.sparkSession, valid, "src", [F.col("changed_at"), F.col("change_id")], "number")
    numbered = numbered.select("src", "changed_at", "number")
    before = join_as_of(seen, numbered, ["src"], "seen_at", "changed_at", ["number"]).withColumnRenamed("number", "before").drop("changed_at")
    after = join_as_of(before, numbered, ["src"], "loaded_at", "changed_at", ["number"]).drop("changed_at")
    count = F.coalesce("number", F.lit(0)) - F.coalesce("before", F.lit(0))
    overtaken = after.withColumn("changes", count).where("changes > 0").drop("number", "before")
    last = join_as_of(overtaken, valid, ["src", "dst"], "loaded_at", "changed_at", ["change_id"])
    removed = F.coalesce(F.col("removal") & (F.col("changed_at") > F.col("seen_at")), F.lit(False))
    return last.select("src", "dst", "seen_at", "loaded_at", "changes", removed.alias("removed"))


def link_scores_when_seen(spark: SparkSession, root: str) -> DataFrame:
    return scores_when_seen(read_table(spark, root, "links"), read_table(spark, root, "prior_ranks"))


def outdated_link_sightings(spark: SparkSession, root: str) -> DataFrame:
    return overtaken_sightings(read_table(spark, root, "links"), read_table(spark, root, "link_changes"))


SCORES_WHEN_SEEN_SQL = """
SELECT l.src, l.dst, l.seen_at, p.rank, p.computed_at
FROM (SELECT src, dst, seen_at FROM links WHERE src IS NOT NULL AND dst <> 0 AND seen_at IS NOT NULL) l
ASOF LEFT JOIN prior_ranks p ON l.dst = p.node_id AND l.seen_at >= p.computed_at
"""

OUTDATED_SIGHTINGS_SQL = """
WITH changes AS (
  SELECT DISTINCT ON (change_id) change_id, src, dst, lower(trim(op)) AS op, changed_at FROM link_changes
  WHERE src IS NOT NULL AND dst IS NOT NULL AND lower(trim(op)) IN ('add', 'remove')),
seen AS (SELECT DISTINCT src, dst, seen_at, loaded_at FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL)
SELECT s.src, s.dst, s.seen_at, s.loaded_at, count(*) AS changes,
       coalesce(arg_max(c.op, (c.changed_at, c.change_id)) FILTER (WHERE c.dst = s.dst) = 'remove', false) AS removed
FROM seen s JOIN changes c ON c.src = s.src AND c.changed_at > s.seen_at AND c.changed_at <= s.loaded_at
GROUP BY ALL
"""
