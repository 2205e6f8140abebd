"""What a crawler could have found, what it should visit next, and when each link existed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.plans.link_changes import change_rejection_reason, normalized_op
from rankflow.plans.link_ranking import link_ranks
from rankflow.plans.pagerank import cache_keeping_partitioning
from rankflow.session import LineageCutter, work_dir
from rankflow.sources.links import SINK_ID
from rankflow.sources.tables import read_table

#: Parts into which the links of every page are split, so that a hub's don't meet in one task.
SALTS = 8
#: Earlier than every sighting: when start pages are known, in microseconds.
ALWAYS = -(2**62)


def discovery_times(links: DataFrame) -> DataFrame:
    """``(id, start, found_at)``: when a crawler that only follows links could first have found each page.

    Pages that no other page links to are known from the beginning.  The
    others are found by chains of links that were seen one after the other;
    ``found_at`` is null for start pages and for pages without such a chain.
    Each step follows only the links of pages whose time has just improved.
    """
    spark = links.sparkSession
    store = LineageCutter(spark, "discovery")
    used = links.where((F.col("src") != SINK_ID) & (F.col("dst") != SINK_ID) & (F.col("src") != F.col("dst")) & F.col("seen_at").isNotNull())
    used = used.select("src", "dst", F.unix_micros("seen_at").alias("at")).distinct()
    used = used.withColumn("salt", F.pmod(F.xxhash64("dst", "at"), F.lit(SALTS)).cast("int"))
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    used = cache_keeping_partitioning(used.repartition(count, "src", "salt").sortWithinPartitions("src", "salt"))
    ends = used.select(F.col("src").alias("id"), F.lit(False).alias("linked")).unionByName(used.select(F.col("dst").alias("id"), F.lit(True).alias("linked")))
    pages = ends.groupBy("id").agg((~F.max("linked")).alias("start"))
    state = store.cut(pages.select("id", "start", F.when(F.col("start"), F.lit(ALWAYS)).alias("known"), F.col("start").alias("better")), "0")
    step = 0
    while not state.where("better").isEmpty():
        step += 1
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        sent = used.join(state.where("better").select(F.col("id").alias("src"), salts, "known"), ["src", "salt"]).where("at >= known")
        reached = sent.groupBy(F.col("dst").alias("id")).agg(F.min("at").alias("new"))
        better = F.coalesce(F.col("new") < F.coalesce("known", F.lit(2**63 - 1)), F.lit(False))
        state = store.cut(state.join(reached, "id", "left").select("id", "start", F.least("known", "new").alias("known"), better.alias("better")), str(step))
    used.unpersist()
    return state.select("id", "start", F.when(~F.col("start"), F.timestamp_micros("known")).alias("found_at"))


def link_periods(links: DataFrame, changes: DataFrame) -> DataFrame:
    """``(src, dst, valid_from, valid_to)``: every unbroken period in which a link existed.

    A link exists from its earliest sighting on, or from an unknown start
    (null) if no sighting has a time, unless a change is as early.  Changes
    then add and remove it; repeating a state changes nothing.  ``valid_to``
    is null while the link lasts.
    """
    valid = changes.where(change_rejection_reason().isNull())
    latest = F.max(F.struct("change_id", (normalized_op() == "add").alias("present"))).alias("last")
    events = valid.groupBy("src", "dst", F.col("changed_at").alias("at")).agg(latest).select("src", "dst", "at", "last.present", F.lit(1).alias("kind"))
    seen = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.min("seen_at").alias("at"))
    edge = Window.partitionBy("src", "dst")
    # at equal times the change comes first, and a sighting counts only before all changes
    both = events.unionByName(seen.select("src", "dst", "at", F.lit(True).alias("present"), F.lit(0).alias("kind")))
    first = F.min(F.when(F.col("kind") == 1, F.col("at"))).over(edge)
    both = both.withColumn("first", first).where("kind = 1 or at is null or first is null or at < first")
    order = edge.orderBy(F.col("at").asc_nulls_first())
    turns = both.withColumn("before", F.coalesce(F.lag("present").over(order), F.lit(False))).where("present <> before")
    return turns.withColumn("valid_to", F.lead("at").over(order)).where("present").select("src", "dst", F.col("at").alias("valid_from"), "valid_to")


def revisit_priorities(links: DataFrame, changes: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, rank, last_crawl, stale, priority)``: each page's rank times the chance that it has changed since its last crawl.

    A page changes at its own rate, of which its past changes are the measure:
    one more than it had, over the days that the changes span.  A page that
    was never crawled keeps its full rank.
    """
    valid = changes.where(change_rejection_reason().isNull())
    day = 86_400e6
    last = max((t for t in (links.agg(F.max(F.unix_micros("loaded_at"))).first()[0], changes.agg(F.max(F.unix_micros("arrived_at"))).first()[0]) if t is not None), default=0)
    begin = valid.agg(F.min(F.unix_micros("changed_at"))).first()[0]
    span = max((last - begin) / day, 1.0) if begin is not None else 1.0
    # copies of a change are counted once, and pages brought together with their crawls in one sum
    changed = valid.select("change_id", "src").distinct().groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("changes"))
    crawled = links.where("src is not null").groupBy(F.col("src").alias("id")).agg(F.max("seen_at").alias("last_crawl"))
    pages = ranks.join(changed, "id", "left").join(crawled, "id", "left")
    age = F.greatest((F.lit(last) - F.unix_micros("last_crawl")) / F.lit(day), F.lit(0.0))
    rate = (F.lit(1) + F.coalesce("changes", F.lit(0))) / F.lit(span)
    stale = F.when(F.col("last_crawl").isNull(), F.lit(1.0)).otherwise(1 - F.exp(-rate * age))
    return pages.withColumn("stale", stale).select("id", "rank", "last_crawl", "stale", (F.col("rank") * F.col("stale")).alias("priority"))


def crawl_discovery_times(spark: SparkSession, root: str) -> DataFrame:
    return discovery_times(read_table(spark, root, "links"))


def link_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all links, and the changes that can't be applied."""
    out, changes = work_dir(spark, "link-history"), read_table(spark, root, "link_changes")
    changes.withColumn("reason", change_rejection_reason()).where("reason is not null").write.parquet(f"{out}/rejected")
    link_periods(read_table(spark, root, "links"), changes).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """Write the plan of the next crawl, highest priority first."""
    path = work_dir(spark, "crawl-plan")
    plan = revisit_priorities(read_table(spark, root, "links"), read_table(spark, root, "link_changes"), link_ranks(spark, root))
    plan.orderBy(F.desc("priority"), "id").write.parquet(path)
    return spark.read.parquet(path)
