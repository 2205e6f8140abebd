"""Scores of an earlier ranking (``prior_ranks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_prior_rows(prior: DataFrame, tie_larger_rank: bool = False) -> DataFrame:
    """``(id, rank, computed_at)`` of each node's row with the latest ``computed_at``.

    The rank is returned as stored (it may be null, NaN, negative or 0).
    ``tie_larger_rank`` breaks ties of ``computed_at`` towards the larger rank
    (null lowest); otherwise exact copies are the only possible ties.
    """
    rank_key = F.when(F.isnan("rank"), F.lit(float("-inf"))).otherwise(F.col("rank")) if tie_larger_rank else F.lit(0)
    pick = F.struct(
        F.col("computed_at").alias("t"),
        F.col("rank").isNotNull().alias("has_rank") if tie_larger_rank else F.lit(True).alias("has_rank"),
        rank_key.alias("rk"),
        F.col("rank").alias("rank"),
    )
    return prior.groupBy(F.col("node_id").alias("id")).agg(F.max(pick).alias("p")).select("id", F.col("p.rank").alias("rank"), F.col("p.t").alias("computed_at"))


def latest_prior_scores(prior: DataFrame, tie_larger_rank: bool = False) -> DataFrame:
    """``(id, rank)`` of the latest rows."""
    return latest_prior_rows(prior, tie_larger_rank).select("id", "rank")


def usable_score(col):
    """A score usable as a start or teleport weight: finite and not negative."""
    return F.when(col.isNotNull() & ~F.isnan(col) & (col >= 0) & (col < F.lit(float("inf"))), col)


def normalized_prior_scores(prior: DataFrame) -> DataFrame:
    """``(id, rank)`` of positive latest scores, scaled to sum to 1."""
    latest = latest_prior_scores(prior)
    positive = latest.where(usable_score(F.col("rank")) > 0)
    total = positive.agg(F.sum("rank").alias("t")).first()["t"]
    if not total:
        return positive.limit(0)
    return positive.select("id", (F.col("rank") / F.lit(float(total))).alias("rank"))


def dropped_prior_scores(prior: DataFrame) -> DataFrame:
    """Ids whose latest score is missing, NaN, negative or zero, with the reason."""
    latest = latest_prior_scores(prior)
    reason = (
        F.when(F.col("rank").isNull(), F.lit("missing"))
        .when(F.isnan("rank"), F.lit("nan"))
        .when(F.col("rank") < 0, F.lit("negative"))
        .when(F.col("rank") == 0, F.lit("zero"))
        .when(F.col("rank") == F.lit(float("inf")), F.lit("infinite"))
    )
    return latest.withColumn("reason", reason).where(F.col("reason").isNotNull())
