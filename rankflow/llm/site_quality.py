"""Quality of documents in the light of their site, by hierarchical empirical Bayes.

A text classifier gives each document's own evidence.  The share of good
documents of a site, and of each section in it, is estimated from that
evidence: a site with few documents is drawn towards the corpus, a section
towards its site.  How strongly depends on how much sites differ at all.  The
section's share then shifts the odds of its documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import text_arrays, text_model
from rankflow.session import LineageCutter

#: Documents are good from this probability on.
LEAST_GOOD = 0.5
#: Part of the section's log odds that its documents take over.
SITE_WEIGHT = 0.5
#: Bounds of the number of documents that a prior counts for.
LEAST_PRIOR, MOST_PRIOR = 5.0, 1000.0
#: Salts that spread the documents of one section before they are added up.
SALTS = 32


def _evidence(models: list[text_model.TextModel]):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_arrays.slices(batches, "text"):
            quality, toxic = text_model.probabilities(batch["text"], models)
            good = np.clip(quality * (1 - toxic), 1e-4, 1 - 1e-4)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["site"], batch["section"], pa.array(good)], ["id", "site", "section", "p_text"])

    return step


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, mean: Column) -> Column:
    """Share of good documents of each group (``n``, ``good``), drawn towards a mean.

    The mean counts for as many documents as the spread of the groups' shares
    suggests (method of moments): many if they differ no more than chance
    makes them differ.
    """
    share = F.col("good") / F.col("n")
    between = F.sum(F.col("n") * (share - mean) ** 2) / F.sum("n")
    chance = F.sum(mean * (1 - mean)) / F.sum("n")
    size = groups.agg(F.avg(mean * (1 - mean)) / F.greatest(between - chance, F.lit(1e-9)) - 1).first()[0]
    prior = min(max(size or MOST_PRIOR, LEAST_PRIOR), MOST_PRIOR)
    return (F.col("good") + prior * mean) / (F.col("n") + prior)


def judge_with_sites(documents: DataFrame, labels: DataFrame, site_column: str, section_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability that each document is good, given its text, its site and the section there.

    Returns ``id``, ``site``, ``section``, ``p_text`` (text alone),
    ``p_site``, ``p_section`` (shrunken shares of good documents), ``p_good``
    and ``kept``.  ``labels`` has the id column, ``quality`` and ``toxic``.
    Documents without a site or section form groups of their own; a null text
    counts as empty; repeated rows stay and count each time.
    """
    marks = labels.select(id_column, "quality", "toxic")
    models = text_model.fit_text_models(text_model.labelled_texts(documents, marks, id_column, text_column), ["quality", "toxic"])
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(site_column), F.lit("")).alias("site"),
        F.coalesce(F.col(section_column), F.lit("")).alias("section"), F.col(text_column).alias("text"),
    )
    cutter = LineageCutter(documents.sparkSession, "site-quality", keep=4)
    scored = cutter.cut(rows.mapInArrow(_evidence(models), "id long, site string, section string, p_text double"), "evidence")

    sums = (F.count("*").alias("n"), F.sum("p_text").alias("good"))
    sections = cutter.cut(scored.groupBy("site", "section").agg(*sums), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    p_all = F.lit(sites.agg(F.sum("good") / F.sum("n")).first()[0])
    sites = sites.select("site", _shrunk(sites, p_all).alias("p_site"))
    sections = sections.join(sites, "site")
    posterior = sections.select("site", "section", "p_site", _shrunk(sections, F.col("p_site")).alias("p_section"))

    salts = posterior.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = scored.withColumn("salt", F.pmod(F.xxhash64("id", "p_text"), F.lit(SALTS)).cast("int"))
    shift = F.lit(SITE_WEIGHT) * (_odds(F.col("p_section")) - _odds(p_all))
    judged = salted.join(salts, ["site", "section", "salt"]).withColumn("p_good", 1 / (1 + F.exp(-_odds(F.col("p_text")) - shift)))
    return judged.select("id", "site", "section", "p_text", "p_site", "p_section", "p_good", (F.col("p_good") >= LEAST_GOOD).alias("kept"))


def document_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for every document from its text, its source, and its language within the source."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source", "lang")
    judged = judge_with_sites(documents, spark.read.parquet(f"{root}/labels.parquet"), "source", "lang")
    return judged.select(F.col("id").alias("doc_id"), F.col("site").alias("source"), F.col("section").alias("lang"), "p_text", "p_site", "p_section", "p_good", "kept")
