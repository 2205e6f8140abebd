"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before it kept, as a table with
the columns of ``documents``, and is written before the next one reads it.
The first stage adds a last column that numbers the rows, by which later ones
remove rows: ids may be missing or repeated.  Its name differs from all others,
so tables may have any further columns, which pass through all stages but the
last.  A null text counts as empty, and every stage turns an empty table into
an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import decontamination, merge_replay, quality_rules, simhash_dedup, suffix_dedup
from rankflow.session import LineageCutter, work_dir

#: Benchmark items of fewer words also occur in everyday text, and a hit drops a whole document.
LEAST_BENCHMARK_WORDS = 6


def _carried(docs: DataFrame) -> Column:
    """All columns but the text in one, which no column that a stage adds can replace."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")


def _restored(docs: DataFrame) -> list[Column]:
    return [F.col("text") if c == "text" else F.col(f"others.`{c}`").alias(c) for c in docs.columns]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and number the others."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = quality_rules.judge_quality(docs.select("doc_id", "text", _carried(docs)), labels).where("kept")
    row = "row".ljust(1 + max(map(len, docs.columns)), "_")  # longer than all other names
    return judged.select(*_restored(docs), F.monotonically_increasing_id().alias(row))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and number the rows in the order of their ids.

    Documents without an id come last.
    """
    row = docs.columns[-1]
    groups = simhash_dedup.near_duplicate_groups(docs, id_column=row).select(F.col("id").alias("row"), "component_id")
    ids = docs.select("doc_id", F.col(f"`{row}`").alias("row"))
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    first = ids.join(groups, "row").groupBy("component_id").agg(F.min(place).alias("place")).select("place.*")
    numbers = first.orderBy("unnamed", "doc_id", "row").select("row", F.monotonically_increasing_id().alias("number"))
    kept = LineageCutter(spark, "near-copies").cut(numbers, "kept")
    whole = docs.select("text", _carried(docs), F.col(f"`{row}`").alias("row"))
    return whole.join(kept, "row").select(*_restored(docs)[:-1], F.col("number").alias(row))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; documents of which nothing is left go."""
    rows = docs.select("text", _carried(docs), F.col(f"`{docs.columns[-1]}`").alias("row"))
    left = suffix_dedup.remove_repeated_passages(rows, id_column="row").where("octet_length(kept) > 0 or n_removed = 0")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(whole_characters(F.col("kept").cast("string")))
    left = left.withColumn("text", text).select(_restored(docs))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else left


def whole_characters(text: Column) -> Column:
    """Drop the bytes of characters that a cut has broken; U+FFFD in the text itself stays."""
    own = F.replace(F.replace(text, F.lit("\x01"), F.lit("\x01a")), F.lit("\ufffd"), F.lit("\x01b"))
    clean = F.replace(F.make_valid_utf8(own), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(clean, F.lit("\x01b"), F.lit("\ufffd")), F.lit("\x01a"), F.lit("\x01"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    row = docs.columns[-1]
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_leaks(docs, items, id_column=row, least_words=LEAST_BENCHMARK_WORDS)
    return docs.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, checked by decoding them."""
    ranks = merge_replay.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], merge_replay.VOCABULARY))
    coded = merge_replay.encode_and_decode(docs.select("doc_id", "source", "lang", "text"), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "source", "lang", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("suffix-array dedup", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
