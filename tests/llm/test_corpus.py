from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_repeated_rows_and_missing_ids_are_removed_like_others(spark, prose, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.quality_rules, "judge_quality", lambda docs, labels: docs.withColumn("kept", F.lit(True)))
    one, two, three, leaked, shared = (prose(n) for n in (60, 60, 60, 30, 20))
    rows = [
        (5, one), (5, one), (7, one), (None, one),
        (None, two), (None, two),
        (8, three), (8, prose(60)),
        (None, f"{prose(40)} {leaked}"),
        (None, f"{prose(40)} {shared}"), (None, f"{prose(40)} {shared}"),
    ]
    documents = spark.createDataFrame([(i, "web", "en", t, len(t)) for i, t in rows], "doc_id long, source string, lang string, text string, n_chars long")
    documents.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    left = docs.collect()
    assert Counter(r.doc_id for r in left) == {5: 1, 8: 2, None: 3}
    texts = [r.text for r in left]
    assert {one, two, three, rows[7][1]} <= set(texts)
    assert sum(shared in text for text in texts) == 1
    assert not any(leaked in text for text in texts)


def _stored(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def _passed(spark, folder, docs, stages):
    for number, (_, stage) in enumerate(stages):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def test_other_columns_pass_through_whatever_their_names(spark, prose, scratch):
    names = ["row_number", "n_words", "kept", "n_removed", "others", "row", "a.b"]
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"`{name}` string" for name in names)
    docs = _stored(spark, scratch, [(i, prose(60), "web", "en", *names) for i in range(3)], schema)
    left = _passed(spark, scratch, docs, corpus_pipeline.STAGES[:-1])
    assert left.columns[:-1] == docs.columns
    assert [tuple(r)[4:-1] for r in left.collect()] == [tuple(names)] * 3


def test_only_characters_broken_by_a_cut_are_dropped(spark):
    # made up for the test: a replacement character of the text itself beside halves of characters
    parts = ["a�b\x01b\x01a ".encode(), "é".encode()[1:], "c".encode(), "語".encode()[:2], "�".encode()]
    row = spark.createDataFrame([(b"".join(parts),)], "kept binary").select(corpus_pipeline.whole_characters(F.col("kept").cast("string")).alias("text"))
    assert row.first().text == "a�b\x01b\x01a c�"


def test_last_stage_returns_ids_that_decode_to_the_text(spark, prose, scratch):
    texts = {1: prose(60), 2: prose(90) + " � é"}
    schema = "doc_id long, text string, source string, lang string"
    coded = _passed(spark, scratch, _stored(spark, scratch, [(i, t, "web", "en") for i, t in texts.items()], schema), corpus_pipeline.STAGES).collect()
    assert {r.doc_id for r in coded} == set(texts)
    assert all(r.exact and len(r.ids) == 4 * r.n_tokens > 0 for r in coded)


def test_an_empty_table_stays_empty(spark, scratch):
    docs = _stored(spark, scratch, [], "doc_id long, text string, source string, lang string")
    assert _passed(spark, scratch, docs, corpus_pipeline.STAGES).collect() == []
