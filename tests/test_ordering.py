"""Positions and top-k within groups agree with a brute-force ranking."""

import random

from pyspark.sql import functions as F

from rankflow.operators.ordering import positions_within_groups, top_k_per_group


def _rows():
    rnd = random.Random(9)
    rows = [("hot", i, float(rnd.randint(0, 50))) for i in range(3000)]  # one group with most rows, many ties
    rows += [(f"h{j}", 10_000 + j * 10 + i, float(rnd.randint(0, 5))) for j in range(40) for i in range(rnd.randint(1, 6))]
    rows += [(None, 99_999, 1.0)]
    return rows


def _expected(rows):
    by_group = {}
    for g, i, r in rows:
        by_group.setdefault(g, []).append((-r, i))
    return {i: pos for g, items in by_group.items() for pos, (_, i) in enumerate(sorted(items), start=1)}


def test_positions_spread_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "host string, id long, rank double").repartition(7)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = positions_within_groups(spark, df, "host", [F.col("rank").desc(), F.col("id").asc()])
        result = {r["id"]: r["position"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert result == _expected(rows)


def test_top_k_per_group(spark):
    rows = [r for r in _rows() if r[0] is not None]
    df = spark.createDataFrame(rows, "host string, id long, rank double")
    top = top_k_per_group(df, ["host"], [F.col("rank").desc(), F.col("id").asc()], 3, salts=8)
    got = {(r["host"], r["position"]): r["id"] for r in top.collect()}
    exp = _expected(rows)
    want = {(g, exp[i]): i for g, i, _ in rows if exp[i] <= 3}
    assert got == want


def test_skew_safe_lookup_matches_plain_join(spark):
    from rankflow.operators.joins import skew_safe_lookup

    rows = [(i % 7, 1) for i in range(50)] + [(3, 2)] * 400 + [(None, 5), (99, 6)]  # key 3 is hot
    df = spark.createDataFrame(rows, "k long, v long")
    lookup = spark.createDataFrame([(i, f"n{i}") for i in range(6)], "k long, name string")
    for how in ("inner", "left"):
        got = sorted(repr(tuple(r)) for r in skew_safe_lookup(df, "k", lookup, "k", how).select("k", "v", "name").collect())
        want = sorted(repr(tuple(r)) for r in df.join(lookup, "k", how).select("k", "v", "name").collect())
        assert got == want
