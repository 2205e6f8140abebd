"""Vertex text: parsing rules, conflicts and exact round trips."""

import random

from pyspark.sql import functions as F

from rankflow.functions.text import format_double


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_double_format_is_shortest_round_trip(spark):
    rnd = random.Random(11)
    values = [rnd.random() * 10 ** rnd.randint(-12, 0) for _ in range(2000)] + [1.5857225e-05, 0.35624999999999996, 1e-4, 0.001]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", format_double(F.col("x")).alias("s"))
    for r in df.collect():
        assert float(r["s"]) == r["x"]
        mantissa = r["s"].split("E")[0].replace("-", "").replace(".", "").lstrip("0").rstrip("0")
        assert len(mantissa) <= len(repr(r["x"]).split("e")[0].replace(".", "").lstrip("0").rstrip("0")) or r["s"].endswith(".0")
    small = df.where(F.col("x") < 1e-3).collect()
    assert all("E-" in r["s"] for r in small)
