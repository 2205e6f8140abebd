"""The last event before each row, against a plain search."""

import random

from rankflow.operators.as_of import join_as_of


def _expected(rows, events):
    found = []
    for key, time, name in rows:
        earlier = [e for e in events if None not in (key, time, e[0], e[1]) and e[0] == key and e[1] <= time]
        last = max(earlier, key=lambda e: (e[1], e[2]), default=(None, None, None, None))
        found.append((key, time, name, *last[1:]))
    return sorted(found, key=repr)


def test_one_dominant_key_and_odd_rows(spark):
    source = random.Random(8)
    keys = lambda: source.choice([1, 1, 1, *range(2, 30)])
    rows = [(keys(), source.randrange(500), f"r{i}") for i in range(900)] + [(1, 250, "many")] * 400 + [(None, 5, "x"), (1, None, "y"), (99, 5, "z")]
    events = [(keys(), source.randrange(500), i, source.choice([None, 0.5, 2.5])) for i in range(300)] + [(1, None, 900, 1.0), (None, 3, 901, 1.0)]
    left = spark.createDataFrame(rows, "key long, t long, name string").repartition(4)
    right = spark.createDataFrame(events, "key long, at long, number long, value double").repartition(4)
    got = join_as_of(left, right, ["key"], "t", "at", ["number"])
    assert got.columns == ["key", "t", "name", "at", "number", "value"]
    assert sorted(map(tuple, got.collect()), key=repr) == _expected(rows, events)
    assert join_as_of(left.limit(0), right, ["key"], "t", "at").count() == 0
    assert join_as_of(left, right.limit(0), ["key"], "t", "at").where("at is null").count() == len(rows)


def test_events_only_before_a_partition_border(spark):
    """The rows of one key fill several partitions, and its only event lies in the first."""
    rows = spark.range(20_000).selectExpr("7L as key", "id as t")
    event = spark.createDataFrame([(7, -1, "first")], "key long, at long, what string")
    assert join_as_of(rows, event, ["key"], "t", "at").where("what = 'first'").count() == 20_000
