"""Approximate answers stay within their stated error bounds."""

import random

import pytest

from rankflow.plans import monte_carlo
from rankflow.plans.approximate import approx_distinct_vertices, approx_rank_quantiles, heavy_in_degree
from rankflow.plans.monte_carlo import monte_carlo_rank
from rankflow.plans.pagerank import pagerank


def test_monte_carlo_rank_is_close_to_exact(spark):
    rnd = random.Random(3)
    big = 2**62  # ids spread over the whole 64-bit range, like hashed addresses
    pairs = [(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(100)] + [(3, 0), (7, 0)] + [(5, v) for v in range(1, 30)]
    pairs = [(s * (big // 31), d * (big // 31)) for s, d in pairs]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    estimate = {r["id"]: r["rank"] for r in monte_carlo_rank(edges, walks_per_vertex=400).collect()}
    exact = {r["id"]: r["rank"] for r in pagerank(edges, iterations=60, sink_id=0).collect()}
    assert set(estimate) <= set(exact)
    assert sum(abs(estimate.get(v, 0.0) - r) for v, r in exact.items()) < 0.05
    assert sum(estimate.values()) == pytest.approx(1.0)


def test_walks_are_stored_as_one_number_for_each_vertex(spark, scratch, monkeypatch):
    monkeypatch.setattr(monte_carlo, "work_dir", lambda spark, name: f"{scratch}/{name}")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 0), (4, 1)], "src long, dst long")
    assert monte_carlo_rank(edges, walks_per_vertex=50, damping=0.5).count() == 4
    walks = spark.read.parquet(f"{scratch}/random-walks")
    start = walks.where("step = 0").agg({"surfers": "sum"}).first()[0]
    assert start == 4 * 50 and max(r["count"] for r in walks.groupBy("step").count().collect()) == 4


def test_sketches_meet_their_bounds(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(1, 50_000), rnd.randint(1, 50_000)) for _ in range(60_000)] + [(rnd.randint(1, 9), 777) for _ in range(9_000)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    truth = len({x for p in pairs for x in p})
    est = approx_distinct_vertices(edges).first()["n_estimate"]
    assert abs(est - truth) <= 0.02 * truth
    hubs = {r["id"]: r["in_links_estimate"] for r in heavy_in_degree(edges).collect()}
    assert 777 in hubs and hubs[777] == sum(1 for _, d in pairs if d == 777)
    ranks = spark.createDataFrame([(i, float(i)) for i in range(1, 1001)], "id long, rank double")
    qs = {r["q"]: r["value"] for r in approx_rank_quantiles(ranks).collect()}
    for q, v in qs.items():
        assert abs(v - max(1, -(-q * 1000 // 1))) <= 10
