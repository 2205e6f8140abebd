"""Ranking engine: golden values, boundary graphs and invariants."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rankflow.plans.pagerank import build_graph, initial_state, pagerank, rank_step, run_ranking
from rankflow.sources.chain import chain_edges


def ranks_of(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def chain_position(i, k):
    return (i - 1) % k + 1


def test_chain_k2_matches_recorded_iterations(spark):
    edges = chain_edges(spark, 2)
    expected = {1: (0.14375, 0.35625), 2: (0.18890625, 0.31109375), 3: (0.16971484375, 0.33028515625)}
    for n, (first, second) in expected.items():
        ranks = ranks_of(pagerank(edges, iterations=n, sink_id=0))
        assert set(ranks) == {1, 2, 3, 4}
        for i, r in ranks.items():
            want = first if chain_position(i, 2) == 1 else second
            assert r == pytest.approx(want, abs=1e-15)


def test_chain_k100_matches_recorded_ranks(spark):
    edges = chain_edges(spark, 100)
    after_two = ranks_of(pagerank(edges, iterations=2, sink_id=0))
    assert len(after_two) == 10_000
    golden_two = {1: 1.5857225e-05, 2: 2.9329725e-05, 3: 1.0157972499999999e-04, 100: 1.0157972499999999e-04}
    for i, r in after_two.items():
        pos = chain_position(i, 100)
        want = golden_two.get(pos, 1.0157972499999999e-04)
        assert r == pytest.approx(want, abs=1e-15)
    after_nine = ranks_of(pagerank(edges, iterations=9, sink_id=0))
    golden_nine = {
        1: 1.5885993867921773e-05,
        2: 2.9386977895567094e-05,
        3: 4.086072445759217e-05,
        4: 5.061133986553778e-05,
        9: 8.132368603177895e-05,
        10: 1.0448538066009927e-04,
        100: 1.0448538066009927e-04,
    }
    for i in (1, 2, 3, 4, 9, 10, 100, 101, 9_999, 10_000):
        pos = chain_position(i, 100)
        if pos in golden_nine:
            assert after_nine[i] == pytest.approx(golden_nine[pos], abs=1e-15)
    assert sum(after_nine.values()) == pytest.approx(1.0, abs=1e-12)


def test_irregular_graph_one_update(spark):
    # parallel edges, a self-loop, a sink edge next to a real one,
    # a destination-only vertex and a vertex without in-links
    edges = edges_df(spark, [(1, 2), (1, 2), (1, 3), (2, 2), (2, 0), (3, 4), (5, 1)])
    ranks = ranks_of(pagerank(edges, iterations=1, sink_id=0))
    want = {1: Fraction(251, 1000), 2: Fraction(419, 1500), 3: Fraction(413, 3000), 4: Fraction(251, 1000), 5: Fraction(81, 1000)}
    assert set(ranks) == set(want)
    for i, w in want.items():
        assert ranks[i] == pytest.approx(float(w), abs=1e-15)


def test_boundary_graphs(spark):
    assert pagerank(edges_df(spark, []), iterations=3).count() == 0
    single = ranks_of(pagerank(chain_edges(spark, 1), iterations=4, sink_id=0))
    assert single == {1: pytest.approx(1.0, abs=1e-15)}
    cycle = ranks_of(pagerank(edges_df(spark, [(1, 2), (2, 3), (3, 1)]), iterations=5))
    assert all(r == pytest.approx(1 / 3, abs=1e-15) for r in cycle.values())
    pair = ranks_of(pagerank(edges_df(spark, [(0, 1), (1, 0)]), iterations=3, sink_id=None))
    assert pair == {0: pytest.approx(0.5), 1: pytest.approx(0.5)}
    with pytest.raises(ValueError):
        pagerank(edges_df(spark, [(0, 1), (1, 0)]), iterations=3, sink_id=0)
    with pytest.raises(ValueError):
        pagerank(edges_df(spark, [(1, None), (1, 2)]), iterations=1)
    with pytest.raises(ValueError):
        pagerank(edges_df(spark, [(1, 2)]), iterations=-1)
    with pytest.raises(ValueError):
        pagerank(edges_df(spark, [(1, 2)]), damping=1.5)


def test_zero_iterations_and_zero_damping(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 3), (4, 1)])
    start = ranks_of(pagerank(edges, iterations=0))
    assert start == {i: pytest.approx(0.25) for i in (1, 2, 3, 4)}
    flat = ranks_of(pagerank(edges, iterations=3, damping=0.0))
    assert flat == {i: pytest.approx(0.25) for i in (1, 2, 3, 4)}


def _random_edges(seed, n=60, m=400):
    rnd = random.Random(seed)
    pairs = [(rnd.randint(1, n), rnd.randint(1, n)) for _ in range(m)]
    pairs += [(rnd.randint(1, n), 0) for _ in range(m // 20)]
    pairs += [(5, v) for v in range(1, n, 2)] * 3  # a hub with many parallel out-edges
    return pairs


def _brute_force(pairs, iterations, d=0.85, sink=0):
    vs = sorted({x for p in pairs for x in p if x != sink})
    n = len(vs)
    deg = {v: 0 for v in vs}
    for s, _ in pairs:
        deg[s] += 1
    r = {v: 1.0 / n for v in vs}
    for _ in range(iterations):
        inbound = {v: 0.0 for v in vs}
        dm = 0.0
        for s, t in pairs:
            if t == sink:
                dm += r[s] / deg[s]
            else:
                inbound[t] += r[s] / deg[s]
        dm += sum(r[v] for v in vs if deg[v] == 0)
        r = {v: (1 - d) / n + d * (dm / n + inbound[v]) for v in vs}
    return r


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_brute_force_and_invariants(spark, seed):
    pairs = _random_edges(seed)
    edges = edges_df(spark, pairs)
    want = _brute_force(pairs, 7)
    got = ranks_of(pagerank(edges, iterations=7, sink_id=0))
    assert set(got) == set(want)
    n = len(want)
    for v, w in want.items():
        assert got[v] == pytest.approx(w, rel=1e-12, abs=1e-15)
        assert got[v] >= 0.15 / n - 1e-15
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    split = ranks_of(pagerank(edges, iterations=7, sink_id=0, split_threshold=2))
    assert all(split[v] == pytest.approx(got[v], rel=1e-12) for v in got)
    shifted = edges.select((F.col("src") * 7 + 1000).alias("src"), F.when(F.col("dst") == 0, 0).otherwise(F.col("dst") * 7 + 1000).alias("dst"))
    relabelled = ranks_of(pagerank(shifted.repartition(3), iterations=7, sink_id=0))
    assert all(relabelled[v * 7 + 1000] == pytest.approx(got[v], rel=1e-12) for v in got)


def test_steps_compose(spark):
    pairs = _random_edges(3)
    edges = edges_df(spark, pairs)
    five = ranks_of(pagerank(edges, iterations=5, sink_id=0))
    two = pagerank(edges, iterations=2, sink_id=0)
    then_three = ranks_of(pagerank(edges, iterations=3, sink_id=0, initial_ranks=two))
    assert all(then_three[v] == pytest.approx(five[v], rel=1e-12) for v in five)
    graph = build_graph(edges, sink=0)
    n = int(graph.params.first()["n"])
    state = initial_state(graph, vertex_count=n).cache()
    for i in range(1, 6):
        state, _ = rank_step(graph, state, 0.85, i, vertex_count=n)
        state = state.cache()
    stepped = ranks_of(state.select("id", "rank"))
    graph.release()
    assert all(stepped[v] == pytest.approx(five[v], rel=1e-12) for v in five)


def test_explicit_sink_equals_implicit_dead_ends(spark):
    with_sink = edges_df(spark, [(1, 2), (2, 0), (3, 1), (3, 2)])
    without = edges_df(spark, [(1, 2), (3, 1), (3, 2), (2, 2)]).where("src <> 2")
    a = ranks_of(pagerank(with_sink, iterations=6, sink_id=0))
    b = ranks_of(pagerank(without, iterations=6))
    assert a.keys() == b.keys()
    assert all(a[v] == pytest.approx(b[v], rel=1e-12) for v in a)


def test_grouped_runs_are_independent(spark):
    pairs_a = _random_edges(4, n=20, m=60)
    pairs_b = [(1, 2), (2, 3), (3, 1), (3, 0)]
    rows = [(1, s, t) for s, t in pairs_a] + [(2, s, t) for s, t in pairs_b]
    edges = spark.createDataFrame(rows, "g long, src long, dst long")
    graph = build_graph(edges, sink=0, group_cols=["g"])
    both = run_ranking(graph, 4).ranks.collect()
    a = {r["id"]: r["rank"] for r in both if r["g"] == 1}
    b = {r["id"]: r["rank"] for r in both if r["g"] == 2}
    assert a == pytest.approx(_brute_force(pairs_a, 4), rel=1e-12)
    assert b == pytest.approx(_brute_force(pairs_b, 4), rel=1e-12)


def test_convergence_stops_early(spark):
    edges = edges_df(spark, _random_edges(5))
    graph = build_graph(edges, sink=0)
    result = run_ranking(graph, 200, tolerance=1e-10)
    assert 5 < result.updates < 200
    again = ranks_of(pagerank(edges, iterations=result.updates + 20, sink_id=0))
    got = ranks_of(result.ranks)
    assert all(got[v] == pytest.approx(again[v], abs=1e-9) for v in got)
