"""The single-update operators compose to the engine's update."""

import pytest

from rankflow.operators import graph as g
from rankflow.operators import rank as r
from rankflow.plans.link_ranking import dangling_trace
from rankflow.plans.vertex_files import pagerank_history, pagerank_step


def _records(spark):
    rows = [(1, 0.2, [2, 2, 3]), (2, 0.2, [2, 0]), (3, 0.2, [4]), (4, 0.2, []), (5, 0.2, [1])]
    return spark.createDataFrame(rows, "id long, rank double, neighbors array<bigint>")


def test_operators_compose_to_one_update(spark):
    recs = _records(spark)
    inbound = r.inbound_mass(r.edge_contributions(recs).where("dst <> 0"))
    filled = r.fill_inbound(recs, inbound)
    dm = r.dangling_mass(recs, sink_id=0).first()
    assert dm["mass"] == pytest.approx(0.2 + 0.1)
    stepped = {x["id"]: x["rank"] for x in r.damped_update(filled, 5, dm["share"]).collect()}
    engine = {x["id"]: x["rank"] for x in pagerank_step(recs, sink_id=0).collect()}
    assert stepped == pytest.approx(engine, abs=1e-15)
    assert engine == pytest.approx({1: 0.251, 2: 419 / 1500, 3: 413 / 3000, 4: 0.251, 5: 0.081}, abs=1e-15)


def test_history_equals_repeated_steps(spark):
    recs = _records(spark)
    hist = {(x["iteration"], x["id"]): x["rank"] for x in pagerank_history(recs, 3, sink_id=0).collect()}
    state = recs
    for i in range(1, 4):
        state = pagerank_step(state, sink_id=0).cache()
        assert {x["id"]: x["rank"] for x in state.collect()} == pytest.approx({k[1]: v for k, v in hist.items() if k[0] == i}, abs=1e-15)
    edges = g.adjacency_to_edges(recs)
    trace = {x["iteration"]: x["mass"] for x in dangling_trace(edges, 3, sink_id=0, initial_ranks=recs.select("id", "rank")).collect()}
    assert trace[1] == pytest.approx(0.3)


def test_rank_table_helpers(spark):
    ranks = spark.createDataFrame([(i, 1.0 / i) for i in (5, 3, 9, 1, 7)], "id long, rank double")
    assert [x["id"] for x in r.sort_by_id(ranks).collect()] == [1, 3, 5, 7, 9]
    assert [x["id"] for x in r.first_by_id(ranks, 2).collect()] == [1, 3]
    assert {x["id"] for x in g.add_sink(ranks, 0).collect()} == {0, 1, 3, 5, 7, 9}
    adj = g.edges_to_adjacency(spark.createDataFrame([(1, 3), (1, 2), (1, 2), (2, 0)], "src long, dst long"), 0)
    assert {x["id"]: x["neighbors"] for x in adj.collect()} == {1: [2, 2, 3], 2: [0], 3: []}
    attached = r.attach_ranks(adj, ranks)
    assert {x["id"] for x in attached.collect()} == {1, 3}
    uni = r.uniform_ranks(spark.createDataFrame([(1, 3), (1, 2), (2, 0)], "src long, dst long"), 0)
    assert {x["id"]: x["rank"] for x in uni.collect()} == {1: pytest.approx(1 / 3), 2: pytest.approx(1 / 3), 3: pytest.approx(1 / 3)}
