"""Physical plans: edges stay in place, no Python evaluation, bounded plans."""

from rankflow.plans.pagerank import build_graph, initial_state, rank_step
from rankflow.session import LineageCutter


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_iteration_moves_messages_not_edges(spark, data_dir):
    links = spark.read.parquet(f"{data_dir}/sf0.01/links.parquet")
    edges = links.where("src is not null and dst is not null and src <> 0").select("src", "dst")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        graph = build_graph(edges, sink=0)
        n = int(graph.params.first()["n"])
        cutter = LineageCutter(spark, "plan-test")
        state = cutter.cut(initial_state(graph, vertex_count=n), "0")
        step, _ = rank_step(graph, state, 0.85, 1, vertex_count=n)
        plan = _plan(step)
        # only the messages are shuffled to the edges' partitioning; the
        # cached edge table is read in place
        assert "InMemoryTableScan" in plan
        shuffles = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(src" in ln and "ENSURE_REQUIREMENTS" in ln]
        assert len(shuffles) == 1
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        for i in range(2, 5):
            state = cutter.cut(step, str(i))
            step, _ = rank_step(graph, state, 0.85, i, vertex_count=n)
        assert len(_plan(step)) < 3 * len(plan)
        graph.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    links = spark.read.parquet(f"{data_dir}/sf0.01/links.parquet")
    edges = links.where("src is not null and dst is not null and src <> 0").select("src", "dst")
    text = edges._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst), Not(EqualTo(src,0))]" in text
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text
