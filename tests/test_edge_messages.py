"""What moves when values travel along edges."""
from rankflow.plans.pagerank import build_graph


def test_stored_pairs_are_not_written_again(spark, scratch):
    rows = [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 0, 1)]
    spark.createDataFrame(rows, "src long, dst long, links long").write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs")
    graph = build_graph(pairs, sink=0, weight="links", stored_pairs=True)
    assert not any("/graph-" in path for path in graph.links.select("dst").inputFiles())
    assert sorted((r.src, r.dst, r.weight) for r in graph.links.collect()) == rows[:3]
    assert {r.id: r.deg for r in graph.vertices.collect()} == {1: 3, 2: 3, 3: 1}
    graph.release()
