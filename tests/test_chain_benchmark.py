"""The shell programs on a small chain graph, and the report on their snapshots."""

import pytest

from rankflow import cli
from rankflow.plans.chain_benchmark import run_program, snapshot_report


def test_report_of_small_chain(spark, scratch):
    cli.main(["generate-chain", "4", f"{scratch}/in"])
    cli.main(["rank-files", f"{scratch}/in", f"{scratch}/out", "2"])
    rows = sorted(snapshot_report(spark, f"{scratch}/in", f"{scratch}/out", 2).collect())
    assert [(r.iteration, r.vertices) for r in rows] == [(1, 16), (2, 16)]
    assert rows[0].mass == pytest.approx(1 / 4)
    assert all(r.rank_sum == pytest.approx(1) for r in rows)


def test_program_started_from_a_submitted_application(spark, scratch, monkeypatch):
    """An application under spark-submit tells its JVM's address in the environment; the program needs a JVM of its own."""
    gateway = spark.sparkContext._gateway.gateway_parameters
    monkeypatch.setenv("PYSPARK_GATEWAY_PORT", str(gateway.port))
    monkeypatch.setenv("PYSPARK_GATEWAY_SECRET", gateway.auth_token)
    run_program(spark, "generate-chain", "3", f"{scratch}/chain")
    assert spark.read.text(f"{scratch}/chain").count() == 9


def test_failed_program_tells_why(spark, scratch):
    with pytest.raises(RuntimeError, match="positive integer"):
        run_program(spark, "generate-chain", "0", f"{scratch}/none")
