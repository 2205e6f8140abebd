"""Score tables that feed the next merge, and the programs for the shell."""

import glob
import os
import subprocess
import sys
from datetime import datetime

import pytest

from rankflow import cli
from rankflow.plans.prior_scores import merge_rank_table, normalize_scores

PRIOR = [
    (1, 5.0, datetime(2026, 1, 1)), (1, 2.0, datetime(2026, 1, 3)), (2, None, datetime(2026, 1, 1)), (3, 6.0, datetime(2026, 1, 1)),
    (4, -1.0, datetime(2026, 1, 1)), (5, 0.0, datetime(2026, 1, 1)), (6, float("nan"), datetime(2026, 1, 1)),
]


@pytest.fixture()
def prior(spark):
    return spark.createDataFrame(PRIOR, "node_id long, rank double, computed_at timestamp")


def test_merging_twice_gives_the_same_rows(spark, prior, scratch):
    ranks = spark.createDataFrame([(1, 0.5), (9, 0.5)], "id long, rank double")
    first = merge_rank_table(spark, ranks, prior, f"{scratch}/first")
    version = spark.read.parquet(f"{scratch}/first")
    assert version.columns == prior.columns
    second = merge_rank_table(spark, ranks, version, f"{scratch}/second")
    rows = [sorted(map(str, table.collect())) for table in (first, second)]
    assert rows[0] == rows[1]
    assert {(r.id, r.source) for r in first.collect()} == {(1, "new"), (9, "new"), (2, "prior"), (3, "prior"), (4, "prior"), (5, "prior"), (6, "prior")}
    assert version.where("node_id = 3").first().computed_at == datetime(2026, 1, 1)


def test_unusable_scores_are_reported(spark, prior, scratch):
    scores = normalize_scores(prior, f"{scratch}/dropped")
    assert {r.id: r.rank for r in scores.collect()} == {1: 0.25, 3: 0.75}
    dropped = spark.read.parquet(f"{scratch}/dropped")
    assert {(r.id, r.reason) for r in dropped.collect()} == {(2, "missing"), (4, "negative"), (5, "zero"), (6, "nan")}


def test_programs_for_the_shell(spark, scratch):
    cli.main(["generate-chain", "3", f"{scratch}/chain"])
    assert spark.read.text(f"{scratch}/chain").count() == 9
    cli.main(["rank-files", f"{scratch}/chain", f"{scratch}/states", "2"])
    cli.main(["rank-chain", "3", f"{scratch}/ranks", "2"])
    assert spark.read.text(f"{scratch}/ranks").count() == 9
    with pytest.raises(SystemExit):
        cli.main(["rank-files"])


def test_programs_start_as_processes_of_their_own(scratch):
    settings = f"--conf spark.master=local[2] --conf spark.ui.enabled=false --conf spark.checkpoint.dir={scratch}/checkpoints pyspark-shell"
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_SUBMIT_ARGS": settings}

    def status(*arguments):
        return subprocess.run([sys.executable, cli.__file__, *arguments], cwd=scratch, env=environment, capture_output=True).returncode

    assert status("generate-chain", "3", f"{scratch}/chain") == 0
    assert status("rank-files", f"{scratch}/chain", f"{scratch}/states", "1") == 0
    assert status("rank-files", f"{scratch}/chain", f"{scratch}/states", "1") != 0  # the snapshot exists
    assert status("rank-files", f"{scratch}/chain") != 0
    lines = [line for part in glob.glob(f"{scratch}/states/1/part-*") for line in open(part)]
    assert len(lines) == 9


def test_new_chain_ranks_replace_earlier_ones(spark, scratch):
    cli.main(["rank-chain", "3", f"{scratch}/ranks", "2"])
    cli.main(["rank-chain", "2", f"{scratch}/ranks", "2"])
    assert spark.read.text(f"{scratch}/ranks").count() == 4
    kept = [name for name in os.listdir(scratch) if name.startswith("ranks.before-")]
    assert len(kept) == 1 and spark.read.text(f"{scratch}/{kept[0]}").count() == 9
