"""The chain benchmark as it runs from the shell: generate, rank file to file, report."""

from __future__ import annotations

import os
import shlex
import subprocess
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow import cli
from rankflow.session import LineageCutter, work_dir
from rankflow.sources.tables import read_table
from rankflow.sources.vertex_text import parse_vertex_lines


#: Settings that belong to the running application alone; a program of its own must not take them over.
OWN_SETTINGS = ("spark.app.", "spark.driver.port", "spark.blockManager.port", "spark.driver.blockManager.port", "spark.executor.id", "spark.submit.")
#: By these a process finds the JVM of the application that started it, which can't hold a second one.
OWN_JVM = ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")


def run_program(spark: SparkSession, *arguments: str) -> None:
    """Start a ranking program as a process of its own and wait for it; raises with its last messages if it fails.

    It gets the settings of the running session: without its addresses,
    folders and memory a program may not even start where the session runs.
    """
    values = dict(spark.sparkContext.getConf().getAll()) | spark.conf.getAll
    settings = " ".join(f"--conf {shlex.quote(f'{name}={value}')}" for name, value in values.items() if value and not name.startswith(OWN_SETTINGS))
    env = {name: value for name, value in os.environ.items() if name not in OWN_JVM} | {"PYSPARK_SUBMIT_ARGS": f"{settings} pyspark-shell"}
    ended = subprocess.run([sys.executable, cli.__file__, *arguments], env=env, stderr=subprocess.PIPE, text=True, errors="replace")
    if ended.returncode:
        raise RuntimeError(f"{' '.join(arguments)} ended with status {ended.returncode}: {ended.stderr[-4000:]}")


def snapshot_report(spark: SparkSession, start: str, snapshots: str, iterations: int) -> DataFrame:
    """One row for each snapshot folder: its vertices and ranks, and the dead-end mass that its update spread.

    That mass is what the vertices of the snapshot before it pass to the sink 0.
    """
    folders = [start, *(f"{snapshots}/{i}" for i in range(1, iterations + 1))]
    parsed = [parse_vertex_lines(spark.read.text(folder)).select(F.lit(i).alias("iteration"), "id", "rank", "neighbors") for i, folder in enumerate(folders)]
    # stored, so that every line is parsed once and not anew for each figure
    records = LineageCutter(spark, "chain-records").cut(reduce(DataFrame.unionByName, parsed), "all")
    to_sink = F.try_divide(F.size(F.filter("neighbors", lambda x: x == 0)), F.size("neighbors"))
    leaked = F.when(F.size("neighbors") == 0, F.col("rank")).otherwise(F.col("rank") * to_sink)
    rows = records.groupBy("iteration").agg(
        F.count("id").alias("vertices"), F.sum(leaked).alias("leaked"), F.sum("rank").alias("rank_sum"), F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank")
    )
    spread = rows.select((F.col("iteration") + 1).alias("iteration"), F.col("leaked").alias("mass"))
    return rows.join(spread, "iteration").select("iteration", "vertices", "mass", "rank_sum", "min_rank", "max_rank")


def chain_benchmark(spark: SparkSession, root: str, iterations: int = 11) -> DataFrame:
    """Run the shell programs on the chain graph of (40 times the nations) squared vertices."""
    k = 40 * read_table(spark, root, "nation").count()
    folder = work_dir(spark, "chain-benchmark")
    run_program(spark, "generate-chain", str(k), f"{folder}/input")
    run_program(spark, "rank-files", f"{folder}/input", f"{folder}/snapshots", str(iterations))
    return snapshot_report(spark, f"{folder}/input", f"{folder}/snapshots", iterations)
