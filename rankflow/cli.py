"""Ranking programs for the shell: ``spark-submit rankflow/cli.py COMMAND ...``."""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

if not __package__:  # started as a file: the package lies in the folder above
    sys.path[0] = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

from pyspark.sql import SparkSession

from rankflow.plans.vertex_files import generate_chain_vertex_file, rank_chain_graph, rank_vertex_files


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankflow", description="Rank graphs with the damped random-surfer model.")
    commands = parser.add_subparsers(dest="command", required=True)
    chain = commands.add_parser("generate-chain", help="write the chain graph of k * k vertices as vertex text")
    chain.add_argument("k", type=int)
    chain.add_argument("output")
    files = commands.add_parser("rank-files", help="rank vertex text and write every iteration as its own folder")
    files.add_argument("input")
    files.add_argument("output")
    files.add_argument("iterations", type=int)
    ranks = commands.add_parser("rank-chain", help="rank the chain graph and write (id,rank) lines")
    ranks.add_argument("k", type=int)
    ranks.add_argument("output")
    ranks.add_argument("iterations", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    given = arguments().parse_args(argv)
    spark = SparkSession.builder.appName(f"rankflow {given.command}").getOrCreate()
    if given.command == "generate-chain":
        generate_chain_vertex_file(spark, given.k, given.output)
    elif given.command == "rank-files":
        rank_vertex_files(spark, given.input, given.output, iterations=given.iterations)
    else:
        rank_chain_graph(spark, given.k, given.output, iterations=given.iterations)


if __name__ == "__main__":
    main()
