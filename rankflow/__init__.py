"""rankflow: link analysis on Spark DataFrames.

Scores the vertices of large directed graphs with the damped random-surfer
model (dead-end mass redistributed), and offers the surrounding jobs: graph
generators, edge/adjacency conversions, vertex text formats, per-iteration
snapshots, resumable runs, link-feed cleaning and streaming ingestion.
"""

from rankflow.plans.pagerank import build_graph, pagerank, run_ranking

__all__ = ["build_graph", "pagerank", "run_ranking"]
