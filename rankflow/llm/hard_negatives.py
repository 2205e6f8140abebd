"""Hard negatives for contrastive training: rows of other labels that look almost like an anchor's own.

The whole table is indexed by one multiway tree.  Its upper split points come
from a bounded sample, and the distances between them and the cells around
them from all rows.  A cell is searched in blocks of bounded size, each with
the rest of the tree, and an anchor is sent only to cells that it can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.hyperplane_tree import HyperplaneTree, Space, Windows, cell_ranges, reachable, split_points
from rankflow.llm.text_arrays import ranges
from rankflow.session import LineageCutter

#: Rows from which the upper split points are chosen, and the number of these points.
SAMPLE_ROWS, CELLS = 2000, 32
#: Rows of a block, and anchors that search it at a time; they bound a task's memory.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 16, 1 << 12

ASKED = "id long, label long, vector array<long>, low array<double>, high array<double>"
FOUND = "anchor long, position int, row long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lists = pa.chunked_array(vectors.chunks, vectors.type).combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width))
    matrix[np.repeat(np.arange(len(lists)), size), ranges(size)] = lists.flatten().to_numpy()
    return matrix


@dataclass
class _Cells:
    """The upper level of the tree; its size doesn't depend on the table's."""

    width: int
    space: Space
    points: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    blocks: list[int]

    def cell_of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = self.space.between(_matrix(batch["vector"], self.width), self.points).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], [*batch.schema.names, "cell"])

    def ranges_of(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, points = np.divmod(np.arange(len(self.points) ** 2, dtype=np.int32), len(self.points))
        for batch in batches:
            distances = self.space.between(_matrix(batch["vector"], self.width), self.points)
            least, greatest = cell_ranges(distances, batch["cell"].to_numpy(), len(self.points))
            own = np.isfinite(least.ravel())
            yield pa.record_batch({"cell": cells[own], "point": points[own], "least": least.ravel()[own], "greatest": greatest.ravel()[own]})


def _indexed(rows: DataFrame, width: int, sample: np.ndarray, store: LineageCutter) -> tuple[_Cells, DataFrame]:
    """Put every row into the cell of its nearest split point, and measure the cells."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    space = Space(math.sqrt(rows.agg(F.max(square)).first()[0]))
    points = split_points(space, sample, CELLS)
    count = len(points)
    cells = _Cells(width, space, points, np.full((count, count), np.inf), np.full((count, count), -np.inf), [0] * count)
    placed = store.cut(rows.mapInArrow(cells.cell_of, "id long, label long, vector array<long>, cell int"), "cells")
    # one row for each cell, and one for each cell and split point
    for cell, size in placed.groupBy("cell").count().collect():
        cells.blocks[cell] = math.ceil(size / BLOCK_ROWS)
    distances = placed.mapInArrow(cells.ranges_of, "cell int, point int, least double, greatest double")
    for cell, point, least, greatest in distances.groupBy("cell", "point").agg(F.min("least"), F.max("greatest")).collect():
        cells.least[cell, point], cells.greatest[cell, point] = least, greatest
    return cells, placed


def _to_blocks(cells: _Cells):
    """Send every anchor to all blocks of the cells that its rings can meet."""
    first, space, points = np.cumsum([0, *cells.blocks]), cells.space, cells.points

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = _matrix(batch["vector"], cells.width)
            low, high = (np.array([pick(x, default=np.nan) for x in batch[name].to_pylist()], float) for name, pick in (("low", min), ("high", max)))
            to_points = space.from_anchors(anchors, anchors @ points.T)
            meets = reachable(space, to_points, cells.least, cells.greatest, space.from_anchors(anchors, high), space.from_anchors(anchors, low))
            anchor, cell = np.nonzero(meets)
            count = np.diff(first)[cell]
            block = np.repeat(first[cell], count) + ranges(count)
            for part in range(0, len(block), 4096):
                own = batch.take(pa.array(np.repeat(anchor, count)[part : part + 4096]))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(block[part : part + 4096], pa.int32())], [*own.schema.names, "block"])

    return step


def _in_block(width: int, space: Space, same_label: bool, keep: int):
    def step(rows: pa.Table, asked: pa.Table) -> pa.Table:
        anchors, anchor_row = _matrix(asked["vector"], width), asked["id"].to_numpy()
        lows, highs = asked["low"].to_pylist(), asked["high"].to_pylist()
        size = np.fromiter(map(len, lows), np.int64, len(lows))
        windows = Windows(np.repeat(np.arange(len(anchors)), size), np.array(sum(lows, []), float), np.array(sum(highs, []), float), len(anchors), keep)
        if len(rows) and len(anchors):
            tree = HyperplaneTree(space, _matrix(rows["vector"], width), rows["label"].to_numpy(), rows["id"].to_numpy())
            tree.search(anchors, asked["label"].to_numpy(), anchor_row, windows, same_label)
        window, score, row = windows.best()
        return pa.table({"anchor": anchor_row[windows.anchor[window]], "position": ranges(size)[window].astype(np.int32), "row": row, "score": score.astype(np.int64)})

    return step


def _search(cells: _Cells, placed: DataFrame, asked: DataFrame, anchors: int, same_label: bool, keep: int) -> DataFrame:
    """The first ``keep`` rows of each window, with their ``rank``."""
    portions = math.ceil(anchors / BLOCK_ANCHORS)
    first = F.element_at(F.array(*map(F.lit, np.cumsum([0, *cells.blocks]).tolist())), F.col("cell") + 1)
    count = F.element_at(F.array(*map(F.lit, cells.blocks)), F.col("cell") + 1)
    rows = placed.withColumn("block", (first + F.pmod(F.xxhash64("id"), count)).cast("int"))
    rows = rows.withColumn("portion", F.explode(F.sequence(F.lit(0), F.lit(max(portions - 1, 0)))))
    sent = asked.mapInArrow(_to_blocks(cells), f"{ASKED}, block int").withColumn("portion", F.pmod(F.xxhash64("id"), F.lit(max(portions, 1))).cast("int"))
    keys = ["block", "portion"]
    found = rows.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(_in_block(cells.width, cells.space, same_label, keep), FOUND)
    order = Window.partitionBy("anchor", "position").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _least_scores(width: int, sample: pa.Table, keep: int):
    """A window for each anchor that holds its best rows of the same label: the sample shows how good they are at least."""
    vectors, label, row = _matrix(sample["vector"], width), sample["label"].to_numpy(), sample["id"].to_numpy()

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            product = _matrix(batch["vector"], width) @ vectors.T
            alike = (batch["label"].to_numpy()[:, None] == label) & (batch["id"].to_numpy()[:, None] != row)
            product = np.sort(np.where(alike, product, -np.inf), axis=1)
            low = product[:, -keep] if product.shape[1] >= keep else np.full(len(product), -np.inf)
            columns = [*batch.columns, pa.array([[x] for x in low.tolist()], pa.list_(pa.float64())), pa.array([[np.inf]] * len(low), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "low", "high"])

    return step


def mine_hard_negatives(
    embeddings: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``anchors`` is a condition on the table's columns.  Components become
    ``floor(scale * x)``, and a score is the inner product of two such vectors.
    An anchor's positives are the other rows of its label with the highest
    scores; a positive's negatives are the best rows of other labels that
    score from ``least_percent`` of the positive's score up to all of it.
    Ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Labels are whole numbers.  Rows without an id, label or vector, or with a
    null or non-finite component, take no part.  Of rows with one id only the
    least by label and vector counts.  Shorter vectors count as if zeros
    followed.  Other columns are ignored, and an empty table gives an empty one.
    Scores are exact up to 2^53.
    """
    spark = embeddings.sparkSession
    store = LineageCutter(spark, "hard-negatives", keep=4)
    vector = F.col(f"`{vector_column}`")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = embeddings.where(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{label_column}`").isNotNull() & vector.isNotNull()).where(finite)
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long"))
    is_anchor = (F.expr(anchors) if isinstance(anchors, str) else anchors).alias("anchor")
    row = F.struct(F.col(f"`{label_column}`").cast("long").alias("label"), whole.alias("vector"), is_anchor)
    usable = usable.select(F.col(f"`{id_column}`").cast("long").alias("id"), row.alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    rows = store.cut(usable.select("id", "row.*"), "vectors")

    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    sample = rows.drop("anchor").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    cells, placed = _indexed(rows.drop("anchor"), width, _matrix(sample["vector"], width), store)
    own = rows.where("anchor").drop("anchor")
    count = own.count()
    best = _search(cells, placed, own.mapInArrow(_least_scores(width, sample, positives), ASKED), count, True, positives)
    pairs = store.cut(best.select("anchor", (F.col("rank") - 1).alias("position"), F.col("row").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    least = F.ceil(F.col("positive_score") * F.lit(least_percent) / 100.0).cast("double")
    window = F.struct("position", least.alias("low"), F.col("positive_score").cast("double").alias("high"))
    windows = pairs.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(window)).alias("w"))
    asked = own.join(windows, "id").select("id", "label", "vector", "w.low", "w.high")
    found = _search(cells, placed, asked, count, False, negatives).join(pairs, ["anchor", "position"])
    return found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
