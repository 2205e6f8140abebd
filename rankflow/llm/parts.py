"""Tables cut into parts of similar size, each exchanged as a few packed rows.

A part holds the rows whose key hashes to it.  Their columns travel as
compressed Arrow batches, which makes shuffles of long texts small, and the
rows of a part always come back in the same order, so that later steps can
name a row by its place in its part.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "part int, packed binary"

_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


#: Parts, and ranges of hashes, for each shuffle partition; a task holds one of them at a time.
PARTS_PER_PARTITION = 2


def part_count(spark: SparkSession) -> int:
    """Follows the number of shuffle partitions, and with it the input's size."""
    return PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_table(table: pa.Table) -> bytes:
    out = io.BytesIO()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table.combine_chunks())
    return out.getvalue()


def unpack_table(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Numpy arrays with a line that names them, compressed.

    First come the lowest bytes of all numbers, then the next ones: the upper ones are much alike.
    """
    head = ",".join(f"{name}:{x.dtype.str}:{len(x)}" for name, x in arrays.items())
    planes = (np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in arrays.values())
    return _COMPRESSOR.compress(b"".join([head.encode(), b"\n", *planes]))


def steps(values: np.ndarray) -> np.ndarray:
    """Differences between ascending whole numbers, which compress better; ``summed`` takes them back."""
    return np.diff(values, prepend=values.dtype.type(0))


def summed(differences: np.ndarray) -> np.ndarray:
    return np.cumsum(differences, dtype=np.uint64)


def _unpacked(packed: bytes) -> dict[str, np.ndarray]:
    content = _DECOMPRESSOR.decompress(packed)
    at = content.index(b"\n")
    arrays, head, at = {}, content[:at].decode(), at + 1
    for name, kind, size in (x.split(":") for x in head.split(",")):
        width = np.dtype(kind).itemsize
        planes = np.frombuffer(content, np.uint8, int(size) * width, at).reshape(width, int(size))
        arrays[name] = np.ascontiguousarray(planes.T).reshape(-1).view(kind)
        at += planes.nbytes
    return arrays


def unpack_arrays(packed: Iterable[pa.Scalar]) -> dict[str, np.ndarray]:
    """The arrays of several packed rows, joined; empty if there is none."""
    found = [_unpacked(x.as_py()) for x in packed]
    return {name: np.concatenate([x[name] for x in found]) for name in found[0]} if found else {}


def gathered(found: Iterable[dict[str, np.ndarray]], name: str, size: int = 400_000) -> Iterator[dict[str, np.ndarray]]:
    """Join arrays of one layout until the named one has ``size`` entries, so that packed rows aren't tiny."""
    waiting: list[dict[str, np.ndarray]] = []
    for arrays in found:
        waiting.append(arrays)
        if sum(len(x[name]) for x in waiting) >= size:
            yield {k: np.concatenate([x[k] for x in waiting]) for k in arrays}
            waiting = []
    if waiting:
        yield {k: np.concatenate([x[k] for x in waiting]) for k in waiting[0]}


def packed_rows(part: np.ndarray, **arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One packed row for each part, with the entries of the arrays that go there."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cut = np.flatnonzero(np.diff(part)) + 1
    bounds = np.concatenate(([0], cut, [len(part)])) if len(part) else np.zeros(1, int)
    for first, last in zip(bounds[:-1], bounds[1:]):
        own = order[first:last]
        yield packed_row(int(part[first]), pack_arrays(**{k: v[own] for k, v in arrays.items()}))


def packed_row(part: int, packed: bytes) -> pa.RecordBatch:
    return pa.record_batch({"part": pa.array([part], pa.int32()), "packed": pa.array([packed], pa.binary())})


def to_parts(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Pack the rows of a table by the hash of a key column."""
    names = rows.columns
    place = "_".join(["place", *names])  # no column can have this name

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            part = batch.column(place).to_numpy()
            order = np.argsort(part, kind="stable")
            cut = np.flatnonzero(np.diff(part[order])) + 1
            for own in np.split(order, cut) if len(order) else []:
                yield packed_row(int(part[own[0]]), pack_table(table.select(names).take(own)))

    placed = rows.withColumn(place, F.pmod(F.xxhash64(F.col(key)), F.lit(count)).cast("int"))
    return placed.mapInArrow(pack, PACKED)


def rows_of_part(packed: pa.Table, order_by: list[str]) -> pa.Table:
    """All rows of a part, in the order of the named columns."""
    table = pa.concat_tables([unpack_table(x) for x in packed["packed"]])
    return table.take(pa.compute.sort_indices(table, [(name, "ascending") for name in order_by]))


def join_parts(left: DataFrame, right: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Call ``step`` with the packed rows that both sides have for a part."""
    return left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(step, schema)
