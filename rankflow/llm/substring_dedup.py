"""Remove long word sequences that occur more than once, by compacted word paths.

The words form a De Bruijn graph: short word sequences are nodes, and a text
walks from node to node.  Instead of every node, only anchors are kept (see
``text_arrays.anchored_runs``), so that an edge is the stretch of text around
one anchor with all windows that it decides.  An anchor that is always
surrounded by the same stretch lies on a path without branches: its windows
are repeated all together, and one compact edge speaks for them.  Where the
stretches differ, the path branches, and the windows at the coordinates of its
edges are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import parts, text_arrays

#: Consecutive words of a passage that counts as repeated.
WINDOW = 35
#: Words of a node.
NODE = 16

NEW_COLUMNS = ("n_words", "n_removed", "kept")
_PACKED = pa.schema([("part", pa.int32()), ("packed", pa.binary())])


def _keys(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each row, made of its id and its text; equal rows have equal numbers."""
    texts = text_arrays.of_bytes(data).spans(offsets[:-1], offsets[1:])
    return text_arrays.mixed(texts + text_arrays.mixed(ids.to_numpy().view(np.uint64)))


def _range_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def _edges(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    data, offsets = text_arrays.utf8(batch["text"])
    words = text_arrays.Words(data, offsets)
    sequence = text_arrays.Rolling(words.hash)
    nodes = sequence.grams(NODE)
    anchor, first, end = text_arrays.anchored_runs(nodes, words.offsets, WINDOW, NODE)
    row = np.searchsorted(words.offsets, first, "right") - 1
    return {
        "node": nodes[anchor],
        "edge": sequence.spans(first, end + WINDOW - 1),
        "key": _keys(batch["id"], data, offsets)[row],
        "home": batch["home"].to_numpy()[row],
        "start": (first - words.offsets[row]).astype(np.int32),
        "windows": (end - first).astype(np.uint8),
    }


def _edge_rows(count: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in parts.gathered(map(_edges, text_arrays.slices(batches, "text")), "node"):
            yield from parts.packed_rows(_range_of(found["node"], count), **found)

    return step


def _repeated_edges(packed: pa.Table) -> pa.Table:
    """Edges at nodes that occur more than once, with a mark if the path branches there."""
    found = parts.unpack_arrays(packed["packed"])
    order = np.argsort(found["node"], kind="stable")
    node, edge = found["node"][order], found["edge"][order]
    first = np.concatenate(([0], np.flatnonzero(np.diff(node)) + 1))
    size = np.diff(np.append(first, len(node)))
    branches = np.repeat(np.minimum.reduceat(edge, first) != np.maximum.reduceat(edge, first), size)
    repeated = np.repeat(size > 1, size)
    own = order[repeated]
    rest = {k: found[k][own] for k in ("key", "start", "windows")}
    return pa.Table.from_batches(parts.packed_rows(found["home"][own], branches=branches[repeated], **rest), _PACKED)


def _branch_windows(count: int):
    """Hash every window of the edges at which paths branch, packed by the range of the hash."""

    def hashes(rows: pa.Table, edges: dict[str, np.ndarray], home: int) -> Iterator[dict[str, np.ndarray]]:
        for batch in text_arrays.slices(rows.combine_chunks().to_batches(), "text"):
            data, offsets = text_arrays.utf8(batch["text"])
            words = text_arrays.Words(data, offsets)
            keys = _keys(batch["id"], data, offsets)
            first, last = (np.searchsorted(edges["key"], keys, side) for side in ("left", "right"))
            own = np.repeat(first, last - first) + text_arrays.ranges(last - first)
            base = np.repeat(words.offsets[:-1], last - first)
            start = np.repeat(base + edges["start"][own], edges["windows"][own]) + text_arrays.ranges(edges["windows"][own].astype(np.int64))
            row_start = np.repeat(base, edges["windows"][own])
            yield {
                "hash": text_arrays.Rolling(words.hash).spans(start, start + WINDOW),
                "key": np.repeat(edges["key"][own], edges["windows"][own]),
                "home": np.full(len(start), home, np.int32),
                "start": (start - row_start).astype(np.int32),
            }

    def step(documents: pa.Table, edges: pa.Table) -> pa.Table:
        found = parts.unpack_arrays(edges["packed"])
        if not found or not documents.num_rows or not found["branches"].any():
            return _PACKED.empty_table()
        own = np.flatnonzero(found["branches"])
        own = own[np.argsort(found["key"][own], kind="stable")]
        edges_ = {k: v[own] for k, v in found.items()}
        rows = parts.rows_of_part(documents, ["id"])
        out = []
        for windows in parts.gathered(hashes(rows, edges_, documents["part"][0].as_py()), "hash"):
            out += parts.packed_rows(_range_of(windows["hash"], count), **windows)
        return pa.Table.from_batches(out, _PACKED)

    return step


def _repeated_windows(packed: pa.Table) -> pa.Table:
    """Windows found at two places or more."""
    found = parts.unpack_arrays(packed["packed"])
    order = np.argsort(found["hash"], kind="stable")
    hash_ = found["hash"][order]
    same = np.diff(hash_) == 0
    own = order[np.append(same, False) | np.insert(same, 0, False)]
    rows = parts.packed_rows(found["home"][own], key=found["key"][own], start=found["start"][own], windows=np.ones(len(own), np.uint8), branches=np.zeros(len(own), bool))
    return pa.Table.from_batches(rows, _PACKED)


def _without_windows(names: list[str]):
    """Cut the repeated windows out of the texts of a part."""

    def step(documents: pa.Table, windows: pa.Table) -> pa.Table:
        found = parts.unpack_arrays(windows["packed"])
        if found:
            own = np.flatnonzero(~found["branches"])
            own = own[np.argsort(found["key"][own], kind="stable")]
            found = {k: v[own] for k, v in found.items()}
        out = []
        for batch in text_arrays.slices(parts.rows_of_part(documents, ["id"]).combine_chunks().to_batches(), "text"):
            data, offsets = text_arrays.utf8(batch["text"])
            start, _ = text_arrays.word_spans(data, offsets)
            first_word = np.searchsorted(start, offsets)
            removed = np.zeros(len(start), bool)
            if found:
                keys = _keys(batch["id"], data, offsets)
                first, last = (np.searchsorted(found["key"], keys, side) for side in ("left", "right"))
                own = np.repeat(first, last - first) + text_arrays.ranges(last - first)
                at = np.repeat(first_word[:-1], last - first) + found["start"][own]
                removed = text_arrays.covered(len(start), at, at + found["windows"][own] + WINDOW - 1)
            n_removed = np.diff(np.concatenate(([0], np.cumsum(removed)))[first_word])
            content, bounds, stays = data.tobytes(), offsets.tolist(), (~removed).tolist()
            kept = []
            for i, n in enumerate(n_removed.tolist()):
                words = content[bounds[i] : bounds[i + 1]].split()
                kept.append(b" ".join(compress(words, stays[first_word[i] : first_word[i + 1]]) if n else words))
            out.append(pa.table({
                **{name: batch[name] for name in names},
                "n_words": np.diff(first_word).astype(np.int64),
                "n_removed": n_removed.astype(np.int64),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }))
        return pa.concat_tables(out)

    return step


def remove_repeated_word_sequences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word covered by a 35-word window that occurs at another place too.

    The other place may lie in the same text, and no copy is spared.  Words are
    runs of characters other than space and U+0009 to U+000D; windows don't
    span documents and are judged on the input.  All columns of the input
    stay; ``n_words``, ``n_removed`` and ``kept`` (the remaining words, joined
    by one space) are new and replace columns of these names.  A null text has
    no words.  Ids only tell rows apart: they may be null or repeated, and a
    repeated row is another place.  An empty table gives an empty result.
    """
    count = parts.part_count(documents.sparkSession)
    others = [c for c in documents.columns if c not in NEW_COLUMNS]
    carried = {c: f"column{i}" for i, c in enumerate(others) if c != text_column}
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        *(F.col(f"`{c}`").alias(n) for c, n in carried.items()),
    )
    packed = parts.to_parts(texts, "id", count)
    home = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("home")
    edges = texts.select("id", "text", home).mapInArrow(_edge_rows(count), parts.PACKED)
    repeated = edges.groupBy("part").applyInArrow(_repeated_edges, parts.PACKED)
    windows = parts.join_parts(packed, repeated, _branch_windows(count), parts.PACKED)
    branching = windows.groupBy("part").applyInArrow(_repeated_windows, parts.PACKED)

    names = [*carried.values(), "text"]
    schema = T.StructType([T.StructField(n, documents.schema[c].dataType) for c, n in carried.items()])
    for name, kind in (("text", T.StringType()), ("n_words", T.LongType()), ("n_removed", T.LongType()), ("kept", T.StringType())):
        schema.add(name, kind)
    result = parts.join_parts(packed, repeated.unionAll(branching), _without_windows(names), schema)
    return result.select(*(F.col(carried.get(c, "text")).alias(c) for c in others), *NEW_COLUMNS)


def documents_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after removing 35-word sequences found more than once."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_word_sequences(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
