"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Fingerprints with few differing bits agree on some pair of bit blocks.  Each
pair of blocks deals the different fingerprints into shards, and a BK-tree for
each shard links those within the radius.  Copies share one fingerprint, so a
large group of them costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import parts, text_arrays
from rankflow.llm.components import component_roots
from rankflow.session import LineageCutter

#: Words of a shingle, and the most differing bits of linked fingerprints.
SHINGLE = 3
RADIUS = 3
SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Each bit is the majority of that bit in the hashes of all shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(0, len(words) - shingle)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[: last + 1].tolist(), ends[-last - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_arrays.slices(batches, "text", 4 << 20):
            found = [fingerprint(text, shingle) for text in batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()]
            yield pa.record_batch({"id": batch["id"], "fingerprint": np.array(found, np.uint64).view(np.int64)})

    return step


class BKTree:
    """Fingerprints ordered by their distance from a parent.

    All fingerprints below one child of a node have the same distance from
    that node, so a search follows only the children whose distance is within
    the radius of its own.
    """

    def __init__(self) -> None:
        self._values: list[int] = []
        self._children: list[dict[int, int]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Insert a new value; returns the places of earlier ones within the radius."""
        values, children, near = self._values, self._children, []
        if values:
            waiting = [0]
            while waiting:
                node = waiting.pop()
                distance = (values[node] ^ value).bit_count()
                if distance <= radius:
                    near.append(node)
                waiting += [child for edge, child in children[node].items() if -radius <= edge - distance <= radius]
            node = 0
            while (child := children[node].get(distance := (values[node] ^ value).bit_count())) is not None:
                node = child
            children[node][distance] = len(values)
        values.append(value)
        children.append({})
        return near


def _masks(radius: int) -> list[int]:
    """Masks over two of radius + 2 blocks of bits; one of them covers no differing bit."""
    cuts = np.linspace(0, BITS, radius + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _linked(radius: int):
    """Link the fingerprints of a group of shards; each is linked to the first of its neighbours' tree."""

    def step(shards: pa.Table) -> pa.Table:
        value = shards["value"].to_numpy()
        mask = shards["mask"].to_numpy()
        prints = shards["fingerprint"].to_numpy()
        order = np.lexsort((prints, value, mask))
        value, mask, prints = value[order], mask[order], prints[order]
        cut = np.flatnonzero((np.diff(value) != 0) | (np.diff(mask) != 0)) + 1
        bounds = np.concatenate(([0], cut, [len(prints)]))
        links: list[tuple[int, int]] = []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            own = prints[bounds[i] : bounds[i + 1]]
            tree, leader = BKTree(), list(range(len(own)))
            for new, print_ in enumerate(own.view(np.uint64).tolist()):
                for near in tree.add(print_, radius):
                    a, b = new, near
                    while leader[a] != a:
                        leader[a] = a = leader[leader[a]]
                    while leader[b] != b:
                        leader[b] = b = leader[leader[b]]
                    leader[max(a, b)] = min(a, b)
            links += [(int(own[a]), int(own[b])) for a, b in enumerate(leader) if a != b]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return step


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint of every document, and the smallest id that links of near fingerprints lead to.

    Returns ``id``, ``fingerprint`` (a signed 64-bit number) and
    ``component_id`` for every row.  Words are runs of characters other than
    space and U+0009 to U+000D, with A to Z in lower case.  A text without
    words, or null, has fingerprint 0 and is linked like any other.  Repeated
    rows stay; a null id is never a component's smallest unless it has no other.
    """
    spark = documents.sparkSession
    cutter = LineageCutter(spark, "simhash", keep=3)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = cutter.cut(rows.mapInArrow(_fingerprints(shingle), "id long, fingerprint long"), "fingerprints")
    different = cutter.cut(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "different")

    masks = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in _masks(radius)]
    shards = different.select(
        "fingerprint",
        F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)))).alias("shard"),
    ).select("fingerprint", "shard.mask", "shard.value")
    group = F.pmod(F.xxhash64("mask", "value"), F.lit(4 * parts.part_count(spark)))
    links = shards.groupBy(group.alias("group")).applyInArrow(_linked(radius), "a long, b long")

    roots = component_roots(links)
    linked = different.join(roots, F.col("fingerprint") == F.col("vertex"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = linked.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
