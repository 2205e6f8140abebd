"""Find benchmark items in documents, also where some of their words were replaced.

A spaced seed is the hash of chosen words around a place, with the words in
between left out.  Every stretch of 12 words with at most two replaced ones
has a seed without a replaced word, at the same place in the item and in the
document.  Each common seed names an alignment, which is then checked word by
word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import text_arrays

#: Words hashed together, and the distances from the first such block to the second one of a seed.
BLOCK = 3
SECOND_BLOCKS = (3, 6, 9)
#: A stretch of so many aligned words with at most so many replaced ones counts as a leak.
STRETCH = 12
REPLACED = 2
#: Bytes of items sent to the executors at a time; more items take more passes over the documents.
ITEM_BYTES = 16 << 20
_FILTER_BITS = 24
#: Characters of scripts that are written without spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _words(column: pa.Array) -> text_arrays.Words:
    """Words are runs of letters and digits, in lower case, or single characters of a script without spaces."""
    text = pc.replace_substring_regex(pc.utf8_lower(column.fill_null("")), _UNSPACED, r" \1 ")
    data, offsets = text_arrays.utf8(text)
    return text_arrays.Words(text_arrays.LETTERS[data], offsets)


def seeds(words: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of all places for each mask, as long as the words last."""
    blocks = text_arrays.Rolling(words).grams(BLOCK)
    for number, second in enumerate(SECOND_BLOCKS):
        n = max(0, len(blocks) - second)
        yield (blocks[:n] ^ np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15) + blocks[second : second + n]


class Items:
    """Seeds and words of the benchmark items."""

    def __init__(self, texts: pa.Array, least_words: int = 1):
        words = _words(texts)
        self.hash, self.offsets = words.hash, words.offsets
        found = []
        for second, hashes in zip(SECOND_BLOCKS, seeds(self.hash)):
            place = np.arange(len(hashes))
            item = np.searchsorted(self.offsets, place, "right") - 1
            inside = place + second + BLOCK <= self.offsets[item + 1]
            found.append((hashes[inside], place[inside]))
        seed, self.place = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seed, kind="stable")
        self.seed, self.place = seed[order], self.place[order]
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[self.seed >> np.uint64(64 - _FILTER_BITS)] = True

        size, shortest = np.diff(self.offsets), SECOND_BLOCKS[0] + BLOCK
        self.wanted = size >= least_words
        self.short = {}
        for n in np.unique(size[self.wanted & (size > 0) & (size < shortest)]).tolist():
            item = np.flatnonzero(size == n)
            hashes = text_arrays.Rolling(self.hash).grams(n)[self.offsets[item]]
            order = np.argsort(hashes, kind="stable")
            self.short[n] = hashes[order], item[order]

    def _whole(self, words: text_arrays.Words) -> Iterator[np.ndarray]:
        """Items too short for a seed, wherever all their words stand together."""
        for n, (known, item) in self.short.items():
            hashes = text_arrays.Rolling(words.hash).grams(n)
            first, last = (np.searchsorted(known, hashes, side) for side in ("left", "right"))
            at = np.repeat(np.arange(len(hashes)), last - first)
            own = item[np.repeat(first, last - first) + text_arrays.ranges(last - first)]
            row = np.searchsorted(words.offsets, at, "right") - 1
            inside = at + n <= words.offsets[row + 1]
            yield np.stack((row, own, at))[:, inside]

    def alignments(self, words: text_arrays.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different (document, item, document word under the item's first word) with a common seed, or with a whole short item."""
        found = list(self._whole(words))
        for hashes in seeds(words.hash):
            at = np.flatnonzero(self.known[hashes >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(self.seed, hashes[at], side) for side in ("left", "right"))
            own = np.repeat(first, last - first) + text_arrays.ranges(last - first)
            place, at = self.place[own], np.repeat(at, last - first)
            item = np.searchsorted(self.offsets, place, "right") - 1
            row = np.searchsorted(words.offsets, at, "right") - 1
            found.append(np.stack((row, item, at - (place - self.offsets[item]))))
        row, item, at = np.unique(np.concatenate(found, 1), axis=1)
        return row[self.wanted[item]], item[self.wanted[item]], at[self.wanted[item]]

    def leaks(self, words: text_arrays.Words) -> dict[str, np.ndarray]:
        """Aligned stretches with few replaced words."""
        row, item, at = self.alignments(words)
        begin = np.maximum(at, words.offsets[row])
        end = np.minimum(at + np.diff(self.offsets)[item], words.offsets[row + 1])
        size = end - begin
        which = np.repeat(np.arange(len(row)), size)
        place = np.repeat(begin, size) + text_arrays.ranges(size)
        same = words.hash[place] == self.hash[place - at[which] + self.offsets[item[which]]]
        sums = np.concatenate(([0], np.cumsum(same)))
        length = np.minimum(STRETCH, np.diff(self.offsets)[item])  # a shorter item must occur whole
        allowed = np.where(length < STRETCH, 0, REPLACED)
        start = np.arange(len(same))
        stop = start + length[which]
        bound = np.cumsum(size)[which]
        fits = stop <= bound
        good = np.zeros(len(same), bool)
        good[fits] = sums[stop[fits]] - sums[start[fits]] >= (length - allowed)[which[fits]]
        hit = np.flatnonzero(good)
        covered = text_arrays.covered(len(same), hit, stop[hit])
        n_words, n_same = (np.bincount(which, weights, len(row)).astype(np.int64) for weights in (covered, covered & same))
        leaked = np.flatnonzero(n_words)
        inside = np.flatnonzero(covered)
        first = inside[np.searchsorted(which[inside], leaked)]
        last = inside[np.searchsorted(which[inside], leaked, "right") - 1]
        return {"row": row[leaked], "item": item[leaked], "n_words": n_words[leaked], "n_same": n_same[leaked], "first_word": place[first] - words.offsets[row[leaked]], "last_word": place[last] - words.offsets[row[leaked]]}


def _search(ids: pa.Array, texts: pa.Array, least_words: int):
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(texts, least_words)
        for batch in text_arrays.slices(batches, "text"):
            found = items.leaks(_words(batch["text"]))
            yield pa.record_batch({
                "doc_id": batch["id"].take(pa.array(found.pop("row"))),
                "item_id": ids.take(pa.array(found.pop("item"))),
                **found,
            })

    return step


def _passes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[pa.Table]:
    """The items in portions of bounded size."""
    rows = benchmark.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    count = 1 + int(size) // ITEM_BYTES
    for i in range(count if size else 0):
        yield rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i).toArrow().combine_chunks()


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text", least_words: int = 1
) -> DataFrame:
    """Passages of benchmark items in documents.

    One row for each alignment of a document with an item: ``doc_id``,
    ``item_id``, ``n_words`` (aligned words in stretches of 12 with at most two
    replaced), ``n_same`` (equal ones among them), ``first_word`` and
    ``last_word`` (counted from 0 in the document).  An item of fewer than
    12 words must occur whole.  Very short items are everyday phrases as well:
    those of fewer than ``least_words`` words aren't searched.
    In scripts without spaces, such as Chinese, each character is a word.
    Null texts have no words.  Repeated documents and items give a row each;
    without documents or items there are no rows.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, n_words long, n_same long, first_word long, last_word long"
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = spark.createDataFrame([], schema)
    for items in _passes(benchmark, item_id, item_text):
        if items.num_rows:
            ids, texts = (items[name].combine_chunks() for name in ("id", "text"))
            found = found.unionAll(rows.mapInArrow(_search(ids, texts, least_words), schema))
    return found


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of a benchmark item found in a document."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
