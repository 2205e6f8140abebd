"""Byte-level BPE over whole tables: every merge is applied to all words at once.

The different words of a batch lie one after the other in one list of tokens.
An index leads from the rank of a merge to the places where it applies.  The
merges run in the order of their ranks, and each one updates only the
neighbours of the places that it joined.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import text_arrays
from rankflow.llm.piece_cache import PieceCache

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: White space of the split pattern: Unicode's property, which Python's own \s exceeds.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How the vocabulary's texts are split before merging.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Bytes of text encoded at a time.
BATCH_BYTES = 4 << 20

NEW_COLUMNS = ("ids", "decoded")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encoder and decoder for one vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._uneven = regex.compile(rf"[{_SPACE}][{_SPACE}]|[^\S \n]|^[{_SPACE}]|[{_SPACE}]$|[\x1c-\x1f]")
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [[ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)]
        self._byte_pairs = np.array(pairs)
        self._merged: dict[tuple[int, int], int] = {}
        self._words = PieceCache(self._encode_words)
        self._pieces = PieceCache(self._encode_pieces)

    def _merge(self, left: int, right: int) -> int:
        """Rank of the token that two tokens form, -1 if there is none."""
        rank = self._merged.get((left, right))
        if rank is None:
            rank = self._merged[left, right] = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Apply all merges to all words; returns each word's ids as 32-bit numbers."""
        if not words:
            return []
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        after = np.arange(1, len(data) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(data) - 1)
        before[np.append(0, ends[:-1])] = -1
        ranks = np.where(after[:-1] > 0, self._byte_pairs[data[:-1], data[1:]], -1)
        places = np.flatnonzero(ranks >= 0)
        places = places[np.argsort(ranks[places], kind="stable")]
        cuts = np.flatnonzero(np.diff(ranks[places])) + 1
        index = {int(ranks[own[0]]): own.tolist() for own in np.split(places, cuts) if len(own)}
        waiting = list(index)
        heapq.heapify(waiting)
        token, after, before, merge = self._bytes[data].tolist(), after.tolist(), before.tolist(), self._merge
        while waiting:
            rank = heapq.heappop(waiting)
            for left in sorted(index.pop(rank)):
                right = after[left]
                if right < 0 or token[left] < 0 or merge(token[left], token[right]) != rank:
                    continue  # a neighbour was joined to something else meanwhile
                token[left], token[right] = rank, -1
                following, previous = after[right], before[left]
                after[left] = following
                if following >= 0:
                    before[following] = left
                    self._note(merge(rank, token[following]), left, index, waiting)
                if previous >= 0:
                    self._note(merge(token[previous], rank), previous, index, waiting)
        ids = np.array(token)
        left = np.concatenate(([0], np.cumsum(ids >= 0)))[np.append(0, ends)] * 4
        content = ids[ids >= 0].astype("<u4").tobytes()
        return [content[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]

    @staticmethod
    def _note(rank: int, place: int, index: dict[int, list[int]], waiting: list[int]) -> None:
        if rank >= 0:
            if rank in index:
                index[rank].append(place)
            else:
                index[rank] = [place]
                heapq.heappush(waiting, rank)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        data = [word.encode() for word in words]
        whole = {w: self.ranks[w].to_bytes(4, "little") for w in data if w in self.ranks}
        rest = [w for w in data if w not in whole]
        whole.update(zip(rest, self.replay(rest)))
        return [whole[w] for w in data]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        mark = {"\r": lambda p: self._split.findall(p[1:]), "\n": self._split.findall, "\t": lambda p: [p[1:]]}
        return self._words.join([mark[p[0]](p) if p[0] in mark else self._split.findall(" " + p) for p in pieces])

    def _pieces_of(self, text: str) -> list[str]:
        """Cut at single spaces and line ends, where no word of the pattern goes on.

        A piece had a space before it, or begins with its line end; ``\\r``
        marks the text's beginning.  Where white space is irregular, the
        pattern splits the whole text and ``\\t`` marks its words.
        """
        if self._uneven.search(text):
            return ["\t" + word for word in self._split.findall(text)]
        return ("\r" + text.replace("\n", " \n")).split(" ") if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit numbers."""
        return self._pieces.join([self._pieces_of(text) for text in texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, MergeReplay] = {}


def _coded(ranks: dict[bytes, int], text: str, names: list[str]):
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(name) or _ENCODERS.setdefault(name, MergeReplay(ranks))
        for batch in text_arrays.slices(batches, text, BATCH_BYTES):
            ids = encoder.encode(batch[text].fill_null("").to_pylist())
            columns = [batch[n] for n in names] + [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*names, *NEW_COLUMNS])

    return step


def encode_and_decode(texts: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """Encode every text, and decode its ids again.

    Adds ``ids`` (little-endian unsigned 32-bit numbers, one after the other)
    and ``decoded`` (the bytes that the ids stand for, equal to the text's);
    columns of these names are replaced, all others stay.  Special tokens are
    ordinary text.  A null text counts as empty and has no ids.
    """
    names = [c for c in texts.columns if c not in NEW_COLUMNS or c == text_column]
    plain = texts.select([F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(names)])
    schema = T.StructType([T.StructField(f"column{i}", texts.schema[c].dataType) for i, c in enumerate(names)])
    for name in NEW_COLUMNS:
        schema.add(name, T.BinaryType())
    coded = plain.mapInArrow(_coded(ranks, f"column{names.index(text_column)}", plain.columns), schema)
    return coded.select(*(F.col(f"column{i}").alias(c) for i, c in enumerate(names) if c not in NEW_COLUMNS), *NEW_COLUMNS)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
