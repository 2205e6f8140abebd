"""Token ids of documents in compressed files that give quick access to single documents.

All frames share one zstandard dictionary, trained on the id arrays of a
bounded sample, so that short documents compress well on their own.  A record
names the dictionary by its hash and carries the document's place in its
file, from which readers derive its place in the whole sequence of ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankflow.llm import parts, text_arrays
from rankflow.llm.piece_cache import PieceCache
from rankflow.session import work_dir

TOKENIZER = "word_bpe_49k.json"
#: Follows the last id of every document.
END_ID = 1
#: Documents on whose ids the dictionary is trained, and its size in bytes.
SAMPLE_ROWS = 400
DICTIONARY_BYTES = 64 << 10

#: Bytes of text encoded at a time.
BATCH_BYTES = 2 << 20

RECORDS = "id long, file int, start long, n_tokens long, dictionary string, frame binary"


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._words = PieceCache(self._encode_all)
        self._pieces = PieceCache(self._encode_pieces, 600_000)
        self._units = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def _encode_all(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return self._words.join([self._units.findall(p) if unicodedata.is_normalized("NFC", p) and p == p.lower() else [p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text, as little-endian unsigned 32-bit numbers."""
        whole = {i: code for i, code in self._whole(texts)}
        pieces = [[] if i in whole else self._lower(text).split() for i, text in enumerate(texts)]
        return [whole.get(i, code) for i, code in enumerate(self._pieces.join(pieces))]

    def _whole(self, texts: list[str]) -> Iterator[tuple[int, bytes]]:
        """Texts with the name of a special token, which may hold white space, aren't cut."""
        own = [i for i, text in enumerate(texts) if self._special.search(text) or re.search("[\x1c-\x1f]", text)]
        yield from zip(own, self._encode_all([texts[i] for i in own]))

    @staticmethod
    def _lower(text: str) -> str:
        """Lower case where that can't differ from the tokenizer's own, so that fewer words differ."""
        lower = text.lower()
        plain = "Σ" not in text and "İ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
        return lower if plain else text


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    name = hashlib.sha256(definition.encode()).hexdigest()
    return _ENCODERS.get(name) or _ENCODERS.setdefault(name, WordEncoder(definition))


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A shared dictionary; a handful of samples is too little to train on and serves as it is."""
    if len(samples) < 50:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples).as_bytes()


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _records(definition: str, dictionary: bytes, end_id: int):
    name = hashlib.sha256(dictionary).hexdigest()

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(dictionary))
        file, done, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        for batch in text_arrays.slices(batches, "text", BATCH_BYTES):
            ids = [x + end for x in encoder.encode(batch["text"].fill_null("").to_pylist())]
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            starts = done + np.cumsum(size) - size
            done += int(size.sum())
            n = len(ids)
            yield pa.record_batch({
                "id": batch["id"], "file": np.full(n, file, np.int32), "start": starts, "n_tokens": size,
                "dictionary": [name] * n, "frame": pa.array(map(compressor.compress, ids), pa.binary()),
            })

    return step


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append the end id, and write the ids in ascending order of the documents' ids.

    ``definition`` is the content of a tokenizer's JSON file.  Below ``path``
    lie the records and the dictionary.  A null text counts as empty and has
    only the end id; rows without an id come last; repeated rows all stay.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("text").toArrow()["text"].to_pylist()
    dictionary = train_dictionary([x for x in _encoder(definition).encode([t or "" for t in sample]) if x])
    spark = documents.sparkSession
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "dictionary string, content binary").write.parquet(f"{path}/dictionary")
    order = F.col("id").asc_nulls_last()
    placed = rows.repartitionByRange(parts.part_count(spark), order).sortWithinPartitions(order, "text")
    placed.mapInArrow(_records(definition, dictionary, end_id), RECORDS).write.parquet(f"{path}/records")


def read_token_files(spark: SparkSession, path: str, wanted: Column | str | None = None) -> DataFrame:
    """Read written ids back: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``wanted`` is a condition on ``id``, such as ``"id = 7"``.  It reaches the
    files, which are sorted by id, and only the frames of the documents asked
    for are decompressed; a filter on the result would decompress them all.
    """
    stored = {r.dictionary: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=_dictionary(v)) for k, v in stored.items()}
        for batch in batches:
            frames = zip(batch["dictionary"].to_pylist(), batch["frame"].to_pylist())
            ids = pa.array([readers[name].decompress(frame) for name, frame in frames], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], batch["n_tokens"], ids], ["id", "start", "n_tokens", "ids"])

    records = spark.read.schema(RECORDS).parquet(f"{path}/records")
    # one row for each file
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    asked = records if wanted is None else records.where(wanted)
    placed = asked.join(F.broadcast(files.select("file", before.alias("before"))), "file")
    return placed.withColumn("start", F.col("start") + F.col("before")).mapInArrow(step, "id long, start long, n_tokens long, ids binary")


def stored_document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to files, and describe what those files hold for each document."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, definition)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
