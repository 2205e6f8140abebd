"""BPE in small pieces: texts are cut where no token of the vocabulary can lie.

Two bytes that never stand side by side in any token are always parted.  The
pieces between such places are encoded on their own, each different one once,
and joined again.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from rankflow.llm import text_arrays
from rankflow.llm.batch_columns import add_columns
from rankflow.llm.piece_cache import ArrayPieceCache, spans

TOKENIZER = "byte_bpe_50k.json"
#: Bytes of text encoded at a time.
BATCH_BYTES = 1 << 20
#: Pieces given to the tokenizer at a time: what it returns for each takes far more memory than the ids.
PIECES_AT_ONCE = 4096
#: Endings that the tokenizer splits off, whether or not they are tokens.
ENDINGS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

ADDED = {"ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary: printable Latin-1 itself, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each id stands for, special tokens included."""
    letters, content = byte_letters(), json.loads(definition)
    names = {i: token for token, i in content["model"]["vocab"].items()} | {token["id"]: token["content"] for token in content["added_tokens"]}
    return {i: bytes(map(letters.__getitem__, token)) if letters.keys() >= set(token) else token.encode() for i, token in names.items()}


def forced_cuts(definition: str) -> np.ndarray:
    """``cut[a, b]``: a text may be cut between the bytes a and b, and its ids stay the same.

    No token has the two side by side.  As the tokenizer splits texts into
    words first, the piece on the right must also split as it does in the whole
    text: white space depends on what follows it, and an apostrophe on what
    stands before it, so there are no cuts after the one, and before the other
    only behind ASCII letters and digits.
    """
    cut = np.ones((256, 256), bool)
    for token in (*token_bytes(definition).values(), *ENDINGS):
        cut[list(token[:-1]), list(token[1:])] = False
    cut[list({chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()})] = False
    cut[:, 0x80:0xC0] = False  # inside a character
    cut[[b for b in range(256) if not chr(b).isalnum() or b > 127], ord("'")] = False
    return cut


class CutEncoder:
    """Encodes and decodes as the tokenizer with this definition does on whole texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut = forced_cuts(definition)
        tokens = token_bytes(definition)
        self._tokens = pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())
        self._codes = ArrayPieceCache(self._encode_pieces)

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        codes = []
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            texts = [piece.decode(errors="replace") for piece in pieces[first : first + PIECES_AT_ONCE]]
            codes += [np.array(x.ids, "<i4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return codes

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Ids of every text, as little-endian 32-bit numbers."""
        data, offsets = text_arrays.utf8(texts)
        starts = np.zeros(len(data) + 1, bool)
        starts[offsets] = True
        starts[1:-1] |= self._cut[data[:-1], data[1:]]
        at = np.flatnonzero(starts)
        return self._codes.join(spans(data, at), np.searchsorted(at, offsets))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts that lists of ids stand for; bytes that form no character become U+FFFD."""
        data, offsets = text_arrays.utf8(self._tokens.take(ids.values))
        content, places = data.tobytes(), offsets[ids.offsets.to_numpy()].tolist()
        return [content[a:b].decode(errors="replace") for a, b in zip(places, places[1:])]


_ENCODERS: dict[str, CutEncoder] = {}


def _coded(definition: str):
    name = hashlib.sha256(definition.encode()).hexdigest()

    def compute(columns: list[pa.Array]) -> list[pa.Array]:
        encoder = _ENCODERS.get(name) or _ENCODERS.setdefault(name, CutEncoder(definition))
        codes, ends = text_arrays.utf8(encoder.encode(columns[0]))
        ids = pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), pa.array(codes.view("<i4")))
        return [ids, pa.array(encoder.decode(ids), pa.string())]

    return compute


def encode_and_decode(texts: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """Token ids of every text, and the text that they stand for.

    ``definition`` is the content of a byte-level BPE tokenizer's JSON file.
    Adds ``ids`` and ``decoded``; columns of these names are replaced, all
    others stay.  Names of special tokens in a text are such tokens.  A null
    text counts as empty and has no ids; repeated rows all stay; an empty
    table gives an empty one.
    """
    return add_columns(texts, [F.col(f"`{text_column}`")], ADDED, _coded(definition), BATCH_BYTES)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
