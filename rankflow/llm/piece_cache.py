"""Encode texts piece by piece, each different piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from rankflow.llm import text_arrays

#: Pieces that a Python worker remembers. Beyond them, pieces are encoded once for each batch.
REMEMBERED = 300_000


class PieceCache:
    """Joins the codes of a text's pieces; frequent pieces keep their codes between batches."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self._encode, self._remembered = encode, remembered
        self._codes: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        codes = self._codes
        new = list(set().union(*texts).difference(codes)) if texts else []
        codes.update(zip(new, self._encode(new)))
        joined = [b"".join(map(codes.__getitem__, pieces)) for pieces in texts]
        if len(codes) > self._remembered:
            for piece in new:
                del codes[piece]
        return joined


class ArrayPieceCache:
    """As ``PieceCache``, for pieces in an Arrow array: only the different ones of a batch become Python objects."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], remembered: int = REMEMBERED):
        self._encode, self._remembered = encode, remembered
        self._codes: dict[bytes, bytes] = {}

    def join(self, pieces: pa.BinaryArray, first: np.ndarray) -> pa.BinaryArray:
        """Joined codes of every text; ``first`` has the number of each text's first piece, and that of all pieces."""
        codes, found = self._codes, pieces.dictionary_encode()
        different = as_bytes(found.dictionary)
        new = [piece for piece in different if piece not in codes]
        codes.update(zip(new, self._encode(new)))
        joined = pa.array(map(codes.__getitem__, different), pa.binary()).take(found.indices)
        if len(codes) > self._remembered:
            for piece in new:
                del codes[piece]
        ends = np.frombuffer(joined.buffers()[1], np.int32)[first] if len(joined) else np.zeros(len(first), np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(ends.tobytes()), joined.buffers()[2]])


def as_bytes(values: pa.BinaryArray) -> list[bytes]:
    """As ``to_pylist``, without an object for each value in between."""
    data, offsets = text_arrays.utf8(values)
    content, places = data.tobytes(), offsets.tolist()
    return [content[a:b] for a, b in zip(places, places[1:])]


def spans(data: np.ndarray, places: np.ndarray) -> pa.BinaryArray:
    """The bytes between each two neighbouring places."""
    return pa.BinaryArray.from_buffers(pa.binary(), max(len(places) - 1, 0), [None, pa.py_buffer(places.astype(np.int32).tobytes()), pa.py_buffer(data)])
