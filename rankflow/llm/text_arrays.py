"""Texts of an Arrow batch as flat numpy arrays.

All texts of a batch stay in one byte array with the offsets of the rows, so
that splitting into words and hashing run without a Python loop over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

#: Bytes of text handled at a time; a longer single text is handled alone.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Keeps ASCII letters, digits and all other scripts; the rest becomes a space.
LETTERS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_BASE = 0x9E3779B97F4A7C15
_SYMBOL = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class _PowerTable:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = _powers(_BASE, size)
            self.down = _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_POWERS = _PowerTable()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Rolling:
    """Position-independent 64-bit hashes of any span of a symbol sequence."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _POWERS.upto(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the ``size`` symbols from each position on."""
        n = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:n]) * self._down[:n])


def of_bytes(data: np.ndarray) -> Rolling:
    return Rolling(_SYMBOL[data])


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows and the offsets of the rows in them; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return content, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes other than space and 0x09 to 0x0D in one text."""
    n = len(data)
    blank = _SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:n].copy(), edge[1:].copy()
    before[1:] |= blank[:-1]
    after[:-1] |= blank[1:]
    return np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1


class Words:
    """Words of a batch of texts: spans, hashes and the offsets of each text's words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.start, self.end = word_spans(data, offsets)
        self.hash = of_bytes(data).spans(self.start, self.end)
        self.offsets = np.searchsorted(self.start, offsets)


def anchored_runs(grams: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text by their anchor.

    The anchor of a window is the first of its grams with the smallest hash,
    so equal windows have equal anchors at equal places, wherever they occur.
    Returns for each run of windows with one anchor: the anchor's position,
    the first window start and the end of the window starts.
    """
    none = np.zeros(0, np.int64)
    places = window - gram + 1
    if len(grams) < places:
        return none, none, none
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= places:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < places:
        least = np.minimum(least[: span - places], least[places - span :])
    fits = np.zeros(len(least) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= window)
    np.add.at(fits, offsets[long], 1)
    np.add.at(fits, np.minimum(offsets[long + 1] - window + 1, len(least)), -1)
    starts = np.flatnonzero(np.cumsum(fits[:-1]) > 0)
    if not len(starts):
        return none, none, none
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    cut = np.flatnonzero(np.diff(anchor)) + 1
    first = np.concatenate(([0], cut))
    last = np.concatenate((cut, [len(starts)])) - 1
    return anchor[first], starts[first], starts[last] + 1


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mark the positions below ``size`` that lie in any of the spans."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0
