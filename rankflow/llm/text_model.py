"""Logistic regression on hashed word and character n-grams of whole texts.

Character n-grams enter by their share of the text, which shows how it is
written.  Words and word pairs enter by their presence, so that one telling
word counts as much in a long text as in a short one; most of them get no
weight at all.  A slope and an offset fitted on held-out rows turn scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm import text_arrays

BITS = 18
CHARACTERS = 4
#: Weight of a text's share of one character n-gram.
SHARE_SCALE = 40.0
#: Labelled rows used for fitting; every fifth of them is held out for calibration.
TRAINING_ROWS = 2500
ROUNDS = 80
#: Labelled texts that an n-gram must occur in to get a weight.
LEAST_TEXTS = 8
#: Step size of the fit.
RATE = 0.1
#: Price of a word's weight.
SPARSITY = 2e-3
RIDGE = 3e-4


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _row_of(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ngrams(column: pa.Array) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every character n-gram, and of every word and word pair."""
    data, offsets = text_arrays.utf8(column)
    row = _row_of(offsets)
    grams = text_arrays.of_bytes(data).grams(CHARACTERS)
    inside = row[: len(grams)] == row[len(row) - len(grams) :]
    words = text_arrays.Words(data, offsets)
    word_row = _row_of(words.offsets)
    pairs = text_arrays.Rolling(words.hash).grams(2)
    joined = word_row[: len(pairs)] == word_row[len(word_row) - len(pairs) :]
    return (
        (row[: len(grams)][inside], _bucket(grams[inside])),
        (np.concatenate((word_row, word_row[: len(pairs)][joined])), _bucket(np.concatenate((words.hash, pairs[joined])))),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class TextModel:
    shares: np.ndarray
    words: np.ndarray
    offset: float
    slope: float = 1.0

    @property
    def informed(self) -> bool:
        """False if there was no label to learn from; then every text has probability one half."""
        return bool(self.offset) or bool(self.shares.any() or self.words.any())


def probabilities(column: pa.Array, models: list[TextModel]) -> list[np.ndarray]:
    """Each model's probability for every text; a null text counts as empty."""
    (row, gram), (word_row, word) = ngrams(column)
    n = len(column)
    size = np.maximum(np.bincount(row, minlength=n), 1)
    found = []
    for model in models:
        telling = np.flatnonzero(model.words[word])
        once = np.unique((word_row[telling] << BITS) | word[telling])
        score = np.bincount(row, model.shares[gram], n) * SHARE_SCALE / size + np.bincount(once >> BITS, model.words[once & ((1 << BITS) - 1)], n)
        found.append(_sigmoid(model.slope * score + model.offset))
    return found


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different n-grams of each text with their value; words follow the characters' buckets."""
    for batch in text_arrays.slices(batches, "text"):
        (row, gram), (word_row, word) = ngrams(batch["text"])
        size = np.maximum(np.bincount(row, minlength=batch.num_rows), 1)
        key, count = np.unique((row << (BITS + 1)) | gram, return_counts=True)
        words = np.unique((word_row << (BITS + 1)) | (1 << BITS) | word)
        value = np.concatenate((count * SHARE_SCALE / size[key >> (BITS + 1)], np.ones(len(words))))
        key = np.concatenate((key, words))
        order = np.argsort(key, kind="stable")
        key, value = key[order], value[order]
        ends = np.searchsorted(key >> (BITS + 1), np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = lambda x, t: pa.ListArray.from_arrays(pa.array(ends), pa.array(x, t))
        yield pa.record_batch({"labels": batch["labels"], "feature": lists(key & ((1 << (BITS + 1)) - 1), pa.int32()), "value": lists(value, pa.float32())})


def _fit(label: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, float]:
    """Adam with a soft threshold on the words; both classes weigh the same."""
    used, feature = np.unique(feature, return_inverse=True)
    is_word = used >> BITS == 1
    n = len(label)
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9)) / n
    weights, mean, square, offset = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used)), 0.0
    for step in range(1, ROUNDS + 1):
        error = (_sigmoid(np.bincount(row, weights[feature] * value, n) + offset) - label) * balance
        slope = np.bincount(feature, error[row] * value, len(used)) + RIDGE * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= rate * mean / (1 - 0.9**step)
        price = np.minimum(rate * SPARSITY, 1.0) * is_word
        weights = np.sign(weights) * np.maximum(np.abs(weights) - price, 0)
        offset -= 0.5 * error.sum()
    every = np.zeros(2 << BITS)
    every[used] = weights
    return every, offset


def _calibrated(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make held-out scores probabilities, with targets drawn in as if one row more were wrong."""
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's steps
        p = _sigmoid(slope * score + offset)
        spread = p * (1 - p) + 1e-6
        x = np.stack((score, np.ones(len(score))))
        slope, offset = np.array([slope, offset]) - np.linalg.solve((x * spread) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * np.array([slope - 1, offset]))
    return max(float(slope), 1e-3), float(offset)


def fit_text_models(labelled: DataFrame, labels: list[str], rows: int = TRAINING_ROWS) -> list[TextModel]:
    """Fit a model for each label column (0, 1 or null) on at most ``rows`` rows of ``text``.

    The caller chooses the rows; ``labelled_texts`` does it by a hash of ids.
    Where a label is null, its model skips the row.  If all labels are equal,
    the model gives every text that label, and one half if there is none.
    """
    every = labelled.select("text", F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(-1)) for c in labels)).alias("labels")).limit(rows)
    table = every.mapInArrow(_features, "labels array<int>, feature array<int>, value array<float>").toArrow()
    if not table.num_rows:
        return [TextModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0) for _ in labels]
    lists = {c: table[c].combine_chunks() for c in table.column_names}
    lists = {c: x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for c, x in lists.items()}
    known = lists["labels"].flatten().to_numpy().reshape(-1, len(labels))
    row = np.repeat(np.arange(len(known)), np.diff(lists["feature"].offsets.to_numpy()))
    feature, value = lists["feature"].flatten().to_numpy(), lists["value"].flatten().to_numpy()
    common = np.bincount(feature)[feature] >= LEAST_TEXTS
    row, feature, value = row[common], feature[common], value[common]
    del table, lists, common
    return [_fit_one(known[:, i].astype(float), row, feature, value) for i in range(len(labels))]


def _fit_one(label: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray) -> TextModel:
    known = np.flatnonzero(label >= 0)
    ones = label[known].sum()
    if not 0 < ones < len(known):
        return TextModel(np.zeros(1 << BITS), np.zeros(1 << BITS), 10.0 * (2 * (ones > 0) - 1) if len(known) else 0.0)
    held = np.zeros(len(label), bool)
    held[known[4::5]] = True
    fitted = (label >= 0) & ~held
    own = fitted[row]
    weights, offset = _fit(label[fitted], (np.cumsum(fitted) - 1)[row[own]], feature[own], value[own])
    slope = 1.0
    if 0 < label[held].sum() < held.sum():
        score = np.bincount(row, weights[feature] * value, len(label))[held] + offset
        slope, shift = _calibrated(score, label[held])
        offset = slope * offset + shift
    return TextModel(weights[: 1 << BITS].astype(np.float32), weights[1 << BITS :].astype(np.float32), offset, slope)


def labelled_texts(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of their ids."""
    id_ = F.col(id_column)
    chosen = labels.where(id_.isNotNull()).orderBy(F.xxhash64(id_), *labels.columns).limit(rows)
    texts = documents.select(id_, F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), id_column)
