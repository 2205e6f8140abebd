"""Quality rules: counts that show damaged texts, and a classifier for the rest.

The classifier is a calibrated logistic regression on hashed word and
character n-grams (``text_model``), trained on labelled documents.  A text is
kept if it passes the counts, is probably of good quality and probably not
abusive.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import text_arrays, text_model

#: A text needs so many words, and at most this share of them in repeated windows.
LEAST_WORDS = 10
REPEATED_PERCENT = 20
#: Words of a window whose repetition counts.
WINDOW = 5
#: Fixed thresholds for the calibrated probabilities.
LEAST_QUALITY = 0.3
MOST_TOXIC = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NEW_COLUMNS = (*COUNTS, "base_failed", "p_quality", "p_toxic", "kept")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # all bytes but those that continue a character


def _totals(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets]).astype(np.int64)


def _again(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of row and hash, and whether each equals the one before it."""
    order = np.lexsort((hashes, row))
    same = np.zeros(len(order), bool)
    same[1:] = (np.diff(row[order]) == 0) & (np.diff(hashes[order]) == 0)
    return order, same


def _repeated_words(words: text_arrays.Words) -> np.ndarray:
    """Mark the words in windows found twice or more in their text."""
    windows = text_arrays.Rolling(words.hash).grams(WINDOW)
    row = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    inside = np.flatnonzero(row[: len(windows)] == row[len(row) - len(windows) :]) if len(windows) else np.zeros(0, int)
    order, same = _again(row[inside], windows[inside])
    twice = same.copy()
    twice[:-1] |= same[1:]
    at = inside[order[twice]]
    return text_arrays.covered(len(row), at, at + WINDOW)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: text_arrays.Words) -> np.ndarray:
    """Number of each text's lines that have a word and equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.append(breaks, len(data))[np.searchsorted(breaks, start)]
    end = np.minimum(end, offsets[row + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[filled], end[filled], row[filled]
    order, same = _again(row, text_arrays.of_bytes(data).spans(start, end))
    return np.bincount(row[order[same]], minlength=len(offsets) - 1).astype(np.int64)


def count_columns(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts for every text; a null text has no words."""
    data, offsets = text_arrays.utf8(column)
    words = text_arrays.Words(data, offsets)
    characters = np.concatenate(([0], np.cumsum(_CHARACTER[data])))
    per_word = characters[words.end] - characters[words.start]
    return {
        "n_words": np.diff(words.offsets).astype(np.int64),
        "word_chars": _totals(per_word, words.offsets),
        "n_symbols": _totals(_SYMBOL[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets, words),
        "n_repeat_words": _totals(_repeated_words(words), words.offsets),
    }


def _judged(column: str, models: list[text_model.TextModel]):
    good_enough, harmless = (not model.informed for model in models)  # what no label tells can't be held against a text

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_arrays.slices(batches, column):
            counts = count_columns(batch[column])
            failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > REPEATED_PERCENT * counts["n_words"])
            quality, toxic = text_model.probabilities(batch[column], models)
            kept = ~failed & (good_enough | (quality >= LEAST_QUALITY)) & (harmless | (toxic <= MOST_TOXIC))
            new = [*counts.values(), failed, quality, toxic, kept]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], [*batch.schema.names, *NEW_COLUMNS])

    return step


def judge_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add the counts, the probabilities and the verdict ``kept`` to every document.

    ``labels`` has the id column, ``quality`` and ``toxic`` (0, 1 or null).
    ``base_failed`` marks texts with fewer than 10 words or with more than a
    fifth of their words in repeated 5-word windows.  A null text has no words
    and fails.  Without labels the counts alone decide.  Columns of the new
    names are replaced; repeated rows stay.
    """
    names = [c for c in documents.columns if c not in NEW_COLUMNS or c == text_column]
    carried = [f"column{i}" for i in range(len(names))]
    marks = labels.select(id_column, "quality", "toxic")
    models = text_model.fit_text_models(text_model.labelled_texts(documents, marks, id_column, text_column), ["quality", "toxic"])
    plain = documents.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(names, carried)))
    schema = T.StructType(list(plain.schema.fields))
    for name in NEW_COLUMNS:
        kind = T.LongType() if name in COUNTS else T.DoubleType() if name.startswith("p_") else T.BooleanType()
        schema.add(name, kind)
    judged = plain.mapInArrow(_judged(carried[names.index(text_column)], models), schema)
    return judged.select(*(F.col(n).alias(c) for c, n in zip(names, carried) if c not in NEW_COLUMNS), *NEW_COLUMNS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    judged = judge_quality(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "p_quality", "p_toxic")
