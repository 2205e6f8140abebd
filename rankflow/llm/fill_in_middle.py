"""Training texts for filling gaps: the middle of a text moves behind its two ends.

A text is cut at two of its characters, whose places in the UTF-8 bytes depend
on all characters before them.  ``RankIndex`` leads from the number of a
character to its byte: straight lines predict the place, and a stored
correction of one byte makes it exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import text_arrays
from rankflow.llm.batch_columns import add_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Chooses the cuts and forms, together with a document's id.
SEED = 1
#: Percentage of texts that stay as they are, and of the others the percentage that begin with their suffix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

ADDED = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.BinaryType()}


class RankIndex:
    """The ascending ``offsets`` by their rank, as lines that miss none by more than ``ERROR``, and what each is missed by."""

    ERROR = 127

    def __init__(self, offsets: np.ndarray):
        self._misses = np.zeros(len(offsets), np.int8)
        first, last, fitted = np.zeros(1, np.int64), np.array([len(offsets) - 1]), []
        while len(first):
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            size = last - first + 1
            line, step = np.repeat(np.arange(len(first)), size), text_arrays.ranges(size)
            rank = first[line] + step
            miss = offsets[rank] - self._on_line(offsets[first[line]], slope[line], step)
            wide = np.zeros(len(first), bool)
            wide[line[np.abs(miss) > self.ERROR]] = True
            exact = ~wide[line]
            self._misses[rank[exact]] = miss[exact]
            fitted.append((first[~wide], offsets[first[~wide]], slope[~wide]))
            half = (first[wide] + last[wide]) // 2
            first, last = np.concatenate((first[wide], half + 1)), np.concatenate((half, last[wide]))
        start, base, slope = (np.concatenate(x) for x in zip(*fitted))
        order = np.argsort(start)
        self._start, self._base, self._slope = start[order], base[order], slope[order]

    @staticmethod
    def _on_line(base: np.ndarray, slope: np.ndarray, step: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * step).astype(np.int64)

    def __len__(self) -> int:
        """Number of lines."""
        return len(self._start)

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self._start, rank, "right") - 1
        return self._on_line(self._base[line], self._slope[line], rank - self._start[line]) + self._misses[rank]


def _rearranged(plain_share: int, suffix_first_share: int):
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def compute(columns: list[pa.Array]) -> list[pa.Array]:
        data, offsets = text_arrays.utf8(columns[0])
        one, two, plain_draw, form_draw = (x.to_numpy() for x in columns[1:])
        boundaries = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        index = RankIndex(boundaries)
        first = np.searchsorted(boundaries, offsets)
        n = np.diff(first)
        low, high = np.minimum(one % (n + 1), two % (n + 1)), np.maximum(one % (n + 1), two % (n + 1))
        cuts = zip(offsets[:-1].tolist(), index[first[:-1] + low].tolist(), index[first[:-1] + high].tolist(), offsets[1:].tolist())
        content, output = data.tobytes(), []
        plain = (n == 0) | (plain_draw % 100 >= 100 - plain_share)
        suffix_first = form_draw % 100 < suffix_first_share
        for i, (start, left, right, end) in enumerate(cuts):
            text = content[start:end]
            plain[i] |= any(mark in text for mark in marks)
            if plain[i]:
                output.append(text)
                continue
            ends = [marks[0] + content[start:left], marks[1] + content[right:end]]
            output.append(b"".join([*(reversed(ends) if suffix_first[i] else ends), marks[2], content[left:right]]))
        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
        return [pa.array(n), pa.array(form, pa.string()), pa.array(low, mask=plain), pa.array(high - low, mask=plain), pa.array(output, pa.binary())]

    return compute


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, plain_share: int = PLAIN_SHARE, suffix_first_share: int = SUFFIX_FIRST_SHARE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rearrange every text into prefix, suffix and middle, each behind its mark.

    Adds ``n`` (characters of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix first),
    ``spm`` (suffix first) or ``plain``: the text as it is, without lengths.
    Texts that are empty or hold a mark themselves stay plain.  Cuts and forms
    follow from the seed and the id alone, so repeated rows get equal ones.  A
    null text counts as empty, and a null id as an empty one.  Columns with
    the names of added ones are replaced; an empty table gives an empty one.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(draws, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = add_columns(documents, [F.col(f"`{text_column}`"), *numbers], ADDED, _rearranged(plain_share, suffix_first_share))
    return rows.withColumn("output", F.col("output").cast("string"))


def original_text(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    ends, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def joined(second: str, prefix: int, suffix: int) -> Column:
        parts = [F.substring(F.substring_index(ends, second, 1), len(PREFIX) + 1, 2**31 - 1), F.substring_index(ends, second, -1)]
        return F.concat(parts[prefix], middle, parts[suffix])

    return F.when(form == "psm", joined(SUFFIX, 0, 1)).when(form == "spm", joined(PREFIX, 1, 0)).otherwise(output)


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of every document's training text, and of the text restored from it."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    restored = original_text(F.col("form"), F.col("output"))
    return fill_in_middle(documents).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
