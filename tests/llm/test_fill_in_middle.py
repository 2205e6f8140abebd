import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankflow.llm.fill_in_middle import RankIndex, fill_in_middle, original_text

TEXTS = [None, "", "a", "é", "日本語 テキスト", "x <S> y", "<P", "<S", "a<M>", "plain words here", "<<P <<S <<M >", "a" * 3000 + "語" * 3000 + "😀b" * 2000]


def _expected(id_, text, seed):
    """One text at a time, by the rules of the docstring."""
    text = text or ""
    digits = hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    ends = ["<P>" + text[:a], "<S>" + text[b:]]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, a, b - a, "".join(ends[:: -1 if form == "spm" else 1]) + "<M>" + text[a:b]


def test_forms_cuts_and_restored_texts(frame, prose):
    texts = dict(enumerate([*TEXTS, *(prose(n) for n in range(1, 60))]))
    rows = fill_in_middle(frame([*texts.items(), (4, texts[4]), (None, "no id")]), seed=7)
    seen = set()
    for row in rows.withColumn("restored", original_text(F.col("form"), F.col("output"))).collect():
        text = texts.get(row.doc_id, "no id")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, text, 7)
        assert row.restored == (text or "")
        seen.add(row.form)
    assert seen == {"plain", "psm", "spm"}


def test_other_columns_stay_and_clashing_ones_are_replaced(frame):
    rows = frame([(1, "some text", "mine", 3.5)], "doc_id long, text string, output string, `a.b` double")
    out = fill_in_middle(rows)
    assert out.columns == ["doc_id", "text", "a.b", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert out.first()["a.b"] == 3.5 and out.first().output != "mine"
    assert fill_in_middle(frame([])).collect() == []


@pytest.mark.parametrize("widths", [[1] * 5000, [3] * 2000, [1] * 900 + [3] * 900 + [2, 4] * 700, list(np.random.default_rng(3).integers(1, 5, 20_000)), []])
def test_every_offset_is_found_by_its_rank(widths):
    offsets = np.cumsum([0, *widths])
    index = RankIndex(offsets)
    assert (index[np.arange(len(offsets))] == offsets).all()
    if len(set(widths)) < 2:
        assert len(index) == 1
