import math
import random

import pytest

from rankflow.llm import hard_negatives
from rankflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows, is_anchor, positives=5, negatives=5):
    """All pairs, one anchor at a time."""
    usable = {}
    for id_, vector, label in rows:
        if id_ is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[id_] = min(row, usable.get(id_, row))
    found = set()
    for a, (label, vector) in usable.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, (kind, other) in usable.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [(i, -s) for s, i, kind in scores if kind != label and 80 * -p <= 100 * -s <= 100 * -p][:negatives]
            found |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near, 1)}
    return found


def _vectors(count, seed=1, width=6):
    source = random.Random(seed)
    centres = [[source.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    return [(i, [x + source.gauss(0, 0.2) for x in source.choice(centres)], source.randrange(4)) for i in range(count)]


def _mined(spark, rows, is_anchor="vec_id % 10 = 0"):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), is_anchor).collect()
    assert len(set(found)) == len(found)
    return set(map(tuple, found))


def _single(rows):
    """Components as 32-bit floats hold them."""
    import numpy as np

    return [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


@pytest.mark.parametrize("block", [40, 1 << 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rows = _single(_vectors(700))
    assert _mined(spark, rows) == _expected(rows, lambda i: i % 10 == 0)


def test_a_third_of_copies_and_odd_rows(spark):
    rows = _vectors(400, 2) + [(1000 + i, [0.5, 0.5, 0.0, 0.0, 0.0, 0.1], i % 2) for i in range(1300)]
    rows += [(None, [1.0] * 6, 1), (3000, None, 1), (3010, [1.0, None], 1), (3020, [math.nan] * 6, 1), (3030, [math.inf] * 6, 0), (3040, [1.0] * 6, None)]
    rows += [(3050, [0.7], 1), (3060, [], 0), (3070, [0.0] * 6, 1), *rows[:20], (10, [0.1] * 6, 0)]
    rows = _single(rows)
    assert _mined(spark, rows) == _expected(rows, lambda i: i % 10 == 0)


def test_small_tables(spark):
    assert _mined(spark, []) == set()
    assert _mined(spark, [(0, [0.0, 0.0], 1), (1, [0.0, 0.0], 1), (2, [0.0, 0.0], 2)]) == {(0, 1, 1, 2, 0, 0)}
    assert _mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == set()  # no anchor
    assert _mined(spark, [(0, [1.0], 1), (1, [-1.0], 1), (2, [-1.0], 2)]) == set()  # negative scores have no window


def test_siblings_are_left_out():
    """Far clusters never reach the leaves of a tree."""
    import numpy as np

    from rankflow.llm.hyperplane_tree import HyperplaneTree, Space, Windows

    source = np.random.default_rng(1)
    vectors = np.rint(np.concatenate([source.normal(0, 2, (1000, 8)) + 100 * np.eye(8)[i] for i in range(8)]))
    tree = HyperplaneTree(Space(np.sqrt((vectors**2).sum(1).max())), vectors, np.zeros(8000, int), np.arange(8000))
    seen = []
    windows = Windows(np.zeros(1, int), np.array([9000.0]), np.array([np.inf]), 1, 5)
    real = windows.add
    windows.add = lambda a, p, r: (seen.extend(r), real(a, p, r))
    tree.search(vectors[:1], np.zeros(1, int), np.zeros(1, int), windows, True)
    product = vectors @ vectors[0]
    best = sorted(range(1, 8000), key=lambda i: (-product[i], i))[:5]
    assert sorted(windows.best()[2].tolist()) == sorted(best) and max(seen) < 1000
