"""Discovery times, link periods and crawl priorities against plain computations."""

import math
import random
from datetime import datetime, timedelta

import pytest

from rankflow.plans.crawls import discovery_times, link_periods, revisit_priorities

START = datetime(2026, 1, 1)
LINKS = "src long, dst long, seen_at timestamp, loaded_at timestamp"
CHANGES = "change_id long, src long, dst long, op string, changed_at timestamp, arrived_at timestamp"


def _at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def test_discovery_times(spark):
    source = random.Random(2)
    rows = [(source.randrange(1, 40), source.randrange(1, 40), source.randrange(60)) for _ in range(70)]
    rows += [(50, v, 30) for v in range(1, 40, 3)] + [(60, 61, 5), (61, 62, 4), (61, 62, 5), (62, 63, 3), (0, 64, 1), (65, 0, 1), (66, 66, 1), (67, 68, None)]
    got = {r.id: (r.start, r.found_at) for r in discovery_times(spark.createDataFrame([(a, b, _at(t), None) for a, b, t in rows], LINKS)).collect()}
    used = [(a, b, t) for a, b, t in rows if a and b and a != b and t is not None]
    pages, linked = {v for a, b, _ in used for v in (a, b)}, {b for _, b, _ in used}
    known = {v: -1 for v in pages - linked}
    for _ in pages:
        for a, b, t in used:
            if a in known and t >= known[a] and b in linked:
                known[b] = min(t, known.get(b, t))
    assert got == {v: (v not in linked, _at(known.get(v)) if v in linked else None) for v in pages}


def test_link_periods(spark):
    links = [(1, 2, 5), (1, 2, 3), (1, 3, None), (1, 4, 9), (1, 5, 2), (1, 6, 4), (None, 1, 1)]
    changes = [
        (1, 1, 2, "remove", 6), (2, 1, 2, "ADD ", 8), (3, 1, 2, "add", 9), (3, 1, 2, "add", 9), (4, 1, 3, "remove", 7), (5, 1, 4, "remove", 9),
        (6, 1, 5, "add", 4), (7, 1, 6, "remove", 5), (8, 1, 6, "add", 5), (9, 1, 7, "add", 1), (10, 1, 7, "remove", 2), (11, 1, 8, "drop", 1), (12, 1, 9, "remove", 1),
    ]
    got = link_periods(
        spark.createDataFrame([(a, b, _at(t), START) for a, b, t in links], LINKS), spark.createDataFrame([(*c[:4], _at(c[4]), START) for c in changes], CHANGES)
    )
    expected = {(2, 3, 6), (2, 8, None), (3, None, 7), (5, 2, None), (6, 4, None), (7, 1, 2)}
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((1, b, _at(x), _at(y))) for b, x, y in expected)


def test_priorities(spark):
    links = spark.createDataFrame([(1, 2, _at(0), _at(24)), (1, 3, _at(48), _at(240)), (2, 1, None, _at(1))], LINKS)
    changes = spark.createDataFrame([(1, 1, 2, "add", _at(0), _at(1)), (1, 1, 2, "add", _at(0), _at(1)), (2, 1, 9, "remove", _at(5), _at(6)), (3, 2, 1, "?", _at(1), _at(1))], CHANGES)
    ranks = spark.createDataFrame([(1, 0.5), (2, 0.3), (3, 0.2)], "id long, rank double")
    got = {r.id: r for r in revisit_priorities(links, changes, ranks).collect()}
    assert got[1].stale == pytest.approx(1 - math.exp(-3 / 10 * 8)) and got[1].last_crawl == _at(48)
    assert got[1].priority == pytest.approx(0.5 * got[1].stale)
    assert (got[2].stale, got[2].priority, got[3].priority) == (1.0, 0.3, 0.2)
