"""Crawl sessions and changes with their first sighting, in one go and as streams that stop and go on."""

import random
from datetime import datetime, timedelta

import pytest
from rankflow.streaming import crawl_feeds

START = datetime(2026, 1, 1)
LINKS = "src long, dst long, seen_at timestamp, loaded_at timestamp"
CHANGES = "change_id long, src long, dst long, op string, changed_at timestamp, arrived_at timestamp"
NODES = "node_id long, url string, host string, first_seen timestamp"


def _append(spark, path, rows, columns):
    spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(path)


def _sessions_by_hand(links, host_of):
    found = []
    for host in set(host_of.values()):
        last = None
        for at, src in sorted((t, s) for s, _, t, _ in links if t and host_of.get(s) == host):
            if last is None or at - last > timedelta(minutes=30):
                found.append([host, at, at, set(), 0])
            found[-1][2], last = at, at
            found[-1][3].add(src)
            found[-1][4] += 1
    return sorted((h, a, b, len(pages), n) for h, a, b, pages, n in found)


def test_each_change_is_final_once(spark, scratch):
    source = random.Random(6)
    at = lambda hours: START + timedelta(hours=hours)
    links, changes = [], []
    for _ in range(300):
        seen = source.randrange(1200)
        links.append((source.choice([1, 1, 1, 2]), source.randrange(3), at(seen), at(seen + source.choice([0, 1, 48, 49]))))
    for i in range(80):
        hour = source.randrange(1200)
        changes.append((i, source.choice([1, 1, 2, 3]), source.randrange(3), source.choice(["add", " Remove "]), at(hour), at(hour + source.choice([0, 48, 49]))))
    links.sort(key=lambda r: r[3])
    changes = sorted(changes + changes[:20], key=lambda r: r[5])
    expected = {}
    for i, src, dst, op, changed, arrived in changes:
        if arrived - changed <= timedelta(days=2):
            seen = [t for s, d, t, loaded in links if (s, d) == (src, dst) and loaded - t <= timedelta(days=2) and changed <= t <= changed + timedelta(days=7)]
            expected[i] = (i, src, dst, op.strip().lower(), changed, min(seen, default=None))
    # the change feed runs behind at first, and ahead later
    steps = [(0, 150, 0, 10), (150, 200, 10, 70), (200, 300, 70, 100)]
    for a, b, c, d in steps:
        _append(spark, f"{scratch}/links", links[a:b], LINKS)
        _append(spark, f"{scratch}/changes", changes[c:d], CHANGES)
        found = crawl_feeds.changes_with_sighting(spark, f"{scratch}/links", f"{scratch}/changes", f"{scratch}/out", files_per_batch=1)
        rows = sorted(map(tuple, found.collect()))
        assert len({r[0] for r in rows}) == len(rows)
    assert rows == sorted(expected.values())
    final = [r.change_id for r in spark.read.parquet(f"{scratch}/out/results").collect()]
    assert 0 < len(final) == len(set(final)) < len(rows)
    late = [r for r in links if r[3] - r[2] > timedelta(days=2)] + [c for c in changes if c[5] - c[4] > timedelta(days=2)]
    assert spark.read.parquet(f"{scratch}/out/late").count() == len(late)
