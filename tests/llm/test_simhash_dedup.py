import random

import xxhash

from rankflow.llm.components import component_roots
from rankflow.llm.simhash_dedup import BKTree, _masks, near_duplicate_groups


def brute_force(rows):
    prints = []
    for i, text in rows:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = list(range(len(prints)))
    for a, (_, x) in enumerate(prints):
        for b, (_, y) in enumerate(prints[:a]):
            if (x ^ y).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, f"{p:016x}", least[g]) for (i, p), g in zip(prints, group)), key=str)


def test_matches_comparing_all_pairs(frame, prose):
    source = random.Random(3)
    rows = [(i, prose(60)) for i in range(15)]
    for i in range(60):
        words = rows[i % 9][1].split()
        words[source.randrange(60)] = "other"
        rows.append((100 - i, " ".join(words)))
    rows += [(200, rows[0][1].upper()), (201, rows[0][1].replace(" ", "\n ")), (202, None), (203, ""), (204, " \t"), (205, "two words"), (206, "two  Words"), (None, rows[12][1]), (300, rows[1][1]), (300, rows[1][1])]
    got = near_duplicate_groups(frame(rows)).collect()
    found = sorted(((r.id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in got), key=str)
    assert found == brute_force(rows)
    assert near_duplicate_groups(frame([])).collect() == []


def test_tree_finds_all_neighbours_and_masks_miss_none():
    source = random.Random(1)
    values = [source.getrandbits(64) for _ in range(40)]
    values += [v ^ 1 << source.randrange(64) ^ 1 << source.randrange(64) for v in values for _ in range(4)]
    values = list(dict.fromkeys(values))
    tree = BKTree()
    for n, value in enumerate(values):
        near = [i for i, v in enumerate(values[:n]) if (v ^ value).bit_count() <= 3]
        assert sorted(tree.add(value, 3)) == near
        assert all(any((values[i] ^ value) & mask == 0 for mask in _masks(3)) for i in near)


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {r.vertex: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 130)} | {201: 200, 202: 200}
