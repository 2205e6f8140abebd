import hashlib
from itertools import groupby

import pyarrow as pa

from rankflow.llm import parts, suffix_dedup
from rankflow.llm.suffix_dedup import LAST_ID, merge_runs, front_coded, remove_repeated_passages


def expected(rows):
    """Judge every 50-byte string of every text, one by one."""
    first = {}
    data = [(LAST_ID if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for s in range(len(text) - 49):
            w = text[s : s + 50]
            first[w] = min(first.get(w, LAST_ID), i)
    out = []
    for i, text in data:
        gone = [False] * len(text)
        for s in range(len(text) - 49):
            if first[text[s : s + 50]] < i:
                gone[s : s + 50] = [True] * 50
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), sum(1 for g, _ in groupby(gone) if g), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_matches_a_search_for_every_string(frame, prose, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_AT_ONCE", 50)
    shared, short = prose(40), prose(5)
    rows = [(i, prose(30) + " " + shared[i % 7 : 200 - 3 * i] + " " + prose(20) + short) for i in range(20)]
    rows += [(30, rows[3][1]), (31, rows[3][1]), (32, rows[3][1][:70] + "é" + rows[3][1][71:])]
    rows += [(40, "ab " * 100), (41, "ab " * 60), (42, "a" * 200), (43, "a" * 49), (44, "a" * 50), (45, None), (46, ""), (47, prose(9000))]
    rows += [(48, rows[-1][1][5000:5600]), (None, shared), (None, shared), (5, shared), (5, rows[7][1])]
    got = remove_repeated_passages(frame(rows)).collect()
    found = sorted((LAST_ID if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got)
    assert found == expected(rows)


def test_keeps_other_columns_and_empty_tables(spark, frame):
    rows = spark.createDataFrame([(1, "x" * 60, 7, None)], "doc_id long, text string, n_removed int, `odd name` string")
    got = remove_repeated_passages(rows)
    assert got.columns == ["doc_id", "text", "odd name", "n_bytes", "n_removed", "n_spans", "kept"]
    assert got.collect()[0].n_removed == 0
    assert remove_repeated_passages(frame([])).collect() == []


def test_merge_of_runs_is_sorted_and_reports_shared_prefixes():
    runs = [[b"aab!", b"abc!", b"b!"], [], [b"abc!", b"abd!"], [b"aa!"], [b"abc!", b"c!"]]
    loaded = [(r, front_coded(r)[0].tolist() if r else []) for r in runs]
    merged = [(loaded[run][0][at], shared) for run, at, shared in merge_runs(loaded)]
    assert [s for s, _ in merged] == sorted(s for r in runs for s in r)
    for (a, _), (b, shared) in zip(merged, merged[1:]):
        assert a[:shared] == b[:shared] and (a == b or a[shared] != b[shared])


def test_parts_exchange_short_hashes_spread_evenly(prose):
    rows = pa.table({"id": pa.array(range(40), pa.int64()), "text": [prose(400) for _ in range(40)]})
    documents = pa.table({"part": pa.array([3], pa.int32()), "packed": [parts.pack_table(rows)]})
    sent = suffix_dedup._part_grams(16)(documents)
    sizes = [len(parts.unpack_arrays([x])["gram"]) for x in sent["packed"]]
    assert len(sizes) == 16 and max(sizes) < 1.5 * sum(sizes) / 16
    assert sum(len(x.as_py()) for x in sent["packed"]) < 5 * sum(sizes)
