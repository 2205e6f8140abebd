import re
from collections import Counter

from rankflow.llm.substring_dedup import remove_repeated_word_sequences


def expected(rows):
    """Count every 35-word window of every text."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    seen = Counter(tuple(w[s : s + 35]) for _, w in texts for s in range(len(w) - 34))
    out = []
    for i, words in texts:
        gone = set()
        for s in range(len(words) - 34):
            if seen[tuple(words[s : s + 35])] > 1:
                gone.update(range(s, s + 35))
        out.append((-1 if i is None else i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_matches_a_count_of_every_window(frame, prose):
    shared = prose(80).split()
    rows = [(i, f"{prose(30)}\n{' '.join(shared[2 * i : 78 - i])}\t{prose(10)} x") for i in range(18)]
    rows += [(30, rows[3][1]), (30, rows[3][1]), (31, rows[4][1].replace(" ", "  ")), (31, rows[5][1])]
    rows += [(40, "ab " * 100), (41, "ab " * 34), (42, "cd " * 35), (43, None), (44, " \n "), (None, rows[8][1]), (None, prose(4000))]
    words = prose(50)
    rows += [(50, words + " same text twice " + words)]
    got = remove_repeated_word_sequences(frame(rows)).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == expected(rows)


def test_empty_table(frame):
    assert remove_repeated_word_sequences(frame([])).collect() == []
