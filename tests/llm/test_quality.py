import re
from collections import Counter

import pytest

from rankflow.llm.quality_rules import COUNTS, judge_quality
from rankflow.llm.site_quality import judge_with_sites


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture()
def corpus(spark, prose):
    """Good, shouting and abusive texts, made up for the test, with labels for every other one."""
    rows = []
    for i in range(2400):
        text = prose(60)
        if i % 3 == 1:
            text = " ".join(w.upper() + "!!" for w in text.split())
        elif i % 3 == 2:
            text = text.replace(text.split()[20], "scoundrel", 1)
        rows.append((i, text, f"site{i % 4}", "a"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(0, 2400, 2)], "doc_id long, quality int, toxic int")
    return documents, labels


def test_counts_and_base_rule_match_plain_python(frame, prose, corpus):
    line = prose(6)
    texts = [None, "", " \n\t", "one", prose(9), prose(10), f"{line}\n{line}\n\n{line} \n{line}", prose(12) + " # *$ <é>|", "a b c d e " * 9, "x\r\ny\r\nx\r\n", f"{line}\n" * 3 + prose(300), prose(4000)]
    rows = {i: t for i, t in enumerate(texts)}
    found = judge_quality(frame(list(rows.items())), corpus[1]).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = counts(rows[row.doc_id])
        assert tuple(row[c] for c in COUNTS) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.kept and row.base_failed)
    assert judge_quality(frame([]), corpus[1]).collect() == []


def test_verdicts_on_texts_without_labels(corpus):
    documents, labels = corpus
    kept = {r.doc_id: r.kept for r in judge_quality(documents, labels).collect()}
    right = [kept[i] == (i % 3 == 0) for i in range(1, 2400, 2)]
    assert sum(right) >= 0.97 * len(right)


def test_sites_shift_the_odds_of_their_documents(corpus, spark):
    documents, labels = corpus
    judged = judge_with_sites(documents, labels, "source", "part").collect()
    assert len(judged) == 2400
    right = [r.kept == (r.id % 3 == 0) for r in judged if r.id % 2]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 < r.p_section < 1 and min(r.p_text, r.p_good) > 0 for r in judged)
    odd = spark.createDataFrame([(None, None, None, None), (1, "word", None, "x"), (1, "word", None, "x")], documents.schema)
    assert len(judge_with_sites(odd, labels, "source", "part").collect()) == 3
    assert judge_with_sites(documents.limit(0), labels, "source", "part").collect() == []
