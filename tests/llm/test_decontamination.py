from rankflow.llm import decontamination
from rankflow.llm.decontamination import benchmark_leaks


def test_finds_exact_and_altered_items_and_nothing_else(spark, frame, prose, monkeypatch):
    items = [(i, prose(n)) for i, n in enumerate((15, 30, 57, 8, 4))] + [(8, None), (9, "")]
    thirty = items[1][1].split()
    altered = [w if i % 6 else "changed" for i, w in enumerate(thirty)]
    too_much = [w if i % 4 else "changed" for i, w in enumerate(thirty)]
    rows = [
        (1, f"{prose(50)} {items[0][1]} {prose(50)}"),
        (2, f"{prose(500)}\n{' '.join(altered).upper()}!! {prose(5)}"),
        (3, " ".join(too_much)),
        (4, items[2][1].replace(" ", ", ")),
        (5, prose(20) + " " + items[3][1]),
        (6, " ".join(items[3][1].split()[:7]) + " end"),
        (7, items[4][1]),
        (8, " ".join(items[2][1].split()[20:32])),
        (9, " ".join(items[2][1].split()[20:29])),
        (10, None), (11, ""), (12, prose(3000)), (None, items[0][1]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {(1, 0, 15, 15, 50, 64), (2, 1, 30, 25, 500, 529), (4, 2, 57, 57, 0, 56), (5, 3, 8, 8, 20, 27), (8, 2, 12, 12, 0, 11), (None, 0, 15, 15, 0, 14), (7, 4, 4, 4, 0, 3)}
    assert {tuple(r) for r in benchmark_leaks(frame(rows), benchmark).collect()} == expected
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 200)  # several passes give the same rows
    assert {tuple(r) for r in benchmark_leaks(frame(rows), benchmark).collect()} == expected
    assert {tuple(r) for r in benchmark_leaks(frame(rows), benchmark, least_words=6).collect()} == expected - {(7, 4, 4, 4, 0, 3)}
    assert benchmark_leaks(frame([]), benchmark).collect() == []
    assert benchmark_leaks(frame(rows), benchmark.limit(0)).collect() == []


def test_scripts_without_spaces_are_compared_by_character(spark, frame):
    item = "春天的河水流过古老的石桥和安静的村庄"
    benchmark = spark.createDataFrame([(1, item), (2, "น้ำในแม่น้ำไหลผ่านสะพาน")], "item_id long, text string")
    rows = [
        (1, f"他写道{item}然后离开"),
        (2, item.replace("古", "新") + "。"),
        (3, "他们昨天在城里买了很多新鲜的水果和蔬菜"),
        (4, "เขาเขียนว่า น้ำในแม่น้ำไหลผ่านสะพาน"),
    ]
    found = {(r.doc_id, r.item_id): (r.n_words, r.n_same, r.first_word) for r in benchmark_leaks(frame(rows), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2)}
    assert found[1, 1] == (len(item), len(item), 3) and found[2, 1] == (len(item), len(item) - 1, 0)


def test_items_of_one_to_five_words_are_found_at_every_place(spark, frame):
    items = ["alpha", "alpha beta", "beta alpha beta", "a b c d", "a b c d e", "gamma alpha"]
    texts = ["Alpha, beta alpha beta!", "a b c d", "x a b c d e", "gamma", "beta"]
    expected = set()
    for d, text in enumerate(texts):
        words = text.lower().replace(",", "").replace("!", "").split()
        for i, item in enumerate(items):
            own = item.split()
            expected |= {(d, i, len(own), len(own), at, at + len(own) - 1) for at in range(len(words)) if words[at : at + len(own)] == own}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {tuple(r) for r in benchmark_leaks(frame(list(enumerate(texts))), benchmark).collect()} == expected
