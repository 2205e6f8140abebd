"""Remove passages that an earlier document already holds, by sorted suffixes.

Suffixes are taken where a passage would be recognised: at the anchors of its
windows (see ``text_arrays.anchored_runs``).  Anchors whose first bytes occur
in one document only can't be part of a repeated passage and are left out; to
find them, parts exchange short hashes in order, and no places.
Every part of the table sorts its remaining suffixes and sends them on as
front-coded runs; each range of the suffix order merges its runs with a loser
tree that starts every comparison behind the prefix already known to be equal.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import parts, text_arrays

#: Bytes of a passage that counts as repeated.
WINDOW = 50
#: Bytes whose hash chooses the anchors.
GRAM = 24
#: Bytes of that hash in front of every suffix: they spread the ranges evenly.
HEAD = 4
#: Ends each half of a suffix record; no UTF-8 text holds this byte.
END = b"\xff"
LAST_ID = 2**63 - 1
#: Windows of all places compared at a time, so that a frequent passage needs no more memory.
WINDOWS_AT_ONCE = 300_000

#: Bits of a hash that tell the grams of a range apart; rare mistakes only send a suffix too many.
GRAM_BITS = 28

GRAMS = pa.schema([("part", pa.int32()), ("home", pa.int32()), ("packed", pa.binary())])
SHARED = pa.schema([("part", pa.int32()), ("range", pa.int32()), ("packed", pa.binary())])
RUNS = pa.schema([("part", pa.int32()), ("home", pa.int32()), ("items", pa.binary()), ("places", pa.binary())])
NEW_COLUMNS = ("n_bytes", "n_removed", "n_spans", "kept")


def _anchors(rows: pa.Table) -> dict[str, np.ndarray]:
    """Anchors of the texts of a part, in the order of its rows; ``gram`` hashes the bytes at an anchor."""
    found, done = [], 0
    for batch in text_arrays.slices(rows.combine_chunks().to_batches(), "text"):
        data, offsets = text_arrays.utf8(batch["text"])
        grams = text_arrays.of_bytes(data).grams(GRAM)
        anchor, first, end = text_arrays.anchored_runs(grams, offsets, WINDOW, GRAM)
        row = np.searchsorted(offsets, first, "right") - 1
        found.append({
            # anchors are chosen for a small hash, so it is mixed once more to spread them evenly
            "gram": text_arrays.mixed(grams[anchor]),
            "row": (row + done).astype(np.int32),
            "start": (first - offsets[row]).astype(np.int32),
            "left": (anchor - first).astype(np.uint8),
            "windows": (end - first).astype(np.uint8),
        })
        done += batch.num_rows
    return {name: np.concatenate([x[name] for x in found]) for name in found[0]} if found else {}


def _placed(gram: np.ndarray, count: int) -> np.ndarray:
    """The range of each hash in the upper half, and the bits that tell hashes of one range apart in the lower."""
    range_ = (gram >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    return range_ << np.uint64(32) | gram & np.uint64((1 << GRAM_BITS) - 1)


def _part_grams(count: int):
    """The different grams at the anchors of a part, in order, for each range."""

    def step(documents: pa.Table) -> pa.Table:
        rows = parts.rows_of_part(documents, ["id", "text"])
        found, home = _anchors(rows), documents["part"][0].as_py()
        out = []
        if found and len(found["gram"]):
            place = _placed(found["gram"], count)
            order = np.argsort(place, kind="stable")
            place, ids = place[order], rows["id"].to_numpy()[found["row"][order]]
            first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
            several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
            place = place[first]
            range_ = (place >> np.uint64(32)).astype(np.int32)
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(range_)) + 1, [len(place)]))
            out = [(int(range_[a]), home, parts.pack_arrays(gram=parts.steps(place[a:b].astype(np.uint32)), several=several[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
        return _table(out, GRAMS)

    return step


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema) if rows else schema.empty_table()


def _shared_grams(packed: pa.Table) -> pa.Table:
    """Of the grams in a range those that occur in two documents or more, for each part that has them."""
    found = [parts.unpack_arrays([x]) for x in packed["packed"]]
    grams = [parts.summed(x["gram"]) for x in found]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    first = np.concatenate(([0], np.flatnonzero(np.diff(every[order])) + 1))
    size = np.diff(np.append(first, len(every)))
    # equal ids lie in one part, so two parts always mean two documents
    shared = np.empty(len(every), bool)
    shared[order] = np.repeat((size > 1) | np.logical_or.reduceat(np.concatenate([x["several"] for x in found])[order], first), size)
    own = np.split(shared, np.cumsum([len(x) for x in grams])[:-1])
    range_ = packed["part"][0].as_py()
    return _table([(home.as_py(), range_, parts.pack_arrays(gram=parts.steps(x[keep]))) for home, x, keep in zip(packed["home"], grams, own) if keep.any()], SHARED)


def front_coded(strings: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Length of the prefix that each sorted string shares with the one before it, and the rest."""
    size = np.fromiter(map(len, strings), np.int64, len(strings))
    table = np.zeros((len(strings), size.max() + 1), np.uint8)
    table[np.arange(table.shape[1]) < size[:, None]] = np.frombuffer(b"".join(strings), np.uint8)
    differs = table[1:] != table[:-1]
    shared = np.concatenate(([0], np.where(differs.any(1), differs.argmax(1), size[1:])))
    return shared, [s[n:] for s, n in zip(strings, shared.tolist())]


def decoded(shared: list[int], size: list[int], rest: bytes) -> list[bytes]:
    strings, last, at = [], b"", 0
    for n, more in zip(shared, size):
        last = last[:n] + rest[at : at + more]
        at += more
        strings.append(last)
    return strings


def _sorted_runs(documents: pa.Table, shared: pa.Table, count: int) -> pa.Table:
    """The distinct suffixes of a part at shared grams, as one sorted run for each range."""
    if not shared.num_rows or not documents.num_rows:
        return _table([], RUNS)
    rows = parts.rows_of_part(documents, ["id", "text"])
    ids, found = rows["id"].to_numpy(), _anchors(rows)
    place = _placed(found.pop("gram"), count)
    wanted = np.sort(np.concatenate([np.uint64(range_.as_py() << 32) | parts.summed(parts.unpack_arrays([x])["gram"]) for range_, x in zip(shared["range"], shared["packed"])]))
    own = wanted[np.minimum(np.searchsorted(wanted, place), len(wanted) - 1)] == place
    place, found = place[own], {k: v[own] for k, v in found.items()}
    bounds = np.searchsorted(found["row"], np.arange(len(ids) + 1)).tolist()
    seen: dict[bytes, int] = {}
    item, row, start = [], found["row"], found["start"]
    head = place.astype(">u8").tobytes()
    left_, windows_, start_ = (found[k].tolist() for k in ("left", "windows", "start"))
    for text, first, last in zip(rows["text"], bounds, bounds[1:]):
        if first == last:
            continue
        data = text.as_buffer().to_pybytes()
        for i in range(first, last):
            begin, end = start_[i], start_[i] + windows_[i] + WINDOW - 1
            middle = begin + left_[i]
            key = head[8 * i : 8 * i + 8] + data[middle:end] + END + data[begin:middle] + END
            item.append(seen.setdefault(key, len(seen)))
    keys = sorted(seen)
    rank = np.empty(len(keys), np.int64)
    rank[np.fromiter(map(seen.__getitem__, keys), np.int64, len(keys))] = np.arange(len(keys))
    seen.clear()
    place = rank[np.array(item)]
    by_item = np.argsort(place, kind="stable")
    place, row, start = place[by_item], row[by_item], start[by_item]
    ranges = np.fromiter((int.from_bytes(key[:4]) for key in keys), np.int64, len(keys))
    out = []
    for first in np.concatenate(([0], np.flatnonzero(np.diff(ranges)) + 1)).tolist():
        last = int(np.searchsorted(ranges, ranges[first], "right"))
        shared, rest = front_coded([key[4:] for key in keys[first:last]])
        own = slice(*np.searchsorted(place, (first, last)))
        items = parts.pack_arrays(shared=shared.astype(np.uint8), size=np.fromiter(map(len, rest), np.uint8, len(rest)), rest=np.frombuffer(b"".join(rest), np.uint8))
        places = parts.pack_arrays(item=parts.steps((place[own] - first).astype(np.uint32)), row=row[own], id=ids[row[own]], start=start[own])
        out.append((int(ranges[first]), documents["part"][0].as_py(), items, places))
    return _table(out, RUNS)


def first_difference(a: bytes, b: bytes, at: int) -> int:
    """First place from ``at`` on where two different strings, neither a prefix of the other, differ."""
    step = 8
    while a[at : at + step] == b[at : at + step]:
        at += step
        step *= 2
    while step > 1:
        step //= 2
        if a[at : at + step] == b[at : at + step]:
            at += step
    return at


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of strings, none of which is a prefix of another.

    A run comes with the length of the prefix that each string shares with the
    one before it.  Yields run, place in the run, and the length of the prefix
    shared with the string yielded before; it is the whole length for equal
    strings.  The tree keeps for every waiting string the prefix it shares
    with the last winner: of two strings the one that shares more comes first,
    and only if they share equally much are they compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[bytes | None] = [strings[0] if strings else None for strings, _ in runs] + [None] * (leaves - len(runs))
    place, known = [0] * leaves, [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; the loser's known prefix is then the one shared with the winner."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        p, q = known[a], known[b]
        if p != q:
            return (a, b) if p > q else (b, a)
        if p == len(x) or x[p:] == y[p:]:
            known[b] = len(y)
            return a, b
        p = first_difference(x, y, p)
        if x[p] < y[p]:
            known[b] = p
            return a, b
        known[a] = p
        return b, a

    winners = list(range(leaves))
    level = leaves
    while level > 1:
        level //= 2
        rounds = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        winners = [w for w, _ in rounds]
        losers[level : 2 * level] = [x for _, x in rounds]
    best = winners[0]
    while heads[best] is not None:
        yield best, place[best], known[best]
        strings, shared = runs[best]
        place[best] += 1
        if place[best] < len(strings):
            heads[best], known[best] = strings[place[best]], shared[place[best]]
        else:
            heads[best] = None
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _window_classes(strings: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the different windows inside suffix records that begin with the same gram.

    Returns for each record its first entry, its entries, and the number of
    the window for every entry.  A record alone in its group needs one entry.
    """
    size = np.bincount(group)[group]
    first, count, windows = [], [], array("q")
    seen: dict[bytes, int] = {}
    last, number = -1, 0
    for record, own, alone in zip(strings, group.tolist(), (size == 1).tolist()):
        first.append(len(windows))
        if alone:
            windows.append(number)
            number += 1
        else:
            if own != last:
                seen, last = {}, own
            right, left = record[HEAD:-1].split(END)
            text = left + right
            for i in range(len(text) - WINDOW + 1):
                window = seen.setdefault(text[i : i + WINDOW], number)
                number += window == number
                windows.append(window)
        count.append(len(windows) - first[-1])
    return np.array(first), np.array(count), np.array(windows)


def _repeated_spans(runs: pa.Table) -> pa.Table:
    """Spans covered by windows that a document with a smaller id has too, packed by part."""
    loaded, places, base = [], [], []
    for home, items, where in zip(*(runs[name] for name in ("home", "items", "places"))):
        run, found = parts.unpack_arrays([items]), parts.unpack_arrays([where])
        shared = run["shared"].tolist()
        loaded.append((decoded(shared, run["size"].tolist(), run["rest"].tobytes()), shared))
        places.append(found | {"item": parts.summed(found["item"]).astype(np.int64), "home": np.full(len(found["row"]), home.as_py(), np.int32)})
        base.append(len(shared))
    base = np.concatenate(([0], np.cumsum(base)))
    record = np.empty(base[-1], np.int64)
    strings, group = [], []
    for run, at, shared in merge_runs(loaded):
        string = loaded[run][0][at]
        if not strings or shared < len(string):
            group.append(group[-1] + (shared < HEAD + GRAM) if strings else 0)
            strings.append(string)
        record[base[run] + at] = len(strings) - 1
    loaded.clear()
    first, count, windows = _window_classes(strings, np.array(group))
    length = np.fromiter(map(len, strings), np.int64, len(strings)) - HEAD - 2
    own = record[np.concatenate([p["item"] + b for p, b in zip(places, base)])]
    home, row, ids, start = (np.concatenate([p[k] for p in places]) for k in ("home", "row", "id", "start"))

    earliest = np.full(len(strings), LAST_ID)
    np.minimum.at(earliest, own, ids)
    holder = np.full(windows.max() + 1, LAST_ID)
    np.minimum.at(holder, windows, np.repeat(earliest, count))

    portion = np.cumsum(count[own]) // WINDOWS_AT_ONCE
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(portion)) + 1, [len(own)]))
    found = []
    for first_place, last_place in zip(cuts[:-1], cuts[1:]):
        own_places = np.arange(first_place, last_place)
        instance = np.repeat(own_places, count[own[own_places]])
        offset = text_arrays.ranges(count[own[own_places]])
        hit = holder[windows[first[own[instance]] + offset]] < ids[instance]
        instance, offset = instance[hit], offset[hit]
        joined = np.zeros(len(instance), bool)
        joined[1:] = (np.diff(instance) == 0) & (np.diff(offset) == 1)
        begin = np.flatnonzero(~joined)
        last = np.append(begin[1:], len(instance))[: len(begin)] - 1
        who = instance[begin]
        whole = count[own[who]] == 1  # one entry stands for all windows of the record
        end = np.where(whole, length[own[who]], offset[last] + WINDOW)
        found.append((home[who], row[who], (start[who] + offset[begin]).astype(np.int32), (start[who] + end).astype(np.int32)))
    home, row, start, end = map(np.concatenate, zip(*found))
    return pa.Table.from_batches(parts.packed_rows(home, row=row, start=start, end=end), pa.schema([("part", pa.int32()), ("packed", pa.binary())]))


def _without_spans(names: list[str]):
    """Cut the spans out of the texts of a part."""

    def step(documents: pa.Table, spans: pa.Table) -> pa.Table:
        rows = parts.rows_of_part(documents, ["id", "text"])
        found = parts.unpack_arrays(spans["packed"])
        order = np.argsort(found["row"], kind="stable") if found else np.zeros(0, int)
        found = {k: v[order] for k, v in found.items()}
        out = []
        done = 0
        for batch in text_arrays.slices(rows.combine_chunks().to_batches(), "text"):
            data, offsets = text_arrays.utf8(batch["text"])
            removed = np.zeros(len(data), bool)
            if found:
                own = slice(*np.searchsorted(found["row"], (done, done + batch.num_rows)))
                at = offsets[found["row"][own] - done]
                removed = text_arrays.covered(len(data), at + found["start"][own], at + found["end"][own])
            done += batch.num_rows
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = removed[offsets[:-1][offsets[:-1] < len(data)]]
            total = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])
            n_removed = total(removed)
            kept_at = np.concatenate(([0], np.cumsum(np.diff(offsets) - n_removed)))
            kept = data[~removed].tobytes()
            out.append(pa.table({
                **{name: batch[name] for name in names},
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed.astype(np.int64),
                "n_spans": total(begins).astype(np.int64),
                "kept": pa.array([kept[a:b] for a, b in zip(kept_at[:-1], kept_at[1:])], pa.binary()),
            }))
        return pa.concat_tables(out)

    return step


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that an earlier document has too.

    Earlier means a smaller id.  Passages never span documents, and are judged
    on the input, not on what is left of it.  All columns of the input stay;
    new ones are ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the remaining bytes), which replace columns of these
    names.  A null text counts as empty.  Rows with equal ids, or without one,
    count as one document each time: they remove nothing from each other, and
    those without an id come after all others.  An empty table gives an empty
    result.
    """
    spark = documents.sparkSession
    count = parts.part_count(spark)
    others = [c for c in documents.columns if c not in NEW_COLUMNS]
    carried = [f"column{i}" for i in range(len(others))]
    id_ = F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID))
    texts = documents.select(id_.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *(F.col(f"`{c}`").alias(n) for c, n in zip(others, carried) if c != text_column))
    names = [n for n in texts.columns if n.startswith("column")]
    packed = parts.to_parts(texts, "id", count)

    grams = packed.groupBy("part").applyInArrow(_part_grams(count), "part int, home int, packed binary")
    shared = grams.groupBy("part").applyInArrow(_shared_grams, "part int, range int, packed binary")
    runs = parts.join_parts(packed, shared, lambda own, found: _sorted_runs(own, found, count), "part int, home int, items binary, places binary")
    spans = runs.groupBy("part").applyInArrow(_repeated_spans, parts.PACKED)
    types = {n: documents.schema[c].dataType for c, n in zip(others, carried)}
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in [*names, "text"]])
    for name, kind in zip(NEW_COLUMNS, (T.LongType(), T.LongType(), T.LongType(), T.BinaryType())):
        schema.add(name, kind)
    result = parts.join_parts(packed, spans, _without_spans([*names, "text"]), schema)
    back = {n: c for c, n in zip(others, carried)}
    return result.select(*(F.col("text" if c == text_column else n).alias(c) for n, c in back.items()), *NEW_COLUMNS)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after removing passages that an earlier one has."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
