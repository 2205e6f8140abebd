"""Judge addresses by host and path rules with a range join.

A host's labels in reverse order, ``net.example.www.``, begin with the key of
every domain above it, so a rule covers one interval of the sorted keys.
Addresses and rules are dealt into ranges of that order; in each, one sweep
keeps a stack of the nested rules that are active at the current key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm import parts

#: Rules that apply where a user names none: host, path, verdict.
DEFAULT_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Verdict for addresses that no rule fits.
NO_RULE = "allow"
#: Keys sampled for each range, to choose its bounds.
SAMPLE_PER_RANGE = 50

NEW_COLUMNS = ("host", "path", "rule", "verdict")
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot; begins with the keys of all domains above."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _placed(bounds: list[str]):
    """Number the range of each row; rows with an end key go to all ranges up to it."""
    limits = np.array([b.encode() for b in bounds], object)

    def place(keys: pa.Array) -> np.ndarray:
        return np.searchsorted(limits, np.array(keys.cast(pa.binary()).to_pylist(), object), "right") if len(keys) else np.zeros(0, int)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = place(batch["key"])
            last = place(batch["last_key"]) if "last_key" in batch.schema.names else first
            own = np.repeat(np.arange(len(first)), last - first + 1)
            range_ = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]) if len(first) else first
            rows = batch.take(pa.array(own))
            yield pa.RecordBatch.from_arrays([pa.array(range_, pa.int32()), *rows.columns], ["range", *batch.schema.names])

    return step


def _with_range(rows: DataFrame, bounds: list[str]) -> DataFrame:
    return rows.mapInArrow(_placed(bounds), T.StructType([T.StructField("range", T.IntegerType()), *rows.schema]))


def sweep(keys: list[str], paths: list[str], rules: list[tuple[str, str, str, str]]) -> Iterator[tuple[str | None, str]]:
    """Rule and verdict for every address; addresses and rules (key, path, name, verdict) come sorted by key."""
    active: list[tuple[str, str, str, str]] = []
    waiting = 0
    for key, path in zip(keys, paths):
        while waiting < len(rules) and rules[waiting][0] <= key:
            rule = rules[waiting]
            while active and not rule[0].startswith(active[-1][0]):
                active.pop()
            active.append(rule)
            waiting += 1
        while active and not key.startswith(active[-1][0]):
            active.pop()
        fitting = [rule for rule in active if path.startswith(rule[1])]
        best = max(fitting, key=lambda rule: (len(rule[2]), len(rule[0])), default=(None, None, None, NO_RULE))
        yield best[2], best[3]


def _judged(names: list[str]):
    def step(addresses: pa.Table, rules: pa.Table) -> pa.Table:
        order = sorted(range(addresses.num_rows), key=addresses["key"].to_pylist().__getitem__)
        rows = addresses.take(pa.array(order, pa.int64()))
        sorted_rules = sorted(set(zip(*(rules[name].to_pylist() for name in ("key", "path", "name", "verdict")))))
        found = list(sweep(rows["key"].to_pylist(), rows["path"].to_pylist(), sorted_rules))
        return pa.table({
            **{name: rows[name] for name in names},
            "rule": pa.array([rule for rule, _ in found], pa.string()),
            "verdict": pa.array([verdict for _, verdict in found], pa.string()),
        })

    return step


def judge_addresses(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add host, path, the deciding rule and its verdict to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains if the address's path begins with the rule's; the longest
    fitting rule decides, and without one the verdict is ``allow`` and the rule
    null.  A null address, or one without ``://``, has an empty host and path.
    Columns of the new names are replaced; repeated rows stay.
    """
    spark = pages.sparkSession
    names = [c for c in pages.columns if c not in NEW_COLUMNS or c == url_column]
    carried = [f"column{i}" for i in range(len(names))]
    url = F.col(f"`{url_column}`")
    addresses = pages.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(names, carried)), host_of(url).alias("host"), path_of(url).alias("path"))
    # the path behind the host's key deals out the pages of one host, too
    addresses = addresses.withColumn("key", F.concat(host_key(F.col("host")), F.lit(" "), "path"))
    count = parts.part_count(spark)
    sample = addresses.select("key").orderBy(F.xxhash64("key", *carried[:1])).limit(SAMPLE_PER_RANGE * count).toArrow()["key"].to_pylist()
    sample.sort(key=str.encode)
    bounds = [sample[len(sample) * i // count] for i in range(1, count)] if sample else []
    key = host_key(F.lower("host"))
    intervals = rules.where("host is not null and path is not null").select(
        key.alias("key"), F.concat(key, F.lit("\U0010ffff")).alias("last_key"), "path", F.concat("host", "path").alias("name"), "verdict"
    )
    kept = [*carried, "host", "path"]
    schema = T.StructType([addresses.schema[n] for n in kept]).add("rule", "string").add("verdict", "string")
    judged = _with_range(addresses, bounds).groupBy("range").cogroup(_with_range(intervals, bounds).groupBy("range")).applyInArrow(_judged(kept), schema)
    return judged.select(*(F.col(n).alias(c) for c, n in zip(names, carried) if c not in NEW_COLUMNS), *NEW_COLUMNS)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages, rules).select("page_id", *NEW_COLUMNS)
