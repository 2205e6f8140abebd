"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    exact = tuple(repr(x) for x in row if not isinstance(x, float))
    rough = tuple("%.6e" % x for x in row if isinstance(x, float) and not math.isnan(x))
    return exact + rough


def assert_same_rows(spark_rows, duck_rows):
    got = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"{a} != {b}"
