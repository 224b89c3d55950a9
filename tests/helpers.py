"""Shared helpers for tests: a second engine and multiset comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

FEED = ("agency", "calendar", "calendar_dates", "fare_attributes", "fare_rules", "feed_info",
        "routes", "shapes", "stop_times", "stops", "trips")
CORPUS = ("documents", "labels", "pages", "benchmark")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in FEED + CORPUS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={sum(a.values())} ref={sum(b.values())} only_spark={only_a} only_ref={only_b}"
