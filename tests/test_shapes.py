"""shape_paths against a plain-Python computation over the same rows."""

import math
import re

import pyarrow.parquet as pq
import pytest
from helpers import data_dir

from feedloom.plans import analytics

DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
INT = re.compile(r"-?[0-9]+")


def _dec(v):
    return float(v) if v is not None and DEC.fullmatch(v) else None


def _int(v):
    if v is None or not INT.fullmatch(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def expected(folder):
    rows = pq.read_table(f"{folder}/shapes.parquet").to_pylist()
    seen = set()
    shapes = {}
    for r in rows:
        sid = r["shape_id"] if r["shape_id"] != "" else None
        lat, lon, seq = _dec(r["shape_pt_lat"]), _dec(r["shape_pt_lon"]), _int(r["shape_pt_sequence"])
        dist = _dec(r["shape_dist_traveled"])
        if lat is None or lon is None or seq is None:
            continue
        key = (sid, lat, lon, seq, dist)
        if key in seen:
            continue
        seen.add(key)
        shapes.setdefault(sid, []).append((seq, lat, lon))
    out = {}
    for sid, pts in shapes.items():
        pts.sort()
        path = [(lat, lon) for _, lat, lon in pts]
        out[sid] = (len(path), path, sum(_hav(a, b) for a, b in zip(path, path[1:])))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shape_paths(spark, folder):
    d = data_dir(folder)
    want = expected(d)
    got = {r.shape_id: r for r in analytics.shape_paths(spark, d).collect()}
    assert set(got) == set(want)
    for sid, (n, path, length) in want.items():
        r = got[sid]
        assert r.points == n
        assert [(p.lat, p.lon) for p in r.path] == path
        assert math.isclose(r.length_km, length, rel_tol=1e-9, abs_tol=1e-12)
