"""Feeds as folders of comma-separated files: exact round trip and structure checks."""

import os

import pyarrow.parquet as pq
from helpers import FEED, as_multiset, data_dir

from feedloom.sources.feed import read_text_feed, table_files, text_feed_problems


def _field(v: str) -> str:
    if any(ch in v for ch in ',"\r\n'):
        return '"' + v.replace('"', '""') + '"'
    return v


def _write_txt(path: str, columns, rows) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(_field(c) for c in columns) + "\n")
        for r in rows:
            values = list(r)
            while values and values[-1] is None:
                values.pop()  # a short row: the file simply ends the line early
            f.write(",".join(_field(v) for v in values) + "\n")


def test_round_trip_through_text_files(spark, tmp_path):
    src = data_dir("sf0.001")
    folder = tmp_path / "feed"
    folder.mkdir()
    expected = {}
    for t in FEED:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        rows = [tuple(r.values()) for r in table.to_pylist()]
        _write_txt(str(folder / f"{t}.txt"), table.column_names, rows)
        expected[t] = (table.column_names, rows)
    got = read_text_feed(spark, str(folder))
    assert set(got) == set(FEED)
    for t, (cols, rows) in expected.items():
        assert got[t].columns == cols
        assert as_multiset(got[t].collect()) == as_multiset(rows), t


def test_odd_files(spark, tmp_path):
    folder = tmp_path / "odd"
    folder.mkdir()
    # Made-up feed files covering awkward layouts.
    (folder / "stops.txt").write_bytes(
        b'\xef\xbb\xbfstop_id,stop_name,stop_lat\r\n1,"Main St, North",42.5\r\n2,Short\r\n\r\n3,Long,1,extra\r\n4,,\r\n'
    )
    (folder / "fare_rules.txt").write_bytes(b"")
    for name in ("stops.txt.bak", "STOPS.TXT", "readme.html"):
        (folder / name).write_bytes(b"stop_id\n9\n")
    assert set(table_files(spark, str(folder))) == {"stops", "fare_rules"}
    stops = read_text_feed(spark, str(folder))["stops"]
    assert stops.columns == ["stop_id", "stop_name", "stop_lat"]
    rows = {r.stop_id: tuple(r) for r in stops.collect()}
    assert rows["1"] == ("1", "Main St, North", "42.5")
    assert rows["2"] == ("2", "Short", None)
    assert rows["4"] == ("4", "", "")
    problems = sorted(tuple(r) for r in text_feed_problems(spark, str(folder)).collect())
    assert problems == [("fare_rules", "empty_file", None), ("stops", "malformed_row", "2,Short"), ("stops", "malformed_row", "3,Long,1,extra")]


def test_load_from_text_files(spark, tmp_path):
    from feedloom.plans import load

    src = data_dir("sf0.001")
    folder = tmp_path / "feed"
    folder.mkdir()
    for t in FEED:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        _write_txt(str(folder / f"{t}.txt"), table.column_names, [tuple(r.values()) for r in table.to_pylist()])
    from_text = {r.table: (r.published, r.quarantined) for r in load.load_text_feed(spark, str(folder), database="text_load").collect()}
    from_parquet = {r.table: (r.published, r.quarantined) for r in load.load_feed(spark, src, database="parquet_load").collect()}
    assert from_text == from_parquet
    a = sorted(r.id for r in spark.table("text_load.stop_times").collect())
    b = sorted(r.id for r in spark.table("parquet_load.stop_times").collect())
    assert a == b
