"""Typing, views, export and loading on small hand-built feeds."""

import datetime as dt

import pytest
from feeds import MINI, write_feed
from helpers import data_dir

from feedloom.plans import export, load, tables
from feedloom.specs import TABLES


@pytest.fixture(scope="module")
def mini(tmp_path_factory):
    return write_feed(str(tmp_path_factory.mktemp("mini")), MINI, fill=False)


def test_route_to_stop_golden(spark, mini):
    got = sorted(tables.route_to_stop(spark, mini).collect(), key=lambda r: (r.route_id, r.stop_id, str(r.direction_id)))
    assert [tuple(r) for r in got] == [
        ("1230", "1", "23", 0, 10),
        (None, "1", "23", None, 4),
        ("130", "1", "3", 0, 3),
        ("1230", "12", "3", 0, 1),
    ]


def test_stop_times_by_stop_golden(spark, mini):
    rows = tables.stop_times_by_stop(spark, mini).collect()
    got = sorted((r.trip_id, r.arrival_time if r.arrival_time is not None else -1, r.stop_id, r.end_date, r.route_id) for r in rows)
    assert got == sorted(
        [
            ("T1", 28800, "23", dt.date(2024, 6, 30), "1"),
            ("T1", 29400, "3", dt.date(2024, 6, 30), "1"),
            ("T2", 90600, "23", dt.date(2024, 6, 30), "1"),
            ("T2", 90600, "23", dt.date(2024, 6, 30), "1"),
            ("T2", -1, "77", dt.date(2024, 6, 30), "1"),
            ("T3", 32400, "3", dt.date(2024, 3, 31), "12"),
            ("T3", 32400, "3", dt.date(2024, 7, 1), "12"),
        ]
    )
    assert len({r.id for r in rows}) == 6


def test_service_calls_multiplicity(spark, mini):
    assert tables.service_calls(spark, mini).count() == 12


def test_export_golden_text(spark, mini, tmp_path):
    raw = {t: spark.read.parquet(f"{mini}/{t}.parquet") for t in ("stops", "calendar")}
    got = {r.table: r for r in export.export_tables(spark, raw, str(tmp_path / "sql")).collect()}
    assert got["stops"].text == (
        "USE transit;TRUNCATE TABLE stops;INSERT INTO stops (id,stop_name,stop_lat,stop_lon) VALUES "
        "('23','O''Hara Square','42.5','-84.5'),('3','Depot','42.25','-84.75'),('9','Unserved',NULL,NULL);"
    )
    assert "VALUES ('WK',1,1,1,1,1,0,0,'2024-01-01','2024-06-30')," in got["calendar"].text
    assert got["stops"].rows == 3


EDGE = {
    "calendar": (
        ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "start_date", "end_date"],
        [
            ("S1", "0", "1", "true", "FALSE", "2", "", "20170231", "20171301"),
            ("S2", "1", "1", "1", "1", "1", "1", "20170100", "soon"),
        ],
    ),
    "stop_times": (
        ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign"],
        [
            ("T1", "8:00:00", "25:10:00", " 1", "1.5", "ends with \\"),
            ("T1", "8:00", " 08:00:00 ", "1", "-3", " "),
            ("T1", "100:00:00", "25:61:00", "1", "x", "NULL"),
        ],
    ),
    "routes": (["route_id", "route_type", "route_long_name"], [("R1", "03", "x" * 101), ("R2", "700", ""), ("R3", "bus", "y")]),
    "stops": (["stop_id", "stop_name", "wheelchair_boarding"], [("1", "a" * 101, "yes"), ("1", "b", "9"), ("2", "c", "")]),
    "trips": (["trip_id", "route_id", "direction_id"], [("T1", "R1", "300"), ("T2", "R1", "inbound"), ("T3", "R1", "2")]),
}


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    return write_feed(str(tmp_path_factory.mktemp("edge")), EDGE)


def test_flags_dates_and_absent_columns(spark, edge):
    rows = sorted(tables.typed(spark, edge, "calendar").collect(), key=lambda r: r.service_id)
    s1, s2 = rows
    assert (s1.monday, s1.tuesday, s1.wednesday, s1.thursday, s1.friday, s1.saturday) == (0, 1, 1, 0, 2, None)
    assert s1.sunday == 0
    assert (s1.start_date, s1.end_date) == (dt.date(2017, 3, 3), dt.date(2018, 1, 1))
    assert (s2.start_date, s2.end_date) == (dt.date(2016, 12, 31), None)


def test_times_integers_and_text(spark, edge):
    rows = tables.typed(spark, edge, "stop_times").collect()
    by_seq = {r.stop_headsign: r for r in rows}
    a = by_seq["ends with \\"]
    assert (a.arrival_time, a.departure_time, a.stop_id, a.stop_sequence) == (28800, 90600, " 1", None)
    b = by_seq[" "]
    assert (b.arrival_time, b.departure_time, b.stop_sequence) == (None, None, -3)
    c = by_seq["NULL"]
    assert (c.arrival_time, c.departure_time) == (360000, None)
    routes = {r.id: r.route_type for r in tables.typed(spark, edge, "routes").collect()}
    assert routes == {"R1": "3", "R2": "700", "R3": None}


def test_sql_literals(spark, edge):
    tuples = {r.tuple for r in export.sql_value_tuples(spark, edge).where("table = 'stop_times'").collect()}
    assert "('T1','08:00:00','25:10:00',' 1',NULL,'ends with \\\\')" in tuples
    assert "('T1',NULL,NULL,'1',-3,' ')" in tuples


def test_chunk_boundaries(spark, tmp_path):
    sizes = {}
    for n in (0, 50001, 50002):
        folder = write_feed(str(tmp_path / f"n{n}"), {"fare_rules": (["fare_id"], [(f"F{i}",) for i in range(n)])}, fill=False)
        raw = {"fare_rules": spark.read.parquet(f"{folder}/fare_rules.parquet")}
        rows = sorted(export.export_tables(spark, raw, str(tmp_path / f"out{n}")).collect(), key=lambda r: r.chunk)
        sizes[n] = [(r.rows, r.text.count("(")) for r in rows]
        if n == 0:
            assert rows[0].text == "USE transit;TRUNCATE TABLE fare_rules;"
        else:
            assert rows[-1].text.endswith(f"('F{n - 1}');")
            assert "TRUNCATE" not in "".join(r.text for r in rows[1:])
    assert sizes[0] == [(0, 0)]
    assert sizes[50001] == [(50001, 50002)]
    assert sizes[50002] == [(50001, 50002), (1, 2)]


def test_load_quarantines_and_reruns(spark, tmp_path):
    feed = dict(MINI)
    feed["agency"] = (["agency_id", "agency_name"], [("A", "Alpha"), ("A", "Alpha"), ("B", "Beta")])
    folder = write_feed(str(tmp_path / "feed"), feed)
    first = {r.table: (r.published, r.quarantined) for r in load.load_feed(spark, folder).collect()}
    assert first["agency"] == (1, 2)
    assert first["stop_times"] == (8, 0)
    assert first["calendar"] == (4, 0)
    ids = sorted(r.id for r in spark.table("transit.stop_times").collect())
    again = {r.table: (r.published, r.quarantined) for r in load.load_feed(spark, folder).collect()}
    assert again == first
    assert sorted(r.id for r in spark.table("transit.stop_times").collect()) == ids
    rules = {tuple(x.rule for x in r.rules) for r in spark.table("transit.quarantine").where("table = 'agency'").collect()}
    assert rules == {("duplicate_key",)}
    assert spark.table("transit.route_to_stop").count() == 4


def test_strict_load_writes_nothing(spark, tmp_path):
    folder = write_feed(str(tmp_path / "bad"), {"stops": (["stop_id"], [("1",), ("1",)])})
    with pytest.raises(load.FeedRejected):
        load.load_tables(spark, {"stops": spark.read.parquet(f"{folder}/stops.parquet")}, database="strict_check", quarantine=False)
    assert not spark.catalog.tableExists("strict_check.stops")


def test_layouts_cover_every_table():
    assert len(TABLES) == 11
    assert sum(len(t.columns) for t in TABLES.values()) + sum(t.keyed_by_row for t in TABLES.values()) == 90


@pytest.mark.parametrize("stretch", [20, 3])
def test_long_trips_are_ordered_in_stretches(spark, stretch):
    from feedloom.operators import network

    st = tables.typed(spark, data_dir("sf0.01"), "stop_times", with_ids=False)
    whole, cut = (sorted(map(tuple, network.ordered_calls(st, *n).collect()), key=repr) for n in ((), (stretch,)))
    assert cut == whole


def test_strict_dates_and_random_ids(spark):
    from pyspark.sql import functions as F

    from feedloom.functions.parsing import parse_date
    from feedloom.operators.keys import ID_PATTERN, with_row_id

    df = spark.createDataFrame([("20260231",), ("20260228",), ("soon",)], "d string")
    got = {r.d: (r.lenient, r.strict) for r in df.select("d", parse_date("d").alias("lenient"), parse_date("d", lenient=False).alias("strict")).collect()}
    assert str(got["20260231"][0]) == "2026-03-03" and got["20260231"][1] is None
    assert str(got["20260228"][1]) == "2026-02-28"
    assert got["soon"] == (None, None)
    ids = [r.id for r in with_row_id(df, mode="random").collect()]
    assert len(set(ids)) == 3 and all(spark.range(1).select(F.lit(i).rlike(ID_PATTERN)).first()[0] for i in ids)


def test_refresh_replaces_only_when_clean(spark, tmp_path):
    feed = dict(MINI)
    folder = write_feed(str(tmp_path / "feed"), feed)
    load.load_feed(spark, folder, database="refresh_check").collect()
    before = spark.table("refresh_check.trips").count()
    clean = write_feed(str(tmp_path / "clean"), {"stops": (["stop_id", "stop_name"], [("23", "Square"), ("3", "Depot")])}, fill=False)
    dirty = write_feed(str(tmp_path / "dirty"), {"stops": (["stop_id", "stop_name"], [("23", "Square"), ("23", "Again")])}, fill=False)
    kept = load.refresh_table(spark, spark.read.parquet(f"{dirty}/stops.parquet"), "stops", "refresh_check").first()
    assert (kept.violations, kept.replaced, kept.rows) == (2, False, 3)
    done = load.refresh_table(spark, spark.read.parquet(f"{clean}/stops.parquet"), "stops", "refresh_check").first()
    assert (done.violations, done.replaced, done.rows) == (0, True, 2)
    assert spark.table("refresh_check.trips").count() == before
    assert spark.table("refresh_check.route_to_stop").count() == 4
