"""Delivered feeds with every kind of fault; all archives, sources and contents are made up."""

import datetime as dt
import io
import zipfile

import pytest

from feedloom.operators.keys import ID_PATTERN
from feedloom.plans import deliveries as D
from feedloom.specs import FEED_TABLES

GOOD = {
    "agency.txt": "agency_id,agency_name\nA1,Alpha Lines\n",
    "routes.txt": "route_id,agency_id,route_type\nR1,A1,3\n",
    "stops.txt": "\ufeffstop_id,stop_name,stop_lat,stop_lon,platform\r\n1,Central,10.5,20,a\r\n2,\"Main St, North\",10,20,\r\n",
    "trips.txt": "route_id,trip_id,service_id,direction_id\nR1,T1,WK,0\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence,arrival_time,departure_time\nT1,1,1,08:00:00,08:00:00\nT1,2,2,08:05:00,08:05:00\n",
    "calendar.txt": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,start_date,end_date\nWK,1,1,1,1,1,0,20260101,20261231\n",
    "frequencies.txt": "trip_id,headway_secs\nT1,\n",
}


def packed(files, **changes):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in {**files, **{f"{k}.txt": v for k, v in changes.items()}}.items():
            if text is not None:
                z.writestr(name, text.encode())
    return buf.getvalue()


def day(n):
    return dt.datetime(2026, 1, n)


STOPS = GOOD["stops.txt"]
ROWS = [
    (1, "a", day(1), packed(GOOD)),
    (1, "a", day(1), packed(GOOD)),
    (2, "a", day(2), packed(GOOD, stops=STOPS.replace("Central", "Centre"), shapes="")),  # an empty file
    (3, "a", day(3), packed(GOOD, trips=GOOD["trips.txt"] + "R1,T1,WK,1\nR1,T2\n")),  # a repeated key and a short line
    (4, "a", day(4), packed(GOOD)[:-30]),  # cut short
    (5, "b", day(5), packed({"readme.txt": "hi\n", "../stops.txt": "stop_id\n9\n"})),  # no feed table
    (6, "b", day(6), packed({**GOOD, "old/stops.txt": "stop_id\n7\n"})),  # two files of stops
    (7, "c", day(8), packed(GOOD, calendar=None, stops="stop_id,stop_name\n2,Main\n2,Again\n3,x,y\n,None\n")),
    (8, "c", day(7), packed({"stops.txt": "stop_name,stop_id\nMain,2\nDepot,3\n"})),  # stored late; lacks most tables
    (9, "c", day(9), packed({"stops.txt": "stop_id,stop_name\n2,Main\n"})),
]


def frame(spark, rows):
    return spark.createDataFrame([(k, s, f"{s}/{k}.zip", t, len(c), bytearray(c)) for k, s, t, c in rows], "archive_id long, source string, path string, fetched_at timestamp, length long, content binary")


def test_every_delivery_loads(spark):
    rows = {(r.archive_id, r.name): (r.present, r.rows, r.quarantined) for r in D.load_incomplete(frame(spark, ROWS), "delivered").collect()}
    assert {k for k, _ in rows} == {1, 2, 3, 5, 6, 7, 8, 9} and len(rows) == 8 * 13
    assert rows[1, "stops"] == (True, 2, 0) and rows[1, "shapes"] == (False, 0, 0)
    assert rows[1, "route_to_stop"] == (None, 2, 0) and rows[1, "stop_times_by_stop"] == (None, 2, 0)
    assert rows[2, "shapes"] == (False, 0, 0) and rows[2, "stops"] == (True, 2, 0)
    assert rows[3, "trips"] == (True, 0, 3) and rows[3, "route_to_stop"] == (None, 0, 0)
    assert all(rows[5, t] == (False, 0, 0) for t in FEED_TABLES)
    assert rows[6, "stops"] == (False, 0, 0) and rows[6, "route_to_stop"] == (None, 0, 0) and rows[6, "trips"] == (True, 1, 0)
    assert rows[7, "stops"] == (True, 0, 4) and rows[7, "calendar"] == (False, 0, 0) and rows[7, "stop_times_by_stop"] == (None, 0, 0)
    assert rows[8, "stops"] == (True, 2, 0)
    broken = {(r.archive_id, r.table, tuple(sorted((x.column, x.rule) for x in r.rules))) for r in spark.table("delivered.quarantine").where("archive_id = 3").collect()}
    assert broken == {(3, "trips", (("trip_id", "duplicate_key"),)), (3, "trips", (("", "malformed_row"),))}
    problems = {tuple(r) for r in spark.table("delivered.problems").collect()}
    assert problems == {(4, None, "", "does_not_unpack", 1), (5, None, "", "no_feed_table", 1), (2, "shapes", "", "empty_file", 1), (6, "stops", "", "repeated_file", 2)}
    calendar = spark.table("delivered.calendar").where("archive_id = 1").first()
    assert (calendar.monday, calendar.sunday) == (1, 0)
    ids = [r.id for r in spark.table("delivered.stop_times").collect()]
    assert len(ids) == len(set(ids)) == 10 and spark.table("delivered.stop_times").where(f"id rlike '{ID_PATTERN}'").count() == 10
    again = D.load_incomplete(frame(spark, ROWS[:1]), "delivered")
    assert again.count() == 13 and spark.table("delivered.stops").count() == 2
    assert {r.id for r in spark.table("delivered.stop_times").collect()} < set(ids)


def shown(spark, table="stops"):
    return {(r.source, r.archive_id, r.stop_name) for r in spark.table(f"valid.{table}").collect()}


def test_only_whole_valid_feeds_are_shown(spark, monkeypatch):
    got = {tuple(r) for r in D.publish_valid(frame(spark, ROWS), "valid").collect()}
    assert got == {("a", 1, 3), ("b", None, 2), ("c", 9, 0)}
    first = {("a", 1, "Central"), ("a", 1, "Main St, North"), ("c", 9, "Main")}
    assert shown(spark) == first
    assert {(r.source, r.stop_id) for r in spark.table("valid.route_to_stop").collect()} == {("a", "1"), ("a", "2")}
    assert spark.table("valid.stop_times_by_stop").count() == 2
    why = {(r.source, r.archive_id, r.table, r.rule) for r in spark.table("valid.rejected_deliveries").collect()}
    assert {("a", 2, "shapes", "empty_file"), ("a", 4, None, "does_not_unpack"), ("b", 6, "stops", "repeated_file"), ("c", 7, "stops", "duplicate_key")} < why

    # A run that breaks off before the switch changes nothing that readers see.
    newer = [(10, "a", day(10), packed(GOOD, stops=STOPS.replace("Central", "Hub"))), (11, "b", day(11), packed(GOOD)), (12, "c", day(12), b"no zip")]
    replace = D.replace_table

    def broken(df, name, database):
        if name == "current_feeds":
            raise OSError("lost")
        return replace(df, name, database)

    monkeypatch.setattr(D, "replace_table", broken)
    with pytest.raises(OSError):
        D.publish_valid(frame(spark, newer), "valid")
    assert shown(spark) == first and spark.table("valid.trips").count() == 1
    monkeypatch.undo()
    # The source without a valid delivery keeps its feed.
    assert {tuple(r) for r in D.publish_valid(frame(spark, newer), "valid").collect()} == {("a", 10, 0), ("b", 11, 0), ("c", None, 1)}
    assert shown(spark) == {(s, k, n) for s, k, first in (("a", 10, "Hub"), ("b", 11, "Central")) for n in (first, "Main St, North")} | {("c", 9, "Main")}
    before = spark.table("valid.all_stops").count()
    D.publish_valid(frame(spark, newer), "valid").collect()
    assert spark.table("valid.all_stops").count() == before


def test_stop_history(spark):
    def stops(*lines, header="stop_id,stop_name,stop_lat,stop_lon"):
        return packed({"stops.txt": "\n".join([header, *lines]) + "\n"})

    rows = [
        (1, "s", day(1), stops("1,Hub,10,20", "2,Old,10,20", "1,Second line,0,0", "3,short", ",No id,1,1")),
        (2, "s", day(2), stops("1,Hub,10.0,20", "2,New,10,20")),
        (3, "s", day(3), packed({"agency.txt": "agency_id\nA\n"})),  # passed over
        (4, "s", day(4), stops("1,Hub,10,20")),
        (5, "s", day(5), stops("2,New,10,20", "1,Hub,,")),
        (6, "s", day(5), stops("Hub,1", header="stop_name,stop_id")),
        (7, "s", day(7), b""),  # passed over
        (1, "s", day(1), stops("1,Hub,10,20", "2,Old,10,20", "1,Second line,0,0", "3,short", ",No id,1,1")),
        (8, "t", day(1), stops("1,Hub,10,20")),
    ]
    got = sorted(tuple(r) for r in D.stop_states(frame(spark, rows)).collect())
    assert got == [
        ("s", "1", 1, "Hub", 10, 20, day(1), day(5)),
        ("s", "1", 5, "Hub", None, None, day(5), None),
        ("s", "2", 1, "Old", 10, 20, day(1), day(2)),
        ("s", "2", 2, "New", 10, 20, day(2), day(4)),
        ("s", "2", 5, "New", 10, 20, day(5), day(5)),
        ("t", "1", 8, "Hub", 10, 20, day(1), None),
    ]


@pytest.mark.parametrize("job", [D.load_incomplete, D.publish_valid, D.stop_states])
def test_no_deliveries(spark, job):
    args = (f"no_{job.__name__}",) if job is not D.stop_states else ()
    assert job(frame(spark, []), *args).collect() == []
