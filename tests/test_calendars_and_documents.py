"""Rebuilt calendars, vehicles planned twice and route documents, on small feeds made up for the tests."""

import datetime as dt
import json

from feeds import write_feed

from feedloom.operators.schedule import service_dates
from feedloom.plans import analytics, calendars, documents
from feedloom.plans.tables import typed

WEEK = ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", "start_date", "end_date"]


def test_calendars_keep_every_running_date(spark, tmp_path):
    feed = {
        "calendar": (WEEK, [("WK", *"1111100", "20260105", "20260118"), ("OFF", *"0000000", "20260105", "20260118"), ("", *"0000001", "20260104", "20260111")]),
        "calendar_dates": (["service_id", "date", "exception_type"], [("WK", "20260107", "2"), ("WK", "20260114", "2"), ("WK", "20260110", "1"), ("WK", "20260110", "1"), ("HOL", "20260501", "1")]),
    }
    folder = write_feed(str(tmp_path / "raw"), feed)
    got = {r.service_id: tuple(r[1:]) for r in calendars.rebuild_calendars(spark, folder).collect()}
    d = dt.date
    assert got == {
        "WK": (1, 1, 0, 1, 1, 1, 0, d(2026, 1, 5), d(2026, 1, 16), [], []),
        None: (0, 0, 0, 0, 0, 0, 1, d(2026, 1, 4), d(2026, 1, 11), [], []),
        "HOL": (0, 0, 0, 0, 1, 0, 0, d(2026, 5, 1), d(2026, 5, 1), [], []),
    }
    before = service_dates(*(typed(spark, folder, t) for t in ("calendar", "calendar_dates"))).collect()
    after = service_dates(spark.table("calendars.calendar"), spark.table("calendars.calendar_dates")).collect()
    assert set(before) == set(after) and len(before) == len(after)


def test_one_vehicle_runs_one_trip_at_a_time(spark, tmp_path):
    trips = [("A", "WK", "b"), ("B", "WK", "b"), ("B", "HOL", "b"), ("C", "WK", "b"), ("D", "WK", "c"), ("E", "WK", ""), ("F", "HOL", "b")]
    times = {"A": ("08:00:00", "12:00:00"), "B": ("09:00:00", "10:00:00"), "C": ("12:00:00", "13:00:00"), "D": ("08:00:00", "12:00:00"), "E": ("08:00:00", "12:00:00"), "F": ("09:59:59", "26:00:00")}
    feed = {
        "trips": (["trip_id", "service_id", "block_id"], trips),
        "stop_times": (["trip_id", "departure_time", "arrival_time"], [(t, x, x) for t, both in times.items() for x in both]),
        "calendar": (WEEK, [("WK", *"1111100", "20260105", "20260109")]),
        "calendar_dates": (["service_id", "date", "exception_type"], [("HOL", "20260109", "1"), ("HOL", "20260110", "1")]),
    }
    got = {tuple(r) for r in analytics.block_conflicts(spark, write_feed(str(tmp_path / "raw"), feed)).collect()}
    first, holiday = dt.date(2026, 1, 5), dt.date(2026, 1, 9)
    assert got == {("b", "A", "B", 5, first), ("b", "A", "F", 1, holiday), ("b", "B", "F", 2, holiday), ("b", "C", "F", 1, holiday)}


def test_documents_are_replaced_as_json(spark, tmp_path):
    feed = {
        "agency": (["agency_id", "agency_name"], [("A", "Zed"), ("A", "Alpha")]),
        "routes": (["route_id", "agency_id", "route_short_name"], [("1", "A", ""), ("1", "B", "10"), ("2", "A", "")]),
        "trips": (["trip_id", "route_id", "direction_id"], [("T", "1", ""), ("U", "1", "1")]),
        "stops": (["stop_id", "stop_name"], [("9", "Nine"), ("10", "")]),
        "stop_times": (["trip_id", "stop_id", "stop_sequence"], [("T", "9", "1"), ("T", "10", "1"), ("U", "9", ""), ("U", "10", "7"), ("U", "11", "8")]),
    }
    rows = documents.route_documents(spark, write_feed(str(tmp_path / "raw"), feed), "docs")
    nine, ten = {"stop_id": "9", "stop_name": "Nine", "stop_lat": None, "stop_lon": None}, {"stop_id": "10", "stop_name": None, "stop_lat": None, "stop_lon": None}
    ways = [{"direction_id": 1, "stops": [ten | {"stop_sequence": 7}, nine | {"stop_sequence": None}]}, {"direction_id": None, "stops": [ten | {"stop_sequence": 1}, nine | {"stop_sequence": 1}]}]
    want = {
        "1": {"route_id": "1", "agency_name": None, "route_short_name": "10", "route_long_name": None, "directions": ways},
        "2": {"route_id": "2", "agency_name": "Alpha", "route_short_name": None, "route_long_name": None, "directions": []},
    }
    assert {r.route_id: r.asDict(recursive=True) for r in rows.collect()} == want
    texts = [json.loads(r.value) for f in rows.inputFiles() for r in spark.read.text(f).collect()]
    assert {t["route_id"]: t for t in texts} == want
    feed["routes"] = (feed["routes"][0], feed["routes"][1][2:])
    documents.route_documents(spark, write_feed(str(tmp_path / "less"), feed), "docs")
    assert [r.route_id for r in spark.table("docs.routes").collect()] == ["2"]
