"""Partners' feeds merged, and their timetables over time; all archives and sources are made up."""

import datetime as dt

from test_deliveries import GOOD, day, frame, packed

from feedloom.plans import partners
from feedloom.specs import TABLES

ROWS = [
    (1, "a:b", day(1), packed(GOOD)),
    (1, "a:b", day(1), packed(GOOD)),
    (2, "a:b", day(3), packed(GOOD, trips="route_id,trip_id,service_id,block_id\nR1,T1,WK,\nR1,T2,WK,B\n")),
    (3, "a:b", day(4), b"no zip"),
    (4, "a%", day(6), packed(GOOD, calendar=None, calendar_dates="service_id,date\nWK,20260107\n")),
    (5, "c", day(1), packed(GOOD)),
    (6, "c", dt.datetime(2026, 1, 1, 23, 59), packed(GOOD, calendar=None)),
    (7, "d", day(1), b""),
]


def test_merged_feed_keeps_partners_apart(spark):
    def merged(rows):
        return sorted((r.table, r.source, *(f or "" for f in r.fields)) for r in partners.merge_partners(frame(spark, rows), "merged").collect())

    rows = merged(ROWS)
    assert {r[1] for r in rows} == {"a:b", "a%", "c"}
    trips = [dict(zip(TABLES["trips"].source_names, r[2:])) for r in rows if r[:2] == ("trips", "a:b")]
    assert [(t["trip_id"], t["route_id"], t["service_id"], t["block_id"]) for t in trips] == [("a%3Ab:T1", "a%3Ab:R1", "a%3Ab:WK", ""), ("a%3Ab:T2", "a%3Ab:R1", "a%3Ab:WK", "a%3Ab:B")]
    assert [r[2:] for r in rows if r[0] == "calendar_dates"] == [("a%25:WK", "20260107", "0")]
    assert [r[-3] for r in rows if r[0] == "calendar"] == ["0"]  # no sunday column
    assert {r.id for r in spark.table("merged.stops").collect()} == {f"{s}:{k}" for s in ("a%3Ab", "a%25", "c") for k in "12"}
    assert spark.table("merged.route_to_stop").count() == 6 and spark.table("merged.stop_times_by_stop").count() == 2
    assert len(merged(ROWS[5:6])) == spark.table("merged.stops").count() + 6 and spark.table("merged.trips").count() == 1
    assert merged([]) == []


def test_timetable_in_force(spark):
    got = {(r.source, r.date.isoformat(), r.trip_id): (r.archive_id, r.route_id, r.first_departure) for r in partners.timetables_in_force(frame(spark, ROWS)).collect()}
    ab = {k[1:]: v for k, v in got.items() if k[0] == "a:b"}
    assert {k: v for k, v in ab.items() if k[0] < "2026-01-07"} == {
        ("2026-01-01", "T1"): (1, "R1", 28800), ("2026-01-02", "T1"): (1, "R1", 28800),
        ("2026-01-05", "T1"): (2, "R1", 28800), ("2026-01-05", "T2"): (2, "R1", None),
        ("2026-01-06", "T1"): (2, "R1", 28800), ("2026-01-06", "T2"): (2, "R1", None),
    }
    assert max(ab)[0] == "2026-12-31"
    # A delivery without running trips stays in force, and older ones do not step in.
    assert {k[0] for k in got} == {"a:b"}
    assert partners.timetables_in_force(frame(spark, [])).collect() == []
