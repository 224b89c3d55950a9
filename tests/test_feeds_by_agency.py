"""A regional feed split by operator, and its text files read back; the small feed is made up."""

import os

import pytest
from feeds import write_feed
from helpers import as_multiset, data_dir

from feedloom.plans import split
from feedloom.sources.feed import read_csv_table, read_raw_feed
from feedloom.specs import FEED_TABLES, TABLES


def plain_split(raw):
    rows = {t: [r.asDict() for r in df.collect()] for t, df in raw.items()}
    parents = {}
    for s in rows["stops"]:
        if s["stop_id"] and s["parent_station"]:
            parents.setdefault(s["stop_id"], set()).add(s["parent_station"])
    out = {}
    for agency in {a["agency_id"] for a in rows["agency"]} - {"", None}:
        def pick(table, column, keys):
            return [r for r in rows[table] if r[column] and r[column] in keys]

        feed = {"agency": pick("agency", "agency_id", {agency}), "routes": pick("routes", "agency_id", {agency}), "feed_info": rows["feed_info"]}
        ids = {r["route_id"] for r in feed["routes"]}
        feed["trips"] = pick("trips", "route_id", ids)
        named = {c: {t[c] for t in feed["trips"]} for c in ("trip_id", "service_id", "shape_id")}
        feed["stop_times"] = pick("stop_times", "trip_id", named["trip_id"])
        stops, new = set(), {c["stop_id"] for c in feed["stop_times"]}
        while new:
            stops |= new
            new = {p for s in new for p in parents.get(s, ())} - stops
        feed["stops"] = pick("stops", "stop_id", stops)
        feed["calendar"], feed["calendar_dates"] = pick("calendar", "service_id", named["service_id"]), pick("calendar_dates", "service_id", named["service_id"])
        feed["shapes"] = pick("shapes", "shape_id", named["shape_id"])
        feed["fare_rules"] = [r for r in rows["fare_rules"] if not r["route_id"] or r["route_id"] in ids]
        feed["fare_attributes"] = pick("fare_attributes", "fare_id", {r["fare_id"] for r in feed["fare_rules"]})
        out |= {(agency, t): [tuple(r.values()) for r in feed[t]] for t in FEED_TABLES}
    return out


def read_back(spark, out, agency, table):
    rows = read_csv_table(spark, f"{out}/agency_id={agency}/table={table}")
    assert rows.columns == TABLES[table].source_names
    return [tuple(r) for r in rows.collect()]


def empty_for_null(rows):
    return as_multiset([tuple(v or "" for v in r) for r in rows])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_operator_gets_a_complete_feed(spark, tmp_path, folder):
    raw, out = read_raw_feed(spark, data_dir(folder)), str(tmp_path / "feeds")
    want = plain_split(raw)
    assert {(r.agency_id, r.table): r.rows for r in split.split_by_agency(raw, out).collect()} == {k: len(v) for k, v in want.items()}
    for (agency, table), rows in want.items():
        assert empty_for_null(read_back(spark, out, agency, table)) == empty_for_null(rows)


def full(table, *rows):
    names = TABLES[table].source_names
    return names, [tuple(r.get(c, "") for c in names) for r in rows]


def test_shared_rows_long_chains_and_rewrites(spark, tmp_path):
    chain = [{"stop_id": f"S{k}", "stop_name": f'"{k}", a \\ b ', "parent_station": f"S{k + 1}"} for k in range(40)]
    feed = {
        "agency": full("agency", {"agency_id": "A"}, {"agency_id": "A"}, {"agency_id": "B/1"}, {"agency_id": ""}),
        "routes": full("routes", {"route_id": "R1", "agency_id": "A"}, {"route_id": "R1", "agency_id": "B/1"}, {"route_id": "R2", "agency_id": "none"}),
        "trips": full("trips", {"trip_id": "T1", "route_id": "R1"}, {"trip_id": "T2", "route_id": "R2"}),
        "stop_times": full("stop_times", *[{"trip_id": "T1", "stop_id": "S0", "stop_sequence": str(k)} for k in range(50)], {"trip_id": "T2", "stop_id": "X"}),
        "stops": full("stops", *chain, {"stop_id": "S40", "parent_station": "S3"}, {"stop_id": "X"}),
        "fare_rules": full("fare_rules", {"fare_id": "F"}, {"fare_id": "G", "route_id": "R2"}),
    }
    raw, out = read_raw_feed(spark, write_feed(str(tmp_path / "raw"), feed)), str(tmp_path / "feeds")
    counts = {(r.agency_id, r.table): r.rows for r in split.split_by_agency(raw, out, rows_per_file=20).collect()}
    assert len(counts) == 22 and {counts[a, "stops"] for a in ("A", "B/1")} == {41}
    assert (counts["A", "agency"], counts["B/1", "agency"], counts["A", "fare_rules"], counts["A", "shapes"]) == (2, 1, 1, 0)
    assert empty_for_null(read_back(spark, out, "A", "stops")) == empty_for_null(r for r in feed["stops"][1] if r[0] != "X")
    assert len([f for f in os.listdir(f"{out}/agency_id=A/table=stop_times") if f.endswith(".txt")]) > 1
    assert len(read_back(spark, out, "A", "stop_times")) == 50
    raw["agency"] = raw["agency"].where("agency_id = 'A'")
    split.split_by_agency(raw, out).collect()
    assert [f for f in os.listdir(out) if f.startswith("agency")] == ["agency_id=A"]


def test_no_rows(spark, tmp_path):
    raw = read_raw_feed(spark, write_feed(str(tmp_path / "raw"), {}))
    assert split.split_by_agency(raw, str(tmp_path / "feeds")).collect() == []


def test_joins_carry_rows_as_text(spark):
    """The text of a call is made before the call meets its trip, so no other column travels."""
    raw = read_raw_feed(spark, data_dir("sf0.001"))
    feeds, _ = split.feeds_by_agency({t: split.with_line(df) for t, df in raw.items()})
    plan = feeds["stop_times"].select("_owner", "_line")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Join Inner") < plan.index("to_csv")
