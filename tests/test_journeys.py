"""Journeys, estimated times and walking links against plain restatements; the small feeds are made up."""

import datetime as dt
import math

import pytest
from feeds import write_feed
from helpers import data_dir

from feedloom.operators import nearby, network, schedule
from feedloom.plans import analytics
from feedloom.plans.tables import typed

CALL = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "shape_dist_traveled"]


def calls_in_order(stop_times):
    """Distinct calls of each trip by sequence, stop and arrival."""
    trips, rest = {}, ("stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint")
    for r in {tuple(r) for r in stop_times.select(*network.CALL_COLUMNS).collect()}:
        c = dict(zip(network.CALL_COLUMNS, r))
        if c["trip_id"] is not None and c["stop_sequence"] is not None:
            trips.setdefault(c["trip_id"], []).append(c)
    for calls in trips.values():
        # Times sort last where missing, all else first.
        calls.sort(key=lambda c: (c["stop_sequence"], c["stop_id"] or "", *[(c[k] is None, c[k] or 0) for k in ("arrival_time", "departure_time")], *[(c[k] is not None, c[k] if c[k] is not None else 0) for k in rest]))
    return trips


def arrivals(trips, origin, start):
    best, changed = {origin: start}, True
    while changed:
        changed = False
        for calls in trips.values():
            on = math.inf
            for c in calls:
                stop, arr, dep = c["stop_id"], c["arrival_time"], c["departure_time"]
                if stop is None:
                    continue
                boards = on
                if arr is not None and boards <= arr < best.get(stop, math.inf):
                    best[stop], changed = arr, True
                if dep is not None and stop in best and dep >= best[stop]:
                    on = min(on, dep)
    return best


@pytest.mark.parametrize("stretch", [network.STRETCH, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrivals_on_one_morning(spark, folder, stretch):
    d, day = data_dir(folder), dt.date(2026, 3, 4)
    running = schedule.trips_on(*(typed(spark, d, t, with_ids=False) for t in ("trips", "calendar", "calendar_dates")), day)
    stop_times = typed(spark, d, "stop_times", with_ids=False)
    got = {r.stop_id: r.arrival for r in network.earliest_arrivals(stop_times, running, "1", 28800, stretch).collect()}
    ids = {r[0] for r in running.collect()}
    want = arrivals({t: c for t, c in calls_in_order(stop_times).items() if t in ids}, "1", 28800)
    assert got == want and len(want) > 1


def test_arrivals_by_hand(spark, tmp_path):
    rows = [
        ("T1", "08:00:00", "08:00:00", "1", "1", ""), ("T1", "08:10:00", "08:11:00", "2", "2", ""), ("T1", "08:30:00", "", "3", "3", ""),
        ("T2", "", "08:10:00", "2", "1", ""), ("T2", "08:15:00", "08:15:00", "3", "2", ""), ("T2", "24:10:00", "24:10:00", "4", "3", ""),  # boarded as T1 arrives
        ("T3", "08:05:00", "08:05:00", "2", "1", ""), ("T3", "08:06:00", "08:06:00", "5", "2", ""),  # leaves before T1 arrives
        ("T4", "08:40:00", "08:40:00", "3", "1", ""), ("T4", "08:39:00", "08:50:00", "6", "2", ""), ("T4", "08:41:00", "", "7", "3", ""),  # runs backwards to 6
        ("T5", "08:00:00", "07:59:59", "1", "1", ""), ("T5", "09:00:00", "09:00:00", "8", "2", ""),  # gone already
        ("T6", "08:00:00", "08:00:00", "1", "1", ""), ("T6", "08:01:00", "08:01:00", "9", "2", ""),  # does not run that day
    ]
    feed = write_feed(str(tmp_path / "feed"), {
        "stop_times": (CALL, rows),
        "trips": (["trip_id", "route_id", "service_id"], [(f"T{k}", "R", "ON" if k < 6 else "OFF") for k in range(1, 7)]),
        "calendar_dates": (["service_id", "date", "exception_type"], [("ON", "20260304", "1"), ("OFF", "20260305", "1")]),
    })
    got = {r.stop_id: r.arrival for r in analytics.earliest_arrivals(spark, feed).collect()}
    assert got == {"1": 28800, "2": 29400, "3": 29700, "4": 87000, "7": 31260}


def filled(calls):
    out, times = [], []
    for c in calls:
        a, d = c["arrival_time"], c["departure_time"]
        times.append((a if a is not None else d, d if d is not None else a))
    for p, c in enumerate(calls):
        a = next((k for k in range(p, -1, -1) if times[k][0] is not None), None)
        b = next((k for k in range(p, len(calls)) if times[k][0] is not None), None)
        if a == p:
            out.append((*map(float, times[p]), False))
        elif a is None or b is None or times[b][0] < times[a][1]:
            out.append((None, None, False))
        else:
            far = [x["shape_dist_traveled"] for x in calls[a:b + 1]]
            by_distance = None not in far and far == sorted(far) and far[-1] > far[0]
            share = (far[p - a] - far[0]) / (far[-1] - far[0]) if by_distance else (p - a) / (b - a)
            t = times[a][1] + share * (times[b][0] - times[a][1])
            out.append((t, t, True))
    return out


@pytest.mark.parametrize("stretch", [network.STRETCH, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimated_times(spark, folder, stretch):
    stop_times = typed(spark, data_dir(folder), "stop_times", with_ids=False)
    got = {(r.trip_id, r.position): (r.stop_id, r.arrival, r.departure, r.interpolated) for r in network.fill_times(stop_times, stretch).collect()}
    want = {(t, p): (c["stop_id"], *row) for t, calls in calls_in_order(stop_times).items() for p, (c, row) in enumerate(zip(calls, filled(calls)))}
    assert got.keys() == want.keys()
    assert all(got[k][0] == v[0] and got[k][3] == v[3] and got[k][1:3] == pytest.approx(v[1:3]) for k, v in want.items())
    assert any(v[3] for v in want.values())


def test_estimated_times_by_hand(spark, tmp_path):
    rows = [
        ("A", "", "", "0", "0", "0"), ("A", "08:00:00", "08:01:00", "1", "1", "1"), ("A", "", "", "2", "2", "2"), ("A", "", "", "3", "3", "5"), ("A", "08:11:00", "", "4", "4", "11"), ("A", "", "", "5", "5", "12"),
        ("B", "", "09:00:00", "1", "1", "1"), ("B", "", "", "2", "2", ""), ("B", "09:10:00", "09:10:00", "3", "3", "9"),  # a distance is missing
        ("C", "10:00:00", "10:00:00", "1", "1", "5"), ("C", "", "", "2", "2", "5"), ("C", "10:10:00", "10:10:00", "3", "3", "5"),  # no distance covered
        ("D", "10:00:00", "10:00:00", "1", "1", ""), ("D", "", "", "2", "2", ""), ("D", "09:00:00", "09:00:00", "3", "3", ""),  # runs backwards
    ]
    feed = write_feed(str(tmp_path / "feed"), {"stop_times": (CALL, rows)})
    got = {(r.trip_id, r.position): (r.arrival, r.departure, r.interpolated) for r in analytics.fill_missing_times(spark, feed).collect()}
    assert [got["A", k] for k in range(6)] == [(None, None, False), (28800, 28860, False), (28920, 28920, True), (29100, 29100, True), (29460, 29460, False), (None, None, False)]
    assert got["B", 0] == (32400, 32400, False) and got["B", 1] == (32700, 32700, True)
    assert got["C", 1] == (36300, 36300, True) and got["D", 1] == (None, None, False)


def metres_between(a, b):
    """By the angle between two directions, another formula than the library's."""
    x, y = ((math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))) for p, q in (a, b))
    cross = [x[i] * y[j] - x[j] * y[i] for i, j in ((1, 2), (2, 0), (0, 1))]
    return 6371000 * math.atan2(math.hypot(*cross), sum(i * j for i, j in zip(x, y)))


def plain_links(stops, limit):
    places = {}
    for r in stops.select("id", "stop_lat", "stop_lon").distinct().collect():
        if r.id is not None and r.stop_lat is not None and r.stop_lon is not None and abs(r.stop_lat) <= 90 and abs(r.stop_lon) <= 180:
            places.setdefault(r.id, []).append((r.stop_lat, r.stop_lon))
    out, ids = {}, sorted(places, key=str.encode)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            d = min(metres_between(x, y) for x in places[a] for y in places[b])
            if d <= limit:
                out[a, b] = d
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walking_links(spark, folder):
    got = {(r.from_stop, r.to_stop): r.metres for r in analytics.walking_transfers(spark, data_dir(folder)).collect()}
    want = plain_links(typed(spark, data_dir(folder), "stops"), 250)
    assert got.keys() == want.keys() and want
    assert all(math.isclose(got[k], want[k], abs_tol=1e-3) for k in want)


def test_walking_links_at_the_edges_of_the_map(spark):
    rows = [
        ("east", 10.0, 179.9995), ("west", 10.0, -179.9995), ("line", 0.0, 180.0), ("same", 0.0, -180.0), ("far", 10.0, 179.99),
        ("pole", 90.0, 12.0), ("top", 90.0, -100.0), ("near", 89.9985, 77.0), ("south", -89.999, 0.0), ("over", -89.999, 180.0),
        ("two", 20.0, 20.0), ("two", 40.0, 40.0), ("by", 40.001, 40.0), ("by", 40.001, 40.0), (None, 40.0, 40.0), ("lost", None, 40.0), ("off", 40.0, 181.0), ("off", 91.0, 40.0),
    ]
    stops = spark.createDataFrame(rows, "id string, stop_lat double, stop_lon double")
    got = {(r.from_stop, r.to_stop): r.metres for r in nearby.walking_transfers(stops).collect()}
    assert set(got) == {("east", "west"), ("line", "same"), ("pole", "top"), ("near", "pole"), ("near", "top"), ("over", "south"), ("by", "two")}
    assert got["line", "same"] == 0 and got["pole", "top"] == 0
    assert {k: pytest.approx(v, abs=1e-3) for k, v in got.items()} == plain_links(stops, 250)
