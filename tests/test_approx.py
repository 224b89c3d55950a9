"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

import pytest
from helpers import data_dir, duck_rows

from feedloom.functions.duckdb_typing import typed_ctes
from feedloom.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_per_stop_estimates(spark, folder):
    d = data_dir(folder)
    exact = dict(
        duck_rows(
            "SELECT stop_id, count(DISTINCT NULLIF(trip_id, '')) FROM stop_times WHERE NULLIF(stop_id, '') IS NOT NULL GROUP BY stop_id",
            d,
        )
    )
    est = {r.stop_id: r.trips_estimate for r in analytics.approx_trips_per_stop(spark, d).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[s] - n) / max(n, 1) for s, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est[s] == n for s, n in exact.items() if n <= 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_departure_quantile_ranks(spark, folder):
    d = data_dir(folder)
    calls = duck_rows(
        typed_ctes("trips", "stop_times")
        + """SELECT r.route_id, st.departure_time FROM t_stop_times st
             JOIN (SELECT DISTINCT id, route_id FROM t_trips WHERE route_id IS NOT NULL) r ON r.id = st.trip_id
             WHERE st.departure_time IS NOT NULL""",
        d,
    )
    by_route: dict[str, list[int]] = {}
    for route, t in calls:
        by_route.setdefault(route, []).append(t)
    got = {r.route_id: r for r in analytics.approx_departure_quantiles(spark, d).collect()}
    assert set(got) == set(by_route)
    for route, times in by_route.items():
        times.sort()
        n = len(times)
        assert got[route].calls == n
        for q, value in ((0.5, got[route].p50), (0.9, got[route].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(times) if t == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (route, q)


def test_busiest_stops_bounds(spark):
    d = data_dir("sf0.01")
    counts = dict(duck_rows("SELECT stop_id, count(*) FROM stop_times WHERE NULLIF(stop_id, '') IS NOT NULL GROUP BY stop_id", d))
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    rows = analytics.approx_busiest_stops(spark, d).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.calls_estimate - counts[r.stop_id]) <= 0.001 * n
        assert counts[r.stop_id] >= twentieth - 0.002 * n
    returned = {r.stop_id for r in rows}
    assert all(s in returned for s, c in counts.items() if c > twentieth + 0.002 * n)
