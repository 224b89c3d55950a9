"""Schedule and network questions answered from a folder of raw feed tables.

Each job takes (spark, folder) plus keyword parameters with sensible defaults,
types what it reads with the same rules as the published tables, and returns
a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.duckdb_typing import typed_ctes
from feedloom.operators import nearby, network, schedule, stats
from feedloom.operators.typing import type_table
from feedloom.sources.feed import read_raw_feed, read_raw_table


def _raw(spark, folder, table):
    return read_raw_table(spark, folder, table)


def _typed(spark, folder, table):
    return type_table(read_raw_table(spark, folder, table), table, with_ids=False)


# ---- counts and summaries -------------------------------------------------


def stop_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and distinct trips per stop named in stop_times, flagging unknown stops."""
    return stats.stop_call_counts(_raw(spark, folder, "stop_times"), _raw(spark, folder, "stops"))


def busiest_stops(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty stops with the most scheduled calls, ties by stop_id."""
    return stats.busiest_stops(_raw(spark, folder, "stop_times"), k)


def trip_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, first departure, last arrival and running time of every trip."""
    return stats.trip_spans(_typed(spark, folder, "stop_times"))


def fare_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Fares whose rules name each route, with price and currency."""
    return stats.fare_by_route(
        _typed(spark, folder, "routes"), _typed(spark, folder, "fare_rules"), _typed(spark, folder, "fare_attributes")
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and values per link between feed tables that point to nothing."""
    tables = (
        "stop_times",
        "trips",
        "routes",
        "stops",
        "calendar",
        "calendar_dates",
        "shapes",
        "agency",
        "fare_rules",
        "fare_attributes",
    )
    return stats.orphan_references(read_raw_feed(spark, folder, tables))


def duplicate_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stop time rows identical in every column that occur more than once."""
    return stats.duplicate_rows(_raw(spark, folder, "stop_times"))


def services_without_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Services trips use that have no weekly pattern (the call view drops them)."""
    return stats.services_without_calendar(
        _raw(spark, folder, "trips"), _raw(spark, folder, "calendar"), _raw(spark, folder, "calendar_dates")
    )


def agency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Routes, trips and distinct stops called at per operator."""
    return stats.agency_summary(
        _raw(spark, folder, "agency"), _raw(spark, folder, "routes"), _raw(spark, folder, "trips"), _raw(spark, folder, "stop_times")
    )


def shape_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each drawn path's ordered points and its length in km."""
    return stats.shape_paths(_typed(spark, folder, "shapes"))


def approx_trips_per_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trips per stop with a fixed-size sketch per stop."""
    return stats.approx_trips_per_stop(_raw(spark, folder, "stop_times"))


def approx_departure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile departure time per route."""
    return stats.approx_departure_quantiles(_typed(spark, folder, "trips"), _typed(spark, folder, "stop_times"))


def approx_busiest_stops(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Top twenty stops by calls in one map-side combined counting pass."""
    return stats.approx_busiest_stops(_raw(spark, folder, "stop_times"), k)


# ---- calendars --------------------------------------------------------------


def _service_dates(spark, folder):
    return schedule.service_dates(_typed(spark, folder, "calendar"), _typed(spark, folder, "calendar_dates"))


def service_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every (service_id, date) on which a service runs."""
    return _service_dates(spark, folder)


def daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trips each route runs on each date."""
    return schedule.daily_trip_counts(_typed(spark, folder, "trips"), _service_dates(spark, folder))


def stop_daily_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled calls at every stop on every running date."""
    return schedule.stop_daily_calls(_typed(spark, folder, "stop_times"), _typed(spark, folder, "trips"), _service_dates(spark, folder))


def trips_per_hour(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Trips starting in each hour of one service day per route and direction."""
    return schedule.trips_per_hour(
        _typed(spark, folder, "trips"),
        _typed(spark, folder, "stop_times"),
        _typed(spark, folder, "calendar"),
        _typed(spark, folder, "calendar_dates"),
        day,
    )


def stop_departures(spark: SparkSession, folder: str, stop_id: str = "1", day: dt.date = dt.date(2026, 5, 1)) -> DataFrame:
    """Departure board: calls at one stop on one date.

    The stop filter is applied to the raw column, so it reaches the Parquet
    scan as a pushed filter and only that stop's row groups are decoded.
    """
    raw_st = _raw(spark, folder, "stop_times").where(F.col("stop_id") == F.lit(stop_id))
    st = type_table(raw_st, "stop_times", with_ids=False)
    return schedule.stop_departures(
        st,
        _typed(spark, folder, "trips"),
        _typed(spark, folder, "calendar"),
        _typed(spark, folder, "calendar_dates"),
        stop_id,
        day,
    )


def stop_headways(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Seconds between consecutive departures per stop, route and direction on one date."""
    return schedule.stop_headways(
        _typed(spark, folder, "trips"),
        _typed(spark, folder, "stop_times"),
        _typed(spark, folder, "calendar"),
        _typed(spark, folder, "calendar_dates"),
        day,
    )


def peak_vehicles(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Vehicles each agency needs on one date, and when the most are on the road at once."""
    return schedule.peak_vehicles(*(_typed(spark, folder, t) for t in ("routes", "trips", "stop_times", "calendar", "calendar_dates")), day)


def block_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips planned for the same vehicle at the same time."""
    return schedule.block_conflicts(_typed(spark, folder, "trips"), _typed(spark, folder, "stop_times"), _service_dates(spark, folder))


def earliest_arrivals(spark: SparkSession, folder: str, origin: str = "1", day: dt.date = dt.date(2026, 3, 4), start: int = 8 * 3600) -> DataFrame:
    """How early each stop can be reached from one stop on one date, changing trips where needed.

    Times are seconds past midnight of ``day``. The defaults leave the central interchange at eight.
    """
    running = schedule.trips_on(*(_typed(spark, folder, t) for t in ("trips", "calendar", "calendar_dates")), day)
    return network.earliest_arrivals(_typed(spark, folder, "stop_times"), running, origin, start)


def fill_missing_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every call with its times, estimated between its timed neighbours where the timetable has none."""
    return network.fill_times(_typed(spark, folder, "stop_times"))


def walking_transfers(spark: SparkSession, folder: str, metres: float = 250.0) -> DataFrame:
    """Pairs of stops close enough to change between on foot, and how far they lie apart."""
    return nearby.walking_transfers(_typed(spark, folder, "stops"), metres)


def route_service_span(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Trips, first departure, last arrival and span of service per route and direction on one date."""
    return schedule.route_service_span(
        _typed(spark, folder, "trips"),
        _typed(spark, folder, "stop_times"),
        _typed(spark, folder, "calendar"),
        _typed(spark, folder, "calendar_dates"),
        day,
    )


# ---- network ----------------------------------------------------------------


def trip_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Hops between consecutive calls of every trip with running times."""
    return network.trip_segments(_typed(spark, folder, "stop_times"))


def stop_links(spark: SparkSession, folder: str) -> DataFrame:
    """Directed stop-to-stop links with hop, trip and fastest-run figures."""
    return network.stop_links(_typed(spark, folder, "stop_times"))


def trip_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose scheduled times run backwards within their trip."""
    return network.trip_time_violations(_typed(spark, folder, "stop_times"))


def route_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stop sequences per route and direction with trip counts."""
    return network.route_patterns(_typed(spark, folder, "trips"), _typed(spark, folder, "stop_times"))


def station_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Top of every stop's parent-station chain, with loops and dangling ends found."""
    return network.station_roots(_raw(spark, folder, "stops"))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the stop network linked by consecutive calls."""
    return network.connected_components(network.stop_links(_typed(spark, folder, "stop_times")))


def stop_reachability(spark: SparkSession, folder: str, origin: str = "1") -> DataFrame:
    """Least number of directed hops from the central interchange to each stop."""
    return network.reachability(network.stop_links(_typed(spark, folder, "stop_times")), origin)


# ---- reference SQL (DuckDB dialect, over the raw tables as views) ----------
# Plain restatements of the jobs above, used by the tests as a second engine.

STOP_CALL_COUNTS_SQL = """
WITH st AS (SELECT NULLIF(stop_id, '') AS stop_id, NULLIF(trip_id, '') AS trip_id FROM stop_times)
SELECT c.stop_id, c.calls, c.trips, k.stop_id IS NOT NULL AS known
FROM (SELECT stop_id, count(*) AS calls, count(DISTINCT trip_id) AS trips FROM st WHERE stop_id IS NOT NULL GROUP BY stop_id) c
LEFT JOIN (SELECT DISTINCT stop_id FROM stops WHERE stop_id <> '') k ON k.stop_id = c.stop_id
"""

BUSIEST_STOPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calls DESC, stop_id) AS INTEGER) AS rank, stop_id, calls
FROM (SELECT stop_id, count(*) AS calls FROM stop_times WHERE NULLIF(stop_id, '') IS NOT NULL GROUP BY stop_id)
ORDER BY rank LIMIT 20
"""

TRIP_SPANS_SQL = typed_ctes("stop_times") + """
SELECT trip_id, count(*) AS calls, min(departure_time) AS first_departure, max(arrival_time) AS last_arrival,
       max(arrival_time) - min(departure_time) AS span_seconds
FROM t_stop_times WHERE trip_id IS NOT NULL GROUP BY trip_id
"""

DUPLICATE_STOP_TIMES_SQL = """
SELECT trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, pickup_type, drop_off_type,
       shape_dist_traveled, timepoint, count(*) AS copies
FROM stop_times GROUP BY ALL HAVING count(*) > 1
"""

SERVICES_WITHOUT_CALENDAR_SQL = """
SELECT t.service_id, count(DISTINCT NULLIF(t.trip_id, '')) AS trips,
       EXISTS (SELECT 1 FROM calendar_dates d WHERE d.service_id = t.service_id) AS in_calendar_dates
FROM trips t
WHERE NULLIF(t.service_id, '') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM calendar c WHERE c.service_id = t.service_id)
GROUP BY t.service_id
"""


def _orphan_sql(name: str, child: str, col: str, parents) -> str:
    exists = " OR ".join(f"EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.v)" for pt, pc in parents)
    return (
        f"SELECT '{name}' AS reference, count(*) AS rows, count(DISTINCT v) AS missing "
        f"FROM (SELECT {col} AS v FROM {child}) c WHERE v IS NOT NULL AND v <> '' AND NOT ({exists})"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*r) for r in stats.REFERENCES)

AGENCY_SUMMARY_SQL = """
WITH ag AS (SELECT DISTINCT NULLIF(agency_id, '') AS a FROM agency WHERE NULLIF(agency_id, '') IS NOT NULL),
ar AS (SELECT DISTINCT NULLIF(agency_id, '') AS a, NULLIF(route_id, '') AS r FROM routes),
rt AS (SELECT DISTINCT NULLIF(route_id, '') AS r, NULLIF(trip_id, '') AS t FROM trips),
ts AS (SELECT DISTINCT NULLIF(trip_id, '') AS t, NULLIF(stop_id, '') AS s FROM stop_times)
SELECT ag.a AS agency_id,
  (SELECT count(DISTINCT ar.r) FROM ar WHERE ar.a = ag.a) AS routes,
  (SELECT count(DISTINCT rt.t) FROM ar JOIN rt ON rt.r = ar.r WHERE ar.a = ag.a) AS trips,
  (SELECT count(DISTINCT ts.s) FROM ar JOIN rt ON rt.r = ar.r JOIN ts ON ts.t = rt.t WHERE ar.a = ag.a) AS stops
FROM ag
"""

FARE_BY_ROUTE_SQL = typed_ctes("routes", "fare_rules", "fare_attributes") + """
SELECT r.route_id, fr.fare_id, fa.price, fa.currency_type
FROM (SELECT DISTINCT id AS route_id FROM t_routes WHERE id IS NOT NULL) r
LEFT JOIN (SELECT DISTINCT route_id, fare_id FROM t_fare_rules WHERE route_id IS NOT NULL AND fare_id IS NOT NULL) fr ON fr.route_id = r.route_id
LEFT JOIN t_fare_attributes fa ON fa.fare_id = fr.fare_id
"""

_SERVICE_DATES_CTE = """,
weekly AS (
  SELECT service_id, date FROM (
    SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
           CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM t_calendar WHERE start_date <= end_date) x
  WHERE (CASE dayofweek(date) WHEN 0 THEN sunday WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday
         WHEN 4 THEN thursday WHEN 5 THEN friday ELSE saturday END) = 1),
added AS (SELECT service_id, date FROM t_calendar_dates WHERE exception_type = 1 AND date IS NOT NULL),
removed AS (SELECT service_id, date FROM t_calendar_dates WHERE exception_type = 2 AND date IS NOT NULL),
sd AS (
  SELECT DISTINCT service_id, date FROM (SELECT * FROM weekly UNION ALL SELECT * FROM added) u
  WHERE NOT EXISTS (SELECT 1 FROM removed r WHERE r.service_id IS NOT DISTINCT FROM u.service_id AND r.date = u.date))
"""

SERVICE_DATES_SQL = typed_ctes("calendar", "calendar_dates").rstrip() + _SERVICE_DATES_CTE + "SELECT service_id, date FROM sd\n"

DAILY_TRIP_COUNTS_SQL = typed_ctes("calendar", "calendar_dates", "trips").rstrip() + _SERVICE_DATES_CTE + """
SELECT sd.date, t.route_id, count(DISTINCT t.id) AS trips
FROM t_trips t JOIN sd ON sd.service_id = t.service_id WHERE t.id IS NOT NULL
GROUP BY sd.date, t.route_id
"""

STOP_DAILY_CALLS_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
rt AS (SELECT DISTINCT t.id AS trip_id, sd.date FROM t_trips t JOIN sd ON sd.service_id = t.service_id)
SELECT st.stop_id, rt.date, count(*) AS calls
FROM t_stop_times st JOIN rt ON rt.trip_id = st.trip_id WHERE st.stop_id IS NOT NULL
GROUP BY st.stop_id, rt.date
"""

STOP_DEPARTURES_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """
SELECT st.trip_id, st.stop_sequence, st.arrival_time, st.departure_time
FROM t_stop_times st
WHERE st.stop_id = '1'
  AND st.trip_id IN (SELECT t.id FROM t_trips t JOIN sd ON sd.service_id = t.service_id WHERE sd.date = DATE '2026-05-01')
"""

TRIPS_PER_HOUR_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
run AS (SELECT DISTINCT t.id AS trip_id, t.route_id, t.direction_id FROM t_trips t JOIN sd ON sd.service_id = t.service_id
        WHERE sd.date = DATE '2026-03-04' AND t.id IS NOT NULL),
starts AS (SELECT trip_id, min(departure_time) AS s FROM t_stop_times WHERE departure_time IS NOT NULL GROUP BY trip_id)
SELECT run.route_id, run.direction_id, CAST(starts.s // 3600 AS INTEGER) AS hour, count(DISTINCT run.trip_id) AS trips
FROM run JOIN starts ON starts.trip_id = run.trip_id
GROUP BY run.route_id, run.direction_id, CAST(starts.s // 3600 AS INTEGER)
"""

_ORDERED_CALLS_CTE = """,
c AS (SELECT DISTINCT trip_id, arrival_time, departure_time, stop_id, stop_sequence, stop_headsign, pickup_type,
             drop_off_type, shape_dist_traveled, timepoint
      FROM t_stop_times WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL),
o AS (SELECT *, row_number() OVER w - 1 AS position, lead(stop_id) OVER w AS next_stop,
             lead(arrival_time) OVER w AS next_arrival, lead(1) OVER w AS has_next,
             lag(departure_time) OVER w AS previous_departure
      FROM c WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence, stop_id NULLS FIRST, arrival_time NULLS LAST,
             departure_time NULLS LAST, stop_headsign NULLS FIRST, pickup_type NULLS FIRST, drop_off_type NULLS FIRST,
             shape_dist_traveled NULLS FIRST, timepoint NULLS FIRST)),
seg AS (SELECT trip_id, CAST(position AS INTEGER) AS position, stop_id AS from_stop, next_stop AS to_stop,
               departure_time AS departs, next_arrival AS arrives, next_arrival - departure_time AS run_seconds
        FROM o WHERE has_next IS NOT NULL)
"""

TRIP_SEGMENTS_SQL = typed_ctes("stop_times").rstrip() + _ORDERED_CALLS_CTE + "SELECT * FROM seg\n"

STOP_LINKS_SQL = typed_ctes("stop_times").rstrip() + _ORDERED_CALLS_CTE + """
SELECT from_stop, to_stop, count(*) AS segments, count(DISTINCT trip_id) AS trips, min(run_seconds) AS min_run_seconds
FROM seg WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL GROUP BY from_stop, to_stop
"""

TRIP_TIME_VIOLATIONS_SQL = typed_ctes("stop_times").rstrip() + _ORDERED_CALLS_CTE + """
SELECT trip_id, CAST(position AS INTEGER) AS position, 'departs_before_arrival' AS kind, stop_id FROM o
WHERE departure_time < arrival_time
UNION ALL
SELECT trip_id, CAST(position AS INTEGER) AS position, 'arrives_before_previous' AS kind, stop_id FROM o
WHERE arrival_time < previous_departure
"""

ROUTE_PATTERNS_SQL = typed_ctes("trips", "stop_times").rstrip() + _ORDERED_CALLS_CTE + """,
p AS (SELECT trip_id, list(stop_id ORDER BY position) AS pattern FROM o GROUP BY trip_id),
tr AS (SELECT DISTINCT id AS trip_id, route_id, direction_id FROM t_trips WHERE id IS NOT NULL)
SELECT tr.route_id, tr.direction_id, p.pattern, CAST(len(p.pattern) AS INTEGER) AS stops, count(*) AS trips
FROM tr JOIN p ON p.trip_id = tr.trip_id GROUP BY tr.route_id, tr.direction_id, p.pattern
"""

STATION_ROOTS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT stop_id FROM stops),
par AS (SELECT stop_id, min(CASE WHEN parent_station <> '' THEN parent_station END) AS p FROM stops GROUP BY stop_id),
walk(s, cur, depth, seen, looped) AS (
  SELECT stop_id, stop_id, 0, [stop_id], false FROM ids
  UNION ALL
  SELECT w.s, par.p, w.depth + 1, list_append(w.seen, par.p), list_contains(w.seen, par.p)
  FROM walk w JOIN par ON par.stop_id = w.cur JOIN ids ON ids.stop_id = par.p
  WHERE NOT w.looped),
last AS (SELECT s, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(looped) AS looped FROM walk GROUP BY s)
SELECT last.s AS stop_id,
       CASE WHEN looped THEN NULL ELSE last.cur END AS root,
       CASE WHEN looped THEN NULL ELSE CAST(last.depth AS INTEGER) END AS depth,
       CASE WHEN looped THEN false
            ELSE (par.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.stop_id = par.p)) END AS dangling
FROM last JOIN par ON par.stop_id = last.cur
"""

NETWORK_COMPONENTS_SQL = typed_ctes("stop_times").rstrip() + _ORDERED_CALLS_CTE + """,
links AS (SELECT DISTINCT from_stop AS a, to_stop AS b FROM seg WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL),
e AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT a AS node FROM e UNION SELECT b FROM e),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT r.a, e.b FROM reach r JOIN e ON e.a = r.b)
SELECT a AS stop_id, min(b) AS component, count(*) AS size FROM reach GROUP BY a
"""
NETWORK_COMPONENTS_SQL = NETWORK_COMPONENTS_SQL.replace("WITH ", "WITH RECURSIVE ", 1)

STOP_REACHABILITY_SQL = typed_ctes("stop_times").rstrip() + _ORDERED_CALLS_CTE + """,
e AS (SELECT DISTINCT from_stop AS a, to_stop AS b FROM seg WHERE from_stop IS NOT NULL AND to_stop IS NOT NULL AND from_stop <> to_stop),
n AS (SELECT count(*) AS k FROM (SELECT a FROM e UNION SELECT b FROM e)),
bfs(stop_id, hops) AS (
  SELECT '1', 0
  UNION
  SELECT e.b, bfs.hops + 1 FROM bfs JOIN e ON e.a = bfs.stop_id WHERE bfs.hops < (SELECT k FROM n))
SELECT stop_id, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY stop_id
"""
STOP_REACHABILITY_SQL = STOP_REACHABILITY_SQL.replace("WITH ", "WITH RECURSIVE ", 1)

STOP_HEADWAYS_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
tr AS (SELECT DISTINCT t.id AS trip_id, t.route_id, t.direction_id FROM t_trips t JOIN sd ON sd.service_id = t.service_id
       WHERE sd.date = DATE '2026-03-04'),
st AS (SELECT DISTINCT trip_id, stop_id, departure_time FROM t_stop_times
       WHERE stop_id IS NOT NULL AND departure_time IS NOT NULL AND trip_id IN (SELECT trip_id FROM tr)),
c AS (SELECT st.stop_id, tr.route_id, tr.direction_id, st.trip_id, st.departure_time FROM st JOIN tr ON tr.trip_id = st.trip_id),
g AS (SELECT stop_id, route_id, direction_id,
             lead(departure_time) OVER (PARTITION BY stop_id, route_id, direction_id ORDER BY departure_time, trip_id) - departure_time AS gap
      FROM c)
SELECT stop_id, route_id, direction_id, count(*) AS departures, min(gap) AS min_headway, max(gap) AS max_headway,
       avg(gap) AS mean_headway
FROM g GROUP BY stop_id, route_id, direction_id
"""

PEAK_VEHICLES_SQL = typed_ctes("routes", "calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
spans AS (SELECT trip_id, min(departure_time) AS f, max(arrival_time) AS l FROM t_stop_times GROUP BY trip_id
          HAVING max(arrival_time) > min(departure_time)),
o AS (SELECT DISTINCT r.agency_id, t.id AS trip_id, spans.f, spans.l FROM t_trips t JOIN sd ON sd.service_id = t.service_id
      JOIN t_routes r ON r.id = t.route_id JOIN spans ON spans.trip_id = t.id WHERE sd.date = DATE '2026-03-04'),
m AS (SELECT s.agency_id, s.f, count(*) AS n FROM (SELECT DISTINCT agency_id, f FROM o) s
      JOIN o ON o.agency_id IS NOT DISTINCT FROM s.agency_id AND o.f <= s.f AND s.f < o.l GROUP BY s.agency_id, s.f),
p AS (SELECT agency_id, n, f, row_number() OVER (PARTITION BY agency_id ORDER BY n DESC, f) AS k FROM m)
SELECT p.agency_id, (SELECT count(*) FROM o WHERE o.agency_id IS NOT DISTINCT FROM p.agency_id) AS trips, p.n AS vehicles, p.f AS peak_from
FROM p WHERE k = 1
"""

ROUTE_SERVICE_SPAN_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
tr AS (SELECT DISTINCT t.id AS trip_id, t.route_id, t.direction_id FROM t_trips t JOIN sd ON sd.service_id = t.service_id
       WHERE sd.date = DATE '2026-03-04' AND t.id IS NOT NULL),
spans AS (SELECT trip_id, min(departure_time) AS f, max(arrival_time) AS l FROM t_stop_times
          WHERE trip_id IN (SELECT trip_id FROM tr) GROUP BY trip_id)
SELECT tr.route_id, tr.direction_id, count(*) AS trips, min(spans.f) AS first_departure, max(spans.l) AS last_arrival,
       max(spans.l) - min(spans.f) AS span_seconds
FROM tr LEFT JOIN spans ON spans.trip_id = tr.trip_id
GROUP BY tr.route_id, tr.direction_id
"""

BLOCK_CONFLICTS_SQL = typed_ctes("calendar", "calendar_dates", "trips", "stop_times").rstrip() + _SERVICE_DATES_CTE + """,
spans AS (SELECT trip_id, min(departure_time) AS f, max(arrival_time) AS l FROM t_stop_times GROUP BY trip_id
          HAVING max(arrival_time) > min(departure_time)),
b AS (SELECT DISTINCT t.block_id, t.id AS trip_id, sd.date, spans.f, spans.l FROM t_trips t JOIN sd ON sd.service_id = t.service_id
      JOIN spans ON spans.trip_id = t.id WHERE t.block_id IS NOT NULL)
SELECT x.block_id, x.trip_id, y.trip_id AS other_trip_id, count(*) AS dates, min(x.date) AS first_date
FROM b x JOIN b y ON x.block_id = y.block_id AND x.date = y.date AND x.trip_id < y.trip_id AND x.f < y.l AND y.f < x.l
GROUP BY x.block_id, x.trip_id, y.trip_id
"""
