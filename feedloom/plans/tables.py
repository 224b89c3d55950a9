"""Jobs that type raw feed tables and compute the two views from a feed folder.

Each job takes a session and the folder holding the raw tables, and returns a
DataFrame. The ``typed_*`` jobs also publish their table to the database
``transit`` (whole-table overwrite) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.duckdb_typing import typed_ctes, typed_ctes_with_id, typed_select_with_id
from feedloom.operators import views
from feedloom.operators.typing import type_table
from feedloom.plans.publish import replace_table
from feedloom.sources.feed import read_raw_table
from feedloom.specs import FEED_TABLES


def typed(spark: SparkSession, folder: str, table: str, with_ids: bool = True) -> DataFrame:
    """Typed form of one raw table, computed on the fly (nothing written)."""
    return type_table(read_raw_table(spark, folder, table), table, with_ids=with_ids)


def publish_typed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Type one raw table and publish it as ``transit.<table>``; return the stored rows."""
    return replace_table(typed(spark, folder, table), table)


def typed_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Operators, with agency_id as the key column id."""
    return publish_typed(spark, folder, "agency")


def typed_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly service patterns: flags as tinyint, validity dates as dates, row ids."""
    return publish_typed(spark, folder, "calendar")


def typed_calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One-day service exceptions, with row ids."""
    return publish_typed(spark, folder, "calendar_dates")


def typed_fare_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Fare products: price as float, payment and transfer fields as integers."""
    return publish_typed(spark, folder, "fare_attributes")


def typed_fare_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fare rules as text, with row ids."""
    return publish_typed(spark, folder, "fare_rules")


def typed_feed_info(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher and validity record, with dates typed."""
    return publish_typed(spark, folder, "feed_info")


def typed_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes, with route_id as id and route_type as canonical integer text."""
    return publish_typed(spark, folder, "routes")


def typed_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Path points: coordinates as doubles, sequence as integer."""
    return publish_typed(spark, folder, "shapes")


def typed_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Stop times: times as seconds past midnight, codes as integers, row ids."""
    return publish_typed(spark, folder, "stop_times")


def typed_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stops, with stop_id as id, coordinates as doubles, codes as tinyint."""
    return publish_typed(spark, folder, "stops")


def typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, with trip_id as id and direction and access codes as tinyint."""
    return publish_typed(spark, folder, "trips")


def route_to_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stops served per route and direction, with the highest stop position."""
    return views.route_to_stop(
        typed(spark, folder, "trips"),
        typed(spark, folder, "stop_times", with_ids=False),
        typed(spark, folder, "stops"),
    )


def trip_calls_at_known_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Stop times joined to their trip and stop rows, with multiplicity."""
    return views.trip_stops(
        typed(spark, folder, "trips"),
        typed(spark, folder, "stop_times", with_ids=False),
        typed(spark, folder, "stops"),
    )


def service_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows joined to trips and their stop times, with multiplicity."""
    return views.service_calls(
        typed(spark, folder, "calendar", with_ids=False),
        typed(spark, folder, "trips"),
        typed(spark, folder, "stop_times", with_ids=False),
    )


def stop_times_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Every call with route, validity dates and weekday flags, per service period."""
    return views.stop_times_by_stop(
        typed(spark, folder, "calendar", with_ids=False),
        typed(spark, folder, "trips"),
        typed(spark, folder, "stop_times"),
    )


# ---- reference SQL (DuckDB dialect, over the raw tables as views) ----------
# Plain restatements of the jobs above, used by the tests as a second engine.

TYPED_TABLE_SQL = {t: typed_select_with_id(t) for t in FEED_TABLES}

ROUTE_TO_STOP_SQL = typed_ctes("trips", "stop_times", "stops") + """
SELECT t.route_id || s.id || CAST(t.direction_id AS VARCHAR) AS id, t.route_id, s.id AS stop_id,
       t.direction_id, max(st.stop_sequence) AS stop_sequence
FROM t_trips t JOIN t_stop_times st ON t.id = st.trip_id JOIN t_stops s ON s.id = st.stop_id
GROUP BY t.route_id, s.id, t.direction_id
"""

TRIP_CALLS_AT_KNOWN_STOPS_SQL = typed_ctes("trips", "stop_times", "stops") + """
SELECT t.route_id, t.direction_id, st.trip_id, st.stop_id, st.stop_sequence
FROM t_trips t JOIN t_stop_times st ON t.id = st.trip_id JOIN t_stops s ON s.id = st.stop_id
"""

SERVICE_CALLS_SQL = typed_ctes("calendar", "trips", "stop_times") + """
SELECT st.trip_id, st.stop_id, st.arrival_time, st.stop_sequence, c.start_date, c.end_date, t.route_id
FROM t_calendar c JOIN t_trips t ON t.service_id = c.service_id JOIN t_stop_times st ON st.trip_id = t.id
"""

STOP_TIMES_BY_STOP_SQL = typed_ctes_with_id("calendar", "trips", "stop_times") + """
SELECT DISTINCT st.id, st.trip_id, st.arrival_time, st.departure_time, st.stop_id, st.stop_sequence,
       st.stop_headsign, st.pickup_type, st.drop_off_type, st.shape_dist_traveled, c.start_date, c.end_date,
       c.monday, c.tuesday, c.wednesday, c.thursday, c.friday, c.saturday, c.sunday, t.route_id
FROM t_calendar c JOIN t_trips t ON t.service_id = c.service_id JOIN t_stop_times st ON st.trip_id = t.id
"""
