"""The two published views and the joins beneath them.

All functions take typed tables (as produced by ``type_table``): trips and
stops carry their natural key as ``id``; stop_times carries its row id.

``route_to_stop`` lists the stops each route serves per direction with the
highest stop position seen. ``stop_times_by_stop`` lists every call with its
route, service validity and weekday flags, once per call and service period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

STOP_TIMES_BY_STOP_COLUMNS = (
    "id",
    "trip_id",
    "arrival_time",
    "departure_time",
    "stop_id",
    "stop_sequence",
    "stop_headsign",
    "pickup_type",
    "drop_off_type",
    "shape_dist_traveled",
    "start_date",
    "end_date",
    *WEEKDAYS,
    "route_id",
)


def trip_stops(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Every (stop time, trip row, stop row) combination joined on exact keys.

    Repeated rows on any side multiply, as an inner join does.
    """
    st = stop_times.select("trip_id", "stop_id", "stop_sequence")
    tr = trips.select(F.col("id").alias("_trip"), "route_id", "direction_id")
    sp = stops.select(F.col("id").alias("_stop"))
    return (
        st.join(tr, st.trip_id == tr._trip, "inner")
        .join(sp, st.stop_id == sp._stop, "inner")
        .select("route_id", "direction_id", "trip_id", "stop_id", "stop_sequence")
    )


def route_to_stop(trips: DataFrame, stop_times: DataFrame, stops: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Stops each route serves in each direction, with the largest stop_sequence.

    Grouping happens before the stop check: ``stops`` only filters whole
    groups, so a semi join after the aggregation gives the same rows while the
    busiest stop's calls never meet the stop table. Repeated trips rows are
    removed first, since they cannot change a maximum. ``by`` names extra key
    columns present in all three inputs (such as a feed version), which
    computes the view separately per key.
    """
    by = list(by)
    st = stop_times.select(*by, "trip_id", "stop_id", "stop_sequence")
    tr = trips.select(*by, F.col("id").alias("trip_id"), "route_id", "direction_id").distinct()
    grouped = (
        st.join(tr, [*by, "trip_id"], "inner")
        .groupBy(*by, "route_id", "stop_id", "direction_id")
        .agg(F.max("stop_sequence").alias("stop_sequence"))
    )
    known = stops.select(*by, F.col("id").alias("stop_id")).where(F.col("stop_id").isNotNull())
    served = grouped.join(known, [*by, "stop_id"], "left_semi")
    return served.select(
        *by,
        F.concat("route_id", "stop_id", F.col("direction_id").cast("string")).alias("id"),
        "route_id",
        "stop_id",
        "direction_id",
        "stop_sequence",
    )


def service_calls(calendar: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Every (calendar row, trip row, stop time) combination, before de-duplication."""
    cal = calendar.select(F.col("service_id").alias("_service"), "start_date", "end_date")
    tr = trips.select(F.col("id").alias("_trip"), "service_id", "route_id")
    periods = tr.join(cal, tr.service_id == cal._service, "inner").select("_trip", "route_id", "start_date", "end_date")
    st = stop_times.select("trip_id", "stop_id", "arrival_time", "stop_sequence")
    return st.join(periods, st.trip_id == periods._trip, "inner").select(
        "trip_id", "stop_id", "arrival_time", "stop_sequence", "start_date", "end_date", "route_id"
    )


def stop_times_by_stop(calendar: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Each call once per distinct (service period, route) of its trip.

    The view is a DISTINCT over calendar x trips x stop_times. Because every
    stop time has its own unique id, the distinct rows are exactly the stop
    times joined to the distinct (trip, route, period, flags) combinations, so
    the de-duplication runs on the small trips-by-calendar side and the fact
    table is joined once, with no shuffle of the wide result.
    """
    cal = calendar.select(F.col("service_id").alias("_service"), "start_date", "end_date", *WEEKDAYS)
    tr = trips.select(F.col("id").alias("_trip"), "service_id", "route_id")
    periods = (
        tr.join(cal, tr.service_id == cal._service, "inner")
        .select("_trip", "start_date", "end_date", *WEEKDAYS, "route_id")
        .distinct()
    )
    st = stop_times.select(*STOP_TIMES_BY_STOP_COLUMNS[:10])
    return st.join(periods, st.trip_id == periods._trip, "inner").select(*STOP_TIMES_BY_STOP_COLUMNS)
