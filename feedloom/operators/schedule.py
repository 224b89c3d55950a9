"""Service calendars: on which dates services, trips and calls run.

``service_dates`` expands weekly patterns and one-day exceptions into
(service_id, date) rows. The per-date counts never expand every trip or call
by every date: trips are first grouped by the set of services they run under
(there are few such sets), calls and trips are counted per set, and only the
counts are spread over that set's dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUNDAY_FIRST = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def _flag_for(date: Column) -> Column:
    """The calendar flag column that applies to ``date`` (Spark's dayofweek: 1 is Sunday)."""
    return F.element_at(F.array(*[F.col(d).cast("int") for d in SUNDAY_FIRST]), F.dayofweek(date))


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """(service_id, date) for every date on which a service runs; removals win."""
    cal = calendar.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    weekly = (
        cal.select("service_id", *SUNDAY_FIRST, F.explode(F.sequence("start_date", "end_date")).alias("date"))
        .where(_flag_for(F.col("date")) == 1)
        .select("service_id", "date")
    )
    exc = calendar_dates.where(F.col("date").isNotNull())
    added = exc.where(F.col("exception_type") == 1).select("service_id", "date")
    removed = exc.where(F.col("exception_type") == 2).select(F.col("service_id").alias("off_service"), F.col("date").alias("off_date")).distinct()
    running = weekly.unionByName(added).distinct()
    # A blank service_id names a service like any other.
    return running.join(removed, F.col("service_id").eqNullSafe(F.col("off_service")) & (F.col("date") == F.col("off_date")), "left_anti")


def services_on(calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """service_id values running on one date, by the same rules as ``service_dates``."""
    d = F.lit(day)
    weekly = calendar.where(
        (F.col("start_date") <= d) & (F.col("end_date") >= d) & (_flag_for(d) == 1)
    ).select("service_id")
    exc = calendar_dates.where(F.col("date") == d)
    added = exc.where(F.col("exception_type") == 1).select("service_id")
    removed = exc.where(F.col("exception_type") == 2).select(F.col("service_id").alias("off_service")).distinct()
    return weekly.unionByName(added).distinct().join(removed, F.col("service_id").eqNullSafe(F.col("off_service")), "left_anti")


def trips_on(trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """Distinct trip_id values with some trips row whose service runs on ``day``."""
    running = services_on(calendar, calendar_dates, day)
    return trips.join(running, "service_id", "left_semi").select(F.col("id").alias("trip_id")).distinct()


def _service_sets(trips: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` group of trips rows, the sorted set of services named."""
    return (
        trips.where(F.col("service_id").isNotNull())
        .groupBy(*by)
        .agg(F.array_sort(F.collect_set("service_id")).alias("services"))
    )


def _set_dates(service_sets: DataFrame, dates: DataFrame) -> DataFrame:
    """(services, date) for every date on which at least one service of the set runs."""
    sets = service_sets.select("services").distinct()
    members = sets.select("services", F.explode("services").alias("service_id"))
    return members.join(dates, "service_id").select("services", "date").distinct()


def daily_trip_counts(trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct trips per (date, route_id) from typed trips and ``service_dates``."""
    tr = trips.select(F.col("id").alias("trip_id"), "route_id", "service_id").where(F.col("trip_id").isNotNull())
    sets = _service_sets(tr, ["trip_id", "route_id"])
    per_set = sets.groupBy("route_id", "services").agg(F.count(F.lit(1)).alias("n"))
    spread = per_set.join(_set_dates(sets, dates), "services")
    return spread.groupBy("date", "route_id").agg(F.sum("n").cast("long").alias("trips"))


def stop_daily_calls(stop_times: DataFrame, trips: DataFrame, dates: DataFrame) -> DataFrame:
    """Calls per (stop_id, date) from typed stop_times, trips and ``service_dates``.

    A set's dates travel in one row and are spread out only once all counts of a
    stop are together, in as many tasks as the session gives any shuffle: the
    few bytes before say nothing about the rows to come.
    """
    tr = trips.select(F.col("id").alias("trip_id"), "service_id").where(F.col("trip_id").isNotNull())
    sets = _service_sets(tr, ["trip_id"])
    st = stop_times.select("trip_id", "stop_id").where(F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull())
    per_set = st.join(sets, "trip_id").groupBy("stop_id", "services").agg(F.count(F.lit(1)).alias("n"))
    running = _set_dates(sets, dates).groupBy("services").agg(F.collect_list("date").alias("dates"))
    tasks = int(stop_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_stop = per_set.join(running, "services").select("stop_id", "dates", "n").repartition(tasks, "stop_id")
    spread = by_stop.select("stop_id", F.explode("dates").alias("date"), "n")
    return spread.groupBy("stop_id", "date").agg(F.sum("n").cast("long").alias("calls"))


def trips_per_hour(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """Trips starting in each hour of ``day`` per (route_id, direction_id)."""
    running = services_on(calendar, calendar_dates, day)
    tr = (
        trips.join(running, "service_id", "left_semi")
        .select(F.col("id").alias("trip_id"), "route_id", "direction_id")
        .where(F.col("trip_id").isNotNull())
        .distinct()
    )
    st = stop_times.select("trip_id", "departure_time").where(F.col("departure_time").isNotNull())
    starts = st.join(tr.select("trip_id").distinct(), "trip_id", "left_semi").groupBy("trip_id").agg(
        F.min("departure_time").alias("start")
    )
    hours = tr.join(starts, "trip_id").select("trip_id", "route_id", "direction_id", F.floor(F.col("start") / 3600).cast("int").alias("hour"))
    return hours.groupBy("route_id", "direction_id", "hour").agg(F.count_distinct("trip_id").cast("long").alias("trips"))


def stop_departures(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, stop_id: str, day: dt.date) -> DataFrame:
    """Calls at one stop on one date, one row per stop_times row (repeats kept)."""
    st = stop_times.where(F.col("stop_id") == F.lit(stop_id))
    running = trips_on(trips, calendar, calendar_dates, day)
    return st.join(running, "trip_id", "left_semi").select("trip_id", "stop_sequence", "arrival_time", "departure_time")


def stop_headways(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """Spacing of departures per (stop, route, direction) on one service date.

    Departures are the distinct (trip, departure time) pairs of calls at the
    stop by trips running on ``day``; a trip counts under every (route,
    direction) of its trips rows whose service runs that day. Headways are the gaps between consecutive
    departures in time order. One window per (stop, route, direction) holds
    one day's departures of one route at one stop, which a timetable bounds.
    """
    tr = (
        trips.join(services_on(calendar, calendar_dates, day), "service_id", "left_semi")
        .select(F.col("id").alias("trip_id"), "route_id", "direction_id")
        .distinct()
    )
    st = (
        stop_times.select("trip_id", "stop_id", "departure_time")
        .where(F.col("stop_id").isNotNull() & F.col("departure_time").isNotNull())
    )
    w = Window.partitionBy("stop_id", "route_id", "direction_id").orderBy("departure_time", "trip_id")
    # In this order equal departures stand next to each other, so no task has to remember those it has seen.
    departure = F.struct("departure_time", "trip_id")
    calls = st.join(tr, "trip_id").withColumn("_again", F.lag(departure).over(w).eqNullSafe(departure)).where("NOT _again")
    gaps = calls.select("stop_id", "route_id", "direction_id", (F.lead("departure_time").over(w) - F.col("departure_time")).alias("gap"))
    return gaps.groupBy("stop_id", "route_id", "direction_id").agg(
        F.count(F.lit(1)).cast("long").alias("departures"),
        F.min("gap").alias("min_headway"),
        F.max("gap").alias("max_headway"),
        F.avg("gap").alias("mean_headway"),
    )


def route_service_span(trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """Trips, first departure, last arrival and service span per (route, direction) on one date.

    A trip counts under the (route, direction) of each of its trips rows whose
    service runs on ``day``. Each trip's first departure and last arrival are
    aggregated per trip first (map-side combined), so the per-route step sees
    one row per trip, never the calls.
    """
    running = services_on(calendar, calendar_dates, day)
    tr = (
        trips.join(running, "service_id", "left_semi")
        .select(F.col("id").alias("trip_id"), "route_id", "direction_id")
        .where(F.col("trip_id").isNotNull())
        .distinct()
    )
    spans = (
        stop_times.select("trip_id", "departure_time", "arrival_time")
        .join(tr.select("trip_id").distinct(), "trip_id", "left_semi")
        .groupBy("trip_id")
        .agg(F.min("departure_time").alias("_first"), F.max("arrival_time").alias("_last"))
    )
    per_route = tr.join(spans, "trip_id", "left").groupBy("route_id", "direction_id").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.min("_first").alias("first_departure"),
        F.max("_last").alias("last_arrival"),
    )
    return per_route.withColumn("span_seconds", F.col("last_arrival") - F.col("first_departure"))


def peak_vehicles(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, day: dt.date) -> DataFrame:
    """Most trips of each agency on the road at one moment of ``day``, and when that is first so.

    A trip is on the road from its first departure until just before its last
    arrival. Departures and arrivals are summed per agency and second before
    the running total, so an agency's window holds a timetable's seconds, not
    its trips. Trips without both times, or that end no later than they start,
    are left out; a missing ``agency_id`` is an agency of its own.
    """
    running = trips.join(services_on(calendar, calendar_dates, day), "service_id", "left_semi").select(F.col("id").alias("trip_id"), "route_id")
    agencies = routes.select(F.col("id").alias("route_id"), "agency_id")
    operated = running.join(agencies, "route_id").select("trip_id", "agency_id").distinct()
    spans = stop_times.groupBy("trip_id").agg(F.min("departure_time").alias("start"), F.max("arrival_time").alias("end")).where("end > start")
    changes = operated.join(spans, "trip_id").select("agency_id", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by")))).alias("change"))
    moments = changes.groupBy("agency_id", "change.at").agg(F.sum("change.by").alias("by"), F.count_if(F.col("change.by") == 1).alias("started"))
    on_road = moments.withColumn("vehicles", F.sum("by").over(Window.partitionBy("agency_id").orderBy("at")))
    peak = F.max(F.struct("vehicles", (-F.col("at")).alias("before")))
    return on_road.groupBy("agency_id").agg(F.sum("started").alias("trips"), peak.alias("peak")).select("agency_id", "trips", "peak.vehicles", (-F.col("peak.before")).cast("int").alias("peak_from"))


WEEKDAYS = (*SUNDAY_FIRST[1:], SUNDAY_FIRST[0])


def weekly_patterns(dates: DataFrame) -> DataFrame:
    """One weekly pattern with exceptions for each service of ``dates`` (service_id, date).

    A weekday is on if the service runs on more than half of its dates between
    the first and the last, which needs the fewest exceptions. ``added`` and
    ``removed`` list the dates that differ from the pattern. A service's dates
    are gathered into one row: no more than there are days in its timetable.
    """
    days = dates.groupBy("service_id").agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.array_sort(F.collect_set("date")).alias("_runs"))
    length = F.date_diff("end_date", "start_date")

    def flag(number: int) -> Column:
        """Whether the weekday (0 is Monday) is on."""
        first = F.pmod(F.lit(number) - F.weekday("start_date"), F.lit(7))
        there = F.floor((length - first) / 7) + 1
        return (2 * F.size(F.filter("_runs", lambda d: F.weekday(d) == number)) > there).cast("tinyint")

    flagged = days.select("*", *[flag(k).alias(name) for k, name in enumerate(WEEKDAYS)])
    week = F.array(*WEEKDAYS)
    planned = F.filter(F.sequence("start_date", "end_date"), lambda d: F.get(week, F.weekday(d)) == 1)
    return flagged.select(
        "service_id", *WEEKDAYS, "start_date", "end_date",
        F.filter("_runs", lambda d: F.get(week, F.weekday(d)) == 0).alias("added"),
        F.array_sort(F.array_except(planned, "_runs")).alias("removed"),
    )


#: Trips are compared with those on the road in the same stretch of this many seconds.
STRETCH = 1800


def block_conflicts(trips: DataFrame, stop_times: DataFrame, dates: DataFrame) -> DataFrame:
    """Pairs of trips that one vehicle (block) is to run at the same time, with the number of such dates and the first.

    Trips meet only trips of their block that are on the road in the same
    stretch of time, so a long block costs its conflicts, not its pairs. Dates
    are compared once for each pair of service sets. Trips without both times,
    or that end no later than they start, are left out.
    """
    spans = stop_times.groupBy("trip_id").agg(F.min("departure_time").alias("start"), F.max("arrival_time").alias("end")).where("end > start")
    sets = _service_sets(trips.select(F.col("id").alias("trip_id"), "block_id", "service_id").where("block_id IS NOT NULL"), ["trip_id", "block_id"])
    stretches = F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))
    on_road = sets.join(spans, "trip_id").select("*", F.explode(stretches).alias("stretch"))
    other = on_road.select("block_id", "stretch", *[F.col(c).alias(f"other_{c}") for c in ("trip_id", "services", "start", "end")])
    # Both are on the road from the later start on: each pair counts in that stretch alone.
    both_from = F.greatest("start", "other_start")
    pairs = (
        on_road.join(other, ["block_id", "stretch"])
        .where((F.col("trip_id") < F.col("other_trip_id")) & (both_from < F.least("end", "other_end")) & (F.floor(both_from / STRETCH) == F.col("stretch")))
        .select("block_id", "trip_id", "other_trip_id", "services", "other_services")
    )
    running = _set_dates(sets, dates)
    common = (
        pairs.select("services", "other_services").distinct()
        .join(running, "services")
        .join(running.select(F.col("services").alias("other_services"), "date"), ["other_services", "date"])
        .groupBy("services", "other_services").agg(F.count(F.lit(1)).alias("dates"), F.min("date").alias("first_date"))
    )
    return pairs.join(common, ["services", "other_services"]).select("block_id", "trip_id", "other_trip_id", "dates", "first_date")
