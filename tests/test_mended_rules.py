"""Blank services and fares, vehicles at the peak, values with a line end, ids of shuffled rows, refreshes that leave other tables alone, and small counts of trips."""

import datetime as dt

from pyspark.sql import functions as F

from feedloom.functions.parsing import DATE_PATTERN, DECIMAL_PATTERN, INT_PATTERN, TIME_PATTERN
from feedloom.operators.keys import with_row_id
from feedloom.operators.schedule import peak_vehicles, service_dates
from feedloom.plans.load import refresh_one_table
from feedloom.sources.archives import table_of
from helpers import data_dir

DAY = dt.date(2026, 3, 4)
CALENDAR = "service_id string, sunday int, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, start_date date, end_date date"
EXCEPTIONS = "service_id string, date date, exception_type int"


def test_values_end_where_their_pattern_ends(spark):
    for pattern, good in ((INT_PATTERN, "12"), (DECIMAL_PATTERN, "1.5"), (DATE_PATTERN, "20260101"), (TIME_PATTERN, "08:00:00")):
        rows = spark.createDataFrame([(good + end,) for end in ("", "\n", "\r", "\r\n", " ")], "v string")
        assert [r.v for r in rows.where(F.col("v").rlike(pattern)).collect()] == [good]


def test_row_ids_are_unique_after_a_shuffle_into_many_partitions(spark):
    rows = spark.range(20_000).select((F.col("id") % 700).cast("string").alias("a")).repartition(64)
    assert with_row_id(rows, ["a"]).select("id").distinct().count() == 20_000


def test_a_refresh_writes_its_own_table_only(spark):
    result = refresh_one_table(spark, data_dir("sf0.001"), database="refresh_only").first()
    published = {t.name for t in spark.catalog.listTables("refresh_only")} if spark.catalog.databaseExists("refresh_only") else set()
    assert published == ({"stops"} if result.replaced else set())


def test_removals_also_hold_for_a_blank_service(spark):
    calendar = spark.createDataFrame([(s, *[1] * 7, DAY, DAY) for s in (None, "A", "B")], CALENDAR)
    removed = spark.createDataFrame([(None, DAY, 2), ("A", DAY, 2)], EXCEPTIONS)
    assert [r.service_id for r in service_dates(calendar, removed).collect()] == ["B"]


def test_only_entries_that_leave_the_archive_feed_no_table():
    assert [table_of(n) for n in ("/stops.txt", "a/stops.txt", "../stops.txt", "/../stops.txt", "a/../../stops.txt")] == ["stops", "stops", None, None, None]


def test_a_vehicle_can_start_again_in_the_second_it_arrives(spark):
    routes = spark.createDataFrame([("R", "X"), ("N", None)], "id string, agency_id string")
    trips = spark.createDataFrame([("1", "R", "A"), ("2", "R", "A"), ("3", "R", "A"), ("4", "N", "A"), ("5", "R", "off"), ("6", "R", "A")], "id string, route_id string, service_id string")
    times = [("1", 100, 200), ("2", 200, 300), ("3", 250, 400), ("4", 50, 60), ("5", 100, 400), ("6", 100, 100)]
    stop_times = spark.createDataFrame(times, "trip_id string, departure_time int, arrival_time int")
    found = peak_vehicles(routes, trips, stop_times, spark.createDataFrame([("A", *[1] * 7, DAY, DAY)], CALENDAR), spark.createDataFrame([], EXCEPTIONS), DAY)
    assert {tuple(r) for r in found.collect()} == {("X", 3, 2, 250), (None, 1, 1, 50)}
