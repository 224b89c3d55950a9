"""Jobs over large feeds: what is stored or shuffled to give rows their ids."""

import re

from helpers import data_dir
from pyspark.sql import functions as F

from feedloom.functions.parsing import parse_time
from feedloom.functions.sql_literals import literal
from feedloom.operators import network
from feedloom.operators.keys import with_row_id
from feedloom.plans import analytics, load, publish, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calls_get_their_ids_without_being_stored(spark):
    assert "ExistingRDD" not in plan_of(tables.stop_times_by_stop(spark, data_dir("sf0.001")))


def test_many_copies_of_one_row_are_numbered_through(spark):
    rows = spark.range(25_000).selectExpr("if(id < 24990, 'same', string(id)) AS a", "id % 2 AS kept")
    ids = with_row_id(rows, ["a"])
    assert ids.select("id").distinct().count() == ids.count() == 25_000
    assert ids.groupBy("kept").count().where("count = 12500").count() == 2


def test_times_are_written_as_they_are_read(spark):
    times = ["08:05:09", "8:05:09", "008:05:09", "123:05:09", "08:60:00", "8:5:09", "", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(literal(F.col("t"), "time", False).alias("sql"), parse_time("t").alias("seconds"))
    assert [tuple(r) for r in rows.collect()] == [("'08:05:09'", 29109), ("'08:05:09'", 29109), ("'08:05:09'", 29109), ("'123:05:09'", 443109), *[("NULL", None)] * 4]
    assert "regexp_extract" not in plan_of(rows)


def test_calls_are_dealt_out_once_to_be_ordered(spark):
    plan = re.sub(r"#\d+L?", "", plan_of(analytics.trip_segments(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(trip_id, arrival_time" not in plan


def timetable(spark, trips: int):
    """Ten calls for each trip."""
    calls = spark.range(10 * trips).selectExpr("concat('T', id div 10) AS trip_id", "int(id % 10) AS stop_sequence", "string(id % 10) AS stop_id")
    return calls.selectExpr("*", *[f"CAST(NULL AS INT) AS {c}" for c in network.CALL_COLUMNS if c not in calls.columns])


def test_ordering_a_large_timetable_takes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(network, "CALLS_TOGETHER", 100)
    plan = re.sub(r"#\d+L?", "", plan_of(network.trip_time_violations(timetable(spark, 200))))
    assert "hashpartitioning(trip_id, _stretch, 20)" in plan
    assert "keys=[trip_id, arrival_time" not in plan, "equal calls are next to each other and need no table of all calls"


def test_only_calls_of_long_trips_are_ordered_again_to_estimate_times(spark):
    """All calls are dealt out once; those dealt out besides are picked by their trip before."""
    plan = network.fill_times(timetable(spark, 20))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = [k for k, line in enumerate(plan) if "RepartitionByExpression [trip_id" in line]
    whole = [k for k, end in zip(dealt, [*dealt[1:], len(plan)]) if not any("LeftSemi" in line for line in plan[k:end])]
    assert len(dealt) > 1 and len(whole) == 1


def test_trips_of_a_link_are_counted_where_they_were_ordered(spark):
    plan = re.sub(r"#\d+L?", "", plan_of(analytics.stop_links(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(from_stop, to_stop, trip_id" not in plan
    calls = spark.createDataFrame([("T", k, "AB"[k % 2], 10 * k) for k in range(9)] + [("U", 1, "A", 5), ("U", 2, "B", 7)], "trip_id string, stop_sequence int, stop_id string, arrival_time int")
    calls = calls.selectExpr("*", "arrival_time AS departure_time", *[f"CAST(NULL AS INT) AS {c}" for c in network.CALL_COLUMNS if c not in (*calls.columns, "departure_time")])
    for stretch in (network.STRETCH, 3):
        assert {tuple(r) for r in network.stop_links(calls, stretch).collect()} == {("A", "B", 5, 2, 2), ("B", "A", 4, 1, 10)}


def test_times_are_estimated_without_storing_the_calls(spark):
    assert "ExistingRDD" not in plan_of(analytics.fill_missing_times(spark, data_dir("sf0.001")))


def test_dates_are_spread_out_by_stop(spark):
    """Counts of a stop and date are added up where the dates were spread out, not shuffled again."""
    plan = re.sub(r"#\d+L?", "", plan_of(analytics.stop_daily_calls(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(stop_id, date" not in plan


def test_departures_are_not_held_to_drop_equal_ones(spark):
    plan = re.sub(r"#\d+L?", "", plan_of(analytics.stop_headways(spark, data_dir("sf0.001"))))
    assert "keys=[trip_id, stop_id, departure_time]" not in plan


def test_calls_are_dealt_out_once_to_find_patterns(spark):
    plan = re.sub(r"#\d+L?", "", plan_of(analytics.route_patterns(spark, data_dir("sf0.001"))))
    assert "hashpartitioning(trip_id, arrival_time" not in plan
    calls = spark.createDataFrame([("T", 2, "B", 0.0), ("T", 2, "B", -0.0), ("T", 1, "C", None), ("T", 1, "C", None), ("T", 3, "B", 1.0), ("T", 3, "B", 2.0)], "trip_id string, stop_sequence int, stop_id string, shape_dist_traveled double")
    calls = calls.selectExpr("*", *[f"CAST(NULL AS INT) AS {c}" for c in network.CALL_COLUMNS if c not in calls.columns])
    trips = spark.createDataFrame([("T", "R", 0)], "id string, route_id string, direction_id int")
    assert [tuple(r) for r in network.route_patterns(trips, calls).collect()] == [("R", 0, ["C", "B", "B", "B"], 4, 1)]


def test_staged_rows_are_stored_in_little_space(spark, tmp_path):
    load._stage(spark.range(3), str(tmp_path / "staged"))
    assert list((tmp_path / "staged").glob("*.zstd.parquet"))


def test_published_rows_are_stored_in_little_space(spark):
    assert all(f.endswith(".zstd.parquet") for f in publish.replace_table(spark.range(3), "small_numbers", "versions").inputFiles())
