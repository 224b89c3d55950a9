"""Properties of row ids, and of the physical plans of the table and analytics jobs."""

import re

import pytest
from helpers import data_dir
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedloom.operators.keys import ID_PATTERN, with_row_id
from feedloom.plans import analytics, tables

VALUES = st.one_of(st.none(), st.sampled_from(["", "a", "b", " a", "a,b", "é"]))
ROWS = st.lists(st.tuples(VALUES, VALUES, VALUES), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=5))
def test_ids_unique_and_unmoved_by_partitioning(spark, rows, parts):
    rows = rows + rows[: len(rows) // 2]  # repeated rows must still get distinct ids
    df = spark.createDataFrame(rows, "x string, y string, z string")

    def ids(frame):
        out = with_row_id(frame, ["x", "y", "z"]).collect()
        return sorted(((r.x, r.y, r.z, r.id) for r in out), key=repr)

    first = ids(df)
    second = ids(df.repartition(parts))
    assert len({r[3] for r in first}) == len(rows)
    assert all(re.fullmatch(ID_PATTERN, r[3]) for r in first)
    assert first == second


BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_departure_board_filter_reaches_the_scan(spark):
    df = analytics.stop_departures(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(stop_id,1)" in plan


def test_route_view_reads_only_needed_columns(spark):
    df = tables.route_to_stop(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(schemas) == sorted(
        ["trip_id:string,stop_id:string,stop_sequence:string", "stop_id:string", "trip_id:string,route_id:string,direction_id:string"]
    )
