"""How rows become script text: in any stored order, with short generated code."""

import contextlib
import io
import re

from feedloom.functions.sql_literals import value_tuple
from feedloom.plans.export import joined_tuples
from feedloom.specs import spec

#: Java never compiles a method of more bytes than this; it then runs many times slower.
LONGEST_COMPILED = 8000


def test_tuples_run_as_compiled_code(spark):
    table = spec("stop_times")
    columns = [c.source for c in table.columns]
    raw = spark.range(1).selectExpr(*[f"CAST(id AS STRING) AS {c}" for c in columns])
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        raw.select(value_tuple(columns, table)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_times_get_two_hour_digits(spark):
    times = {"7:05:00": "'07:05:00'", "07:05:00": "'07:05:00'", "007:05:00": "'07:05:00'", "012:05:00": "'12:05:00'", "112:05:00": "'112:05:00'", "7:5:00": "NULL", "": "NULL", "7:05:00\n": "NULL"}
    raw = spark.createDataFrame([(t,) for t in times], "arrival_time string")
    got = raw.select("arrival_time", value_tuple(["arrival_time"], spec("stop_times")).alias("t")).collect()
    assert {r.arrival_time: r.t for r in got} == {t: f"({v})" for t, v in times.items()}


def test_rows_in_any_order_give_the_same_text(spark):
    rows = [(p // 7, p, f"({p})") for p in range(30)]
    want = {(k, sum(r[0] == k for r in rows), ",".join(r[2] for r in rows if r[0] == k)) for k in range(5)}
    for given in (rows, rows[::-1], rows[1::2] + rows[::2]):
        tuples = spark.createDataFrame(given, "chunk int, position long, tuple string")
        assert {tuple(r) for r in joined_tuples(tuples, ["chunk"], "position").select("chunk", "rows", "_values").collect()} == want
