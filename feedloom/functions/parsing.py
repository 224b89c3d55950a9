"""Column expressions that read feed text as typed values.

Every function takes and returns a ``Column`` built from Spark's own SQL
functions, so typing runs inside whole-stage code generation on the executors.
Each rule first tests the text against a pattern and only then casts, because
Spark's casts trim blanks and accept forms the feed format does not allow.
A value that fails its rule becomes NULL; the validation jobs report it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{8}\z"
TIME_PATTERN = r"^([0-9]{1,3}):([0-5][0-9]):([0-5][0-9])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """'' is no value; a blank or the word NULL is kept as text."""
    return F.nullif(_col(c), F.lit(""))


def parse_int(c, sql_type: str = "int") -> Column:
    """Optional '-' and digits within the range of ``sql_type``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast(sql_type))


def parse_flag(c) -> Column:
    """Weekday flag: 'true'/'false' in any case as 1/0, else a tinyint."""
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(low == "true", F.lit(1).cast("tinyint"))
        .when(low == "false", F.lit(0).cast("tinyint"))
        .otherwise(parse_int(c, "tinyint"))
    )


def parse_int_text(c) -> Column:
    """A 32-bit integer kept as its canonical decimal text ('03' -> '3')."""
    return parse_int(c, "int").cast("string")


def parse_decimal(c, sql_type: str = "double") -> Column:
    """Plain decimal text (no exponent, NaN or Infinity) as double or float."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(sql_type))


def parse_date(c, lenient: bool = True) -> Column:
    """Exactly eight digits yyyyMMdd.

    Read leniently (the default), the value is 1 January of yyyy plus MM-1
    months plus dd-1 days, so 20260231 is 2026-03-03 and 20261301 is
    2027-01-01. Read strictly, a date that does not exist is NULL.
    """
    c = _col(c)
    if not lenient:
        return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))
    y = F.substring(c, 1, 4).cast("int")
    m = F.substring(c, 5, 2).cast("int")
    d = F.substring(c, 7, 2).cast("int")
    rolled = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(c.rlike(DATE_PATTERN), rolled)


def parse_time(c) -> Column:
    """H:MM:SS (one to three hour digits) as seconds past the service day's midnight.

    Hours past 24 are kept: 25:10:00 is 90600.
    """
    c = _col(c)
    # Minutes and seconds have two digits each, so one match finds every part.
    h = c.substr(F.lit(1), F.length(c) - 6).cast("int")
    m = F.substring(c, -5, 2).cast("int")
    s = F.substring(c, -2, 2).cast("int")
    return F.when(c.rlike(TIME_PATTERN), h * 3600 + m * 60 + s)


def format_time(seconds) -> Column:
    """Seconds as HH:MM:SS with at least two hour digits."""
    s = _col(seconds)
    text = F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600).cast("int"), F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    )
    return F.when(s.isNotNull(), text)


def typed_value(c, kind: str) -> Column:
    """Type one text column by its kind; '' becomes NULL first."""
    v = empty_to_null(c)
    if kind == "str":
        return v
    if kind == "int":
        return parse_int(v, "int")
    if kind == "tinyint":
        return parse_int(v, "tinyint")
    if kind == "flag":
        return parse_flag(v)
    if kind == "int_text":
        return parse_int_text(v)
    if kind == "double":
        return parse_decimal(v, "double")
    if kind == "float":
        return parse_decimal(v, "float")
    if kind == "date":
        return parse_date(v)
    if kind == "time":
        return parse_time(v)
    raise ValueError(f"unknown column kind {kind!r}")


SPARK_TYPES = {
    "str": "string",
    "int": "int",
    "tinyint": "tinyint",
    "flag": "tinyint",
    "int_text": "string",
    "double": "double",
    "float": "float",
    "date": "date",
    "time": "int",
}
