"""Rendering feed values as MySQL literals, as Spark column expressions.

Only validated values are rendered: a value that fails its column's typing
becomes NULL. Integers listed as bare are written in canonical form, dates as
'yyyy-MM-dd', service times as 'HH:MM:SS', and everything else as quoted text
with quotes and backslashes doubled. Line breaks inside text are written as
the escapes \\n and \\r, so each script stays on one line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.parsing import TIME_PATTERN, typed_value
from feedloom.specs import SCRIPT_BARE_INTEGERS, TableSpec


def quote_text(v: Column) -> Column:
    escaped = F.replace(F.replace(v, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
    escaped = F.replace(F.replace(escaped, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def literal(raw: Column, kind: str, bare: bool) -> Column:
    """SQL literal for one raw value of a column of ``kind``; 'NULL' when empty or invalid."""
    value = typed_value(raw, kind)
    if kind == "str":
        out = quote_text(value)
    elif kind == "date":
        out = F.concat(F.lit("'"), F.date_format(value, "yyyy-MM-dd"), F.lit("'"))
    elif kind == "time":
        # A valid time is its own text, but for hours of one digit and a needless third.
        text = F.when(F.length(raw) == 7, F.concat(F.lit("0"), raw)).when((F.length(raw) == 9) & raw.startswith("0"), F.substring(raw, 2, 8)).otherwise(raw)
        out = F.when(raw.rlike(TIME_PATTERN), F.concat(F.lit("'"), text, F.lit("'")))
    elif bare:
        out = value.cast("string")
    else:
        # What passed as a number holds nothing to escape.
        out = F.when(value.isNotNull(), F.concat(F.lit("'"), raw, F.lit("'")))
    return F.coalesce(out, F.lit("NULL"))


def value_tuple(raw_columns: list[str], table: TableSpec) -> Column:
    """'(v1,v2,...)' for a raw row, values in the raw table's column order."""
    bare = SCRIPT_BARE_INTEGERS.get(table.name, set())
    known = {c.source: c for c in table.columns}
    parts = []
    for name in raw_columns:
        c = known.get(name)
        kind = c.kind if c else "str"
        parts.append(literal(F.col(f"`{name}`"), kind, name in bare))
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def column_list(raw_columns: list[str], table: TableSpec) -> str:
    """Target column names for the INSERT, in raw order; the natural key is named id."""
    names = []
    for name in raw_columns:
        if name == table.natural_key:
            names.append("id")
        else:
            names.append(name)
    for n in names:
        if not n.replace("_", "").isalnum():
            raise ValueError(f"refusing column name {n!r} in SQL output")
    return ",".join(names)
