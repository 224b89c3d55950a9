"""Rule checks on raw feed tables.

Rules, all judged on the raw text:

``not_null``       a required column holds NULL or ''
``too_long``       more characters than the column's text limit
``bad_value``      a non-empty value that its column's typing turns into NULL
``duplicate_key``  a natural key value (agency, route, stop, trip) held by several rows
``malformed_row``  a short row: some field is NULL

Row-level rules are one array expression per table, evaluated in one pass
over the rows. Duplicate keys are found with a partially aggregated count per key, so
a key held by a third of the table is never gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import typed_value
from feedloom.sources.feed import spread
from feedloom.specs import TableSpec, spec

VIOLATION = "struct<column:string,rule:string,value:string>"


def _spec(table) -> TableSpec:
    return table if isinstance(table, TableSpec) else spec(table)


def _checks(raw: DataFrame, s: TableSpec) -> list[Column]:
    present = set(raw.columns)
    checks = []
    for c in s.columns:
        if c.source not in present:
            if c.required and c.default is None:
                checks.append(F.struct(F.lit(c.source).alias("column"), F.lit("not_null").alias("rule"), F.lit(None).cast("string").alias("value")))
            continue
        v = F.col(f"`{c.source}`")

        def hit(cond: Column, rule: str, v=v, name=c.source) -> Column:
            return F.when(cond, F.struct(F.lit(name).alias("column"), F.lit(rule).alias("rule"), v.alias("value")))

        if c.required:
            checks.append(hit(v.isNull() | (v == ""), "not_null"))
        if c.limit is not None:
            checks.append(hit(F.length(v) > c.limit, "too_long"))
        if c.kind != "str":
            checks.append(hit((v != "") & typed_value(v, c.kind).isNull(), "bad_value"))
    return checks


def row_violations(raw: DataFrame, table, malformed: Column | None = None) -> Column:
    """Array of (column, rule, value) for every row-level rule a raw row breaks.

    A row is malformed if it holds a NULL, or where ``malformed`` says so: rows
    read from files with their own headers hold NULL for columns that a file lacks.
    """
    s = _spec(table)
    checks = _checks(raw, s)
    data_cols = [c for c in raw.columns if not c.startswith("_")]
    if malformed is None and data_cols:
        malformed = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in data_cols])
    if malformed is not None:
        checks.append(F.when(malformed, F.struct(F.lit("").alias("column"), F.lit("malformed_row").alias("rule"), F.lit(None).cast("string").alias("value"))))
    if not checks:
        return F.array().cast(f"array<{VIOLATION}>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def domain_violations_of(raw: DataFrame, table) -> DataFrame:
    """One row per raw row and column that is too long or not readable as its type."""
    s = _spec(table)
    raw = spread(raw)
    return (
        raw.select(F.explode(row_violations(raw, s)).alias("v"))
        .where(F.col("v.rule").isin("too_long", "bad_value"))
        .select(F.lit(s.name).alias("table"), F.col("v.column").alias("column"), F.col("v.rule").alias("rule"), F.col("v.value").alias("value"))
    )


def repeated_keys(raw: DataFrame, table, by: tuple[str, ...] = ()) -> DataFrame | None:
    """Natural key values held by two or more rows (of one group of ``by``), with their row counts."""
    s = _spec(table)
    if not s.natural_key or s.natural_key not in raw.columns:
        return None
    key = F.col(f"`{s.natural_key}`")
    return raw.groupBy(*by, key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def duplicate_keys_of(raw: DataFrame, table) -> DataFrame | None:
    """Key values in several rows, with how many rows and how many different rows.

    The distinct-row count works on a hash of each row's content: rows are
    first reduced to distinct (key, content hash) pairs with partial
    aggregation, then counted per key, so hot keys stay spread out.
    """
    s = _spec(table)
    if not s.natural_key or s.natural_key not in raw.columns:
        return None
    from feedloom.operators.keys import content_encoding

    key = F.col(f"`{s.natural_key}`")
    data_cols = [c for c in raw.columns if not c.startswith("_")]
    per_content = raw.groupBy(key.alias("key_value"), F.md5(content_encoding(data_cols)).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_content.groupBy("key_value")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(s.name).alias("table"), "key_value", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))
    )


def rule_counts(raw: DataFrame, table, by: tuple[str, ...] = (), malformed: Column | None = None) -> DataFrame:
    """Violating rows per (column, rule) for one table, from one aggregation pass; for each group of ``by`` alone."""
    s = _spec(table)
    raw = spread(raw)
    checks = row_violations(raw, s, malformed)
    counted = (
        raw.select(*by, F.explode(F.array_distinct(F.transform(checks, lambda x: F.struct(x.column.alias("column"), x.rule.alias("rule"))))).alias("v"))
        .groupBy(*by, F.col("v.column").alias("column"), F.col("v.rule").alias("rule"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = counted.select(*by, F.lit(s.name).alias("table"), "column", "rule", "rows")
    dups = repeated_keys(raw, s, by)
    if dups is not None:
        dup_rows = dups.groupBy(*by).agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0).select(
            *by, F.lit(s.name).alias("table"), F.lit(s.natural_key).alias("column"), F.lit("duplicate_key").alias("rule"), F.col("rows").cast("long")
        )
        counted = counted.unionByName(dup_rows)
    return counted
