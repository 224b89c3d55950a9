"""The typing rules written as DuckDB SQL, for reference queries.

Reference queries restate a job's result in plain SQL over the raw tables, so
that tests can compare the Spark job with a second engine. The typed views are
generated from the same table layouts the Spark typing uses, but each rule is
re-expressed independently in DuckDB's dialect.
"""

from __future__ import annotations

from feedloom.specs import TABLES, TableSpec

_DUCK_TYPES = {"int": "INTEGER", "tinyint": "TINYINT"}


def q(name: str) -> str:
    """Quote an identifier for DuckDB."""
    return '"' + name.replace('"', '""') + '"'


def duck_value(expr: str, kind: str) -> str:
    v = f"NULLIF({expr}, '')"
    if kind == "str":
        return v
    if kind in ("int", "tinyint"):
        return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS {_DUCK_TYPES[kind]}) END)"
    if kind == "flag":
        return (
            f"(CASE WHEN lower({v}) = 'true' THEN CAST(1 AS TINYINT) WHEN lower({v}) = 'false' THEN CAST(0 AS TINYINT) "
            f"WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS TINYINT) END)"
        )
    if kind == "int_text":
        return f"CAST((CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END) AS VARCHAR)"
    if kind in ("double", "float"):
        t = "DOUBLE" if kind == "double" else "FLOAT"
        return f"(CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({v} AS {t}) END)"
    if kind == "date":
        return (
            f"(CASE WHEN regexp_full_match({v}, '[0-9]{{8}}') THEN CAST(make_date(CAST(substr({v}, 1, 4) AS INTEGER), 1, 1)"
            f" + to_months(CAST(substr({v}, 5, 2) AS INTEGER) - 1) + to_days(CAST(substr({v}, 7, 2) AS INTEGER) - 1) AS DATE) END)"
        )
    if kind == "time":
        return (
            f"(CASE WHEN regexp_full_match({v}, '[0-9]{{1,3}}:[0-5][0-9]:[0-5][0-9]') THEN "
            f"CAST(split_part({v}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({v}, ':', 2) AS INTEGER) * 60"
            f" + CAST(split_part({v}, ':', 3) AS INTEGER) END)"
        )
    raise ValueError(kind)


def typed_select(table: str | TableSpec, source: str | None = None) -> str:
    """SELECT typing one raw table (every layout column present), without a row id."""
    s = TABLES[table] if isinstance(table, str) else table
    cols = ", ".join(f"{duck_value(q(c.source), c.kind)} AS {q(c.name)}" for c in s.columns)
    return f"SELECT {cols} FROM {source or s.name}"


def typed_ctes(*tables: str) -> str:
    """``WITH t_<table> AS (...)`` for each table, to prefix a reference query."""
    return "WITH " + ",\n".join(f"t_{t} AS ({typed_select(t)})" for t in tables) + "\n"


def row_key(columns: list[str]) -> str:
    """DuckDB expression for the stable row id over raw ``columns`` (needs a window)."""
    parts = ", ".join(
        f"'{c}=' || coalesce(CAST(length({q(c)}) AS VARCHAR) || ':' || {q(c)}, '-')" for c in sorted(columns)
    )
    h = f"md5(concat_ws(',', {parts}))"
    k = f"md5({h} || '#' || CAST(row_number() OVER (PARTITION BY {h}) AS VARCHAR))"
    return (
        f"(substr({k}, 1, 8) || '-' || substr({k}, 9, 4) || '-' || substr({k}, 13, 4) || '-' || substr({k}, 17, 4)"
        f" || '-' || substr({k}, 21, 12))"
    )


def typed_select_with_id(table: str) -> str:
    """SELECT typing one raw table, led by its generated id when it has one."""
    s = TABLES[table]
    cols = ", ".join(f"{duck_value(q(c.source), c.kind)} AS {q(c.name)}" for c in s.columns)
    lead = f"{row_key(s.source_names)} AS id, " if s.keyed_by_row else ""
    return f"SELECT {lead}{cols} FROM {s.name}"


def typed_ctes_with_id(*tables: str) -> str:
    return "WITH " + ",\n".join(f"t_{t} AS ({typed_select_with_id(t)})" for t in tables) + "\n"
