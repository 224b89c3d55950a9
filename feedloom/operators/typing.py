"""Turning raw all-text feed tables into typed target tables.

One ``select`` per table: '' to NULL, typing by the column's kind, renaming of
the natural key to ``id``, defaults for absent columns, and target order.
Tables without a natural key get a stable content-derived row id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.parsing import SPARK_TYPES, typed_value
from feedloom.operators.keys import with_row_id
from feedloom.sources.feed import spread
from feedloom.specs import TableSpec, spec

ROW_KEY = "_row_key"


def _typed_column(raw_columns: set[str], col) -> Column:
    if col.source in raw_columns:
        value = typed_value(F.col(f"`{col.source}`"), col.kind)
    elif col.default is not None:
        value = F.lit(col.default)
    else:
        value = F.lit(None)
    return value.cast(SPARK_TYPES[col.kind]).alias(col.name)


def typed_columns(raw: DataFrame, table: str | TableSpec) -> list[Column]:
    """The typed, renamed target columns (without a generated id)."""
    s = table if isinstance(table, TableSpec) else spec(table)
    present = set(raw.columns)
    return [_typed_column(present, c) for c in s.columns]


def with_row_key(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Add the row id that ``type_table`` gives a row, for columns that are worked out only once ids are there."""
    content = [c for c in raw.columns if c == "archive_id" or (not c.startswith("_") and c not in keep)]
    return with_row_id(raw, content, id_col=ROW_KEY)


def type_table(raw: DataFrame, table: str | TableSpec, with_ids: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed target table of ``raw``; one row per raw row, repeated rows kept.

    Columns the layout does not know are dropped. ``keep`` names raw or helper
    columns to carry along after the target columns (for example a stored
    position or a validation result).
    """
    s = table if isinstance(table, TableSpec) else spec(table)
    keep = list(keep or [])
    if s.keyed_by_row and with_ids:
        raw = raw if ROW_KEY in raw.columns else with_row_key(raw, keep)
        lead = [F.col(ROW_KEY).alias("id")]
    else:
        raw = spread(raw)
        lead = []
    return raw.select(*lead, *typed_columns(raw, s), *[F.col(f"`{k}`") for k in keep])
