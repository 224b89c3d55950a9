"""Stable 36-character row ids for tables without a natural key.

The id of a row is derived from its content, so a rerun on the same rows gives
the same ids whatever their order or partitioning. Identical rows still need
different ids, so each copy also gets an ordinal 1..k among its k copies; the
id is the MD5 of (content hash, ordinal), hyphenated as 8-4-4-4-12.

Only hashes of 8 bytes are shuffled to find out which rows repeat. All tasks
get one mark for each hash that does, in a table of fixed size. A row without
a mark, the common case, takes ordinal 1 and stays where it is. Identical rows
are interchangeable, so the others are counted and written out again from
their number: copies never meet in one task, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.sources.feed import spread

ORD = "_copy_ordinal"
#: Numbers of 64 marks each that all tasks get, a power of two. With far more repeated rows than marks, more rows are counted than need be.
MARKS = 1 << 20
#: Copies of one row that a task writes out together.
COPIES = 10_000


def content_encoding(columns: Sequence[str]) -> Column:
    """Injective text encoding of a row: name=length:value, '-' for NULL, in name order."""
    parts = []
    for name in sorted(columns):
        c = F.col(f"`{name}`")
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))))
    return F.concat_ws(",", *parts) if parts else F.lit("")


def hyphenate(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def mark_repeated(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_hash`` and ``_again``: whether other rows agree in ``columns``, true for a few rows without copies too."""
    content = [F.col(f"`{c}`") for c in columns]
    hashed = df.withColumn("_hash", F.xxhash64(*content) if content else F.lit(0).cast("long"))
    number, place = F.shiftright("_hash", 6).bitwiseAND(F.lit(MARKS - 1)), F.col("_hash").bitwiseAND(F.lit(63)).cast("int")
    repeated = hashed.groupBy("_hash").count().where("count > 1").select(number.alias("_number"), place.alias("_place"))
    marks = repeated.groupBy("_number").agg(F.expr("bit_or(shiftleft(1L, _place))").alias("_marks"))
    marked = hashed.withColumn("_number", number).join(F.broadcast(marks), "_number", "left")
    return marked.select(*df.columns, "_hash", F.coalesce(F.getbit("_marks", place) == 1, F.lit(False)).alias("_again"))


def with_copy_ordinal(df: DataFrame, content_columns: Sequence[str]) -> DataFrame:
    """Add ``_copy_ordinal``: 1..k over the k rows that agree in ``content_columns``.

    The plan reads ``df`` in more than one branch. What happens to a row depends
    on its content alone, so it may come in another order or partition each time.
    """
    content = [F.col(f"`{c}`") for c in content_columns]
    marked = mark_repeated(df, content_columns)
    single = marked.where("NOT _again").select(*df.columns, F.lit(1).cast("long").alias(ORD))

    counted = marked.where("_again").groupBy("_hash", *[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    others = [F.col(f"`{c}`") for c in df.columns if c not in content_columns]
    before = F.lit(0)
    if others:
        # Rows of one content may differ in the other columns: each kind starts after the ones before.
        kinds = Window.partitionBy(*content).orderBy(*others).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_copies").over(kinds), F.lit(0))
    parts = counted.withColumn("_before", before).withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_copies"), F.lit(COPIES))))
    dealt = parts.repartition("_hash", "_from")
    copies = F.sequence(F.col("_from"), F.least(F.col("_copies"), F.col("_from") + COPIES - 1))
    multi = dealt.withColumn("_copy", F.explode(copies)).select(*df.columns, (F.col("_before") + F.col("_copy")).cast("long").alias(ORD))
    return single.unionByName(multi)


def with_row_id(df: DataFrame, content_columns: Sequence[str] | None = None, id_col: str = "id", mode: str = "stable") -> DataFrame:
    """Add a unique 36-character id to every row.

    ``mode="stable"`` (the default) derives it from the raw row content, so
    reruns give the same ids; ``mode="random"`` draws a fresh UUID per row,
    which must be written to storage before use, since every evaluation
    draws again.
    """
    if mode == "random":
        return df.withColumn(id_col, F.expr("uuid()"))
    if mode != "stable":
        raise ValueError(f"unknown id mode {mode!r}")
    cols = list(content_columns) if content_columns is not None else df.columns
    ordered = with_copy_ordinal(spread(df), cols)
    rid = hyphenate(F.md5(F.concat(F.md5(content_encoding(cols)), F.lit("#"), F.col(ORD).cast("string"))))
    return ordered.withColumn(id_col, rid).drop(ORD)


ID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
