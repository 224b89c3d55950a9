"""Which documents a model may learn from, and bounded samples of them for fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, chosen by a checksum of the id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def balanced_sample(rows: DataFrame, label: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer; the same rows on every run."""
    counts = rows.groupBy(F.col(label).alias("__label")).count()
    share = F.least(F.lit(1.0), F.lit(float(per_label)) / F.col("count"))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < share * 1_000_000
    return rows.join(F.broadcast(counts), F.col(label) == F.col("__label")).where(drawn).select(*[rows[c] for c in rows.columns])
