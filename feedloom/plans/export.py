"""Truncate-and-insert SQL scripts from raw feed tables.

Each raw row becomes a value tuple; rows keep their stored order (files by
name, rows by position in the file) and are cut into chunks of at most
50,001 rows. Rows that are read one after another are joined where they are;
an ordered string aggregation then puts a chunk together from those long
pieces. The global position of a row comes from per-file row counts rather
than a global sort or a single-partition window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.duckdb_typing import duck_value, q
from feedloom.functions.sql_literals import column_list, literal, value_tuple
from feedloom.plans.publish import replace_table
from feedloom.session import DATABASE, cut_lineage, local_path, run_concurrently, shared_path, ship_package
from feedloom.sources.archives import archive_contents
from feedloom.sources.feed import read_raw_table, spread, with_position
from feedloom.specs import FEED_TABLES, SCRIPT_BARE_INTEGERS, TABLES, spec

ROWS_PER_SCRIPT = 50001

#: Consecutive rows that stay together where a small table is spread over more cores.
ROWS_TOGETHER = 5000


def stored_positions(raw: DataFrame) -> DataFrame:
    """Add ``position``: the 0-based row number in stored order.

    Rows are counted per file (one small row per file), offsets are summed in
    file-name order, and each row adds its index within its file.
    """
    located = with_position(raw)
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    return located.join(F.broadcast(offsets), "_file").select(
        *[F.col(f"`{c}`") for c in raw.columns], (F.col("_offset") + F.col("_row")).alias("position")
    )


def value_tuples(raw: DataFrame, table: str) -> DataFrame:
    """(table, position, tuple) for every raw row."""
    s = spec(table)
    cols = [c for c in raw.columns if not c.startswith("_")]
    positioned = spread(stored_positions(raw), F.floor(F.col("position") / ROWS_TOGETHER))
    return positioned.select(F.lit(table).alias("table"), F.col("position").cast("long"), value_tuple(cols, s).alias("tuple"))


def _join_neighbours(keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the texts of rows whose places follow one another and whose first ``keys`` columns agree."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            *groups, place, text = batch.columns
            places = place.to_numpy(zero_copy_only=False)
            starts = np.ones(n, dtype=bool)
            starts[1:] = places[1:] != places[:-1] + 1
            for group in groups:
                starts[1:] |= pc.not_equal(group[1:], group[:-1]).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(starts)
            ends = np.append(first, n).astype(np.int32)
            pieces = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), text), ",")
            columns = [c.take(pa.array(first)) for c in (*groups, place)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(ends)), pieces], names=[*batch.schema.names[: keys + 1], "rows", "_values"])

    return join


def joined_tuples(tuples: DataFrame, by: list[str], place: str) -> DataFrame:
    """(``by``, rows, _values): the tuples of each group in the order of ``place``, with commas between them.

    Rows mostly come in that order already, so what is shuffled and ordered are
    a few long pieces for each group. Rows in any other order give the same text.
    """
    ship_package(tuples.sparkSession)
    rows = tuples.select(*by, place, "tuple")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    pieces = rows.mapInArrow(_join_neighbours(len(by)), f"{types}, rows int, _values string")
    # Dealt out first, so that no task gathers the text of all that it has read.
    return pieces.repartition(*by).groupBy(*by).agg(F.sum("rows").cast("int").alias("rows"), F.expr(f"listagg(_values, ',') WITHIN GROUP (ORDER BY `{place}`)").alias("_values"))


def script_chunks(raw: DataFrame, table: str, database: str = DATABASE, rows_per_script: int = ROWS_PER_SCRIPT) -> DataFrame:
    """(table, chunk, rows, text): one truncate-and-insert script per chunk of rows."""
    s = spec(table)
    cols = [c for c in raw.columns if not c.startswith("_")]
    head = f"USE {database};"
    insert = f"INSERT INTO {table} ({column_list(cols, s)}) VALUES "
    tuples = value_tuples(raw, table).withColumn("chunk", F.floor(F.col("position") / rows_per_script).cast("int"))
    chunks = joined_tuples(tuples, ["chunk"], "position")
    truncate = F.when(F.col("chunk") == 0, F.lit(f"TRUNCATE TABLE {table};")).otherwise(F.lit(""))
    filled = chunks.select(
        F.lit(table).alias("table"),
        "chunk",
        "rows",
        F.concat(F.lit(head), truncate, F.lit(insert), F.col("_values"), F.lit(";")).alias("text"),
    )
    if raw.isEmpty():
        # An empty table still truncates its target.
        return raw.sparkSession.createDataFrame(
            [(table, 0, 0, f"{head}TRUNCATE TABLE {table};")], "table string, chunk int, rows int, text string"
        )
    return filled


def write_scripts(chunks: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per chunk under ``folder/chunk=<k>/``, replacing the folder's old chunks.

    The text's last ``;`` is written as the line's end, so files hold no line break.
    """
    text = F.expr("left(text, length(text) - 1)").alias("text")
    chunks.select(text, "chunk").repartition("chunk").write.mode("overwrite").option("lineSep", ";").partitionBy("chunk").text(folder)


def read_scripts(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.text(folder, wholetext=True).select(F.lit(table).alias("table"), F.col("chunk").cast("int"), F.col("value").alias("text"))


def export_tables(spark: SparkSession, raw_tables: dict[str, DataFrame], out: str, database: str = DATABASE) -> DataFrame:
    """Write scripts for each raw table to ``out/<table>/`` and return what was written.

    The result is read back from the files; ``rows`` is derived from the
    table's row count and the chunk number.
    """

    def one(t: str, raw: DataFrame) -> DataFrame:
        folder = f"{out.rstrip('/')}/{t}"
        write_scripts(script_chunks(raw, t, database), folder)
        n = raw.count()
        rows = F.when(F.lit(n) == 0, F.lit(0)).otherwise(F.least(F.lit(ROWS_PER_SCRIPT), F.lit(n) - F.col("chunk") * ROWS_PER_SCRIPT))
        return read_scripts(spark, folder, t).select("table", "chunk", rows.cast("int").alias("rows"), "text")

    written = run_concurrently({t: (lambda t=t, raw=raw: one(t, raw)) for t, raw in raw_tables.items()})
    return reduce(lambda a, b: a.unionByName(b), [written[t] for t in raw_tables])


def export_sql_scripts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the eleven raw tables of ``folder`` as chunked SQL scripts.

    ``out`` defaults to ``sql_scripts`` under the shared folder; each table's
    subfolder is replaced on every run.
    """
    out = out or shared_path(spark, "sql_scripts")
    return export_tables(spark, {t: read_raw_table(spark, folder, t) for t in FEED_TABLES}, out)


def sql_value_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """The value tuple the script export writes for every raw row of every table."""
    return reduce(lambda a, b: a.unionByName(b), [value_tuples(read_raw_table(spark, folder, t), t) for t in FEED_TABLES])


# ---- archives with tables and columns of any name ----------------------------

#: What table and column names may hold in a script.
NAME = r"^[A-Za-z0-9_]+\z"


def _any_literal(table: Column, name: Column, value: Column) -> Column:
    """SQL literal of a field, by the layout where it knows the column, else as text."""
    alike: dict[tuple[str, bool], list[str]] = {}
    for t, s in TABLES.items():
        for c in s.columns:
            if c.kind != "str":
                alike.setdefault((c.kind, c.source in SCRIPT_BARE_INTEGERS.get(t, ())), []).append(f"{t}.{c.source}")
    column, out = F.concat(table, F.lit("."), name), F
    for (kind, bare), names in alike.items():
        out = out.when(column.isin(names), literal(value, kind, bare))
    return out.otherwise(literal(value, "str", False))


def archive_scripts(contents: DataFrame, database: str = DATABASE, rows_per_script: int = ROWS_PER_SCRIPT) -> tuple[DataFrame, DataFrame]:
    """Load scripts for every text file of opened archives, and what was left out of them.

    Returns (archive_id, table, chunk, rows, text) and (archive_id, table, kind,
    line, fields): a ``refused_file`` has a name or column that can't stand in a
    script, two columns of one name, or shares its table with another file; an
    ``empty_file`` has no bytes; a ``malformed_row`` has more or fewer fields than the header.
    """
    keys = [f"{t}.{s.natural_key}" for t, s in TABLES.items() if s.natural_key]
    named = F.transform("names", lambda n: F.when(F.concat("table", F.lit("."), n).isin(keys), F.lit("id")).otherwise(n))
    files = contents.where((F.col("line") == 0) & F.col("table").isNotNull()).groupBy("archive_id", "table").agg(F.count(F.lit(1)).alias("_files"), F.count_if(F.col("bytes") == 0).alias("_empty"))
    headers = contents.where(F.col("line") == 1).groupBy("archive_id", "table").agg(F.min(named).alias("_columns"))
    fine = (F.col("_files") == 1) & F.col("table").rlike(NAME) & F.forall("_columns", lambda c: c.rlike(NAME)) & (F.size(F.array_distinct("_columns")) == F.size("_columns"))
    # One row for each file: headers, not lines.
    judged = cut_lineage(files.join(headers, ["archive_id", "table"], "left").withColumn("_fine", F.coalesce(fine, F.lit(False))))
    accepted = judged.where("_fine").select("archive_id", "table", "_columns")
    lines = contents.where((F.col("line") > 1) & F.col("place").isNotNull())
    values = F.zip_with("names", "fields", lambda n, v: _any_literal(F.col("table"), n, v))
    tuples = lines.join(accepted.drop("_columns"), ["archive_id", "table"], "left_semi").select(
        "archive_id", "table", "place", F.floor(F.col("place") / rows_per_script).cast("int").alias("chunk"), F.concat(F.lit("("), F.array_join(values, ","), F.lit(")")).alias("tuple")
    )
    chunks = joined_tuples(tuples, ["archive_id", "table", "chunk"], "place")
    first = F.coalesce("chunk", F.lit(0)) == 0
    text = F.concat(
        F.lit(f"USE {database};"),
        F.when(first, F.concat(F.lit("TRUNCATE TABLE "), "table", F.lit(";"))).otherwise(F.lit("")),
        F.when(F.col("_values").isNotNull(), F.concat(F.lit("INSERT INTO "), "table", F.lit(" ("), F.array_join("_columns", ","), F.lit(") VALUES "), "_values", F.lit(";"))).otherwise(F.lit("")),
    )
    scripts = accepted.join(chunks, ["archive_id", "table"], "left").select("archive_id", "table", F.coalesce("chunk", F.lit(0)).alias("chunk"), F.coalesce("rows", F.lit(0)).alias("rows"), text.alias("text"))
    nothing = F.lit(None).cast("int")
    whole = judged.where(~F.col("_fine")).select("archive_id", "table", F.when((F.col("_files") == 1) & (F.col("_empty") == 1), F.lit("empty_file")).otherwise(F.lit("refused_file")).alias("kind"), nothing.alias("line"), nothing.alias("fields"))
    ragged = contents.where((F.col("line") > 1) & F.col("place").isNull()).select("archive_id", "table", F.lit("malformed_row").alias("kind"), "line", F.size("fields").alias("fields"))
    return scripts, whole.unionByName(ragged)


def _file_writer(out: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write each row's text to ``out/<folder>/script.txt`` and tell how many files that were."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if out.startswith("file:") or "://" not in out:
            fs, root = pafs.LocalFileSystem(), local_path(out)
        else:
            fs, root = pafs.FileSystem.from_uri(out)
        for batch in batches:
            for folder, text in zip(*batch.columns):
                target = f"{root.rstrip('/')}/{folder}"
                fs.create_dir(target, recursive=True)
                with fs.open_output_stream(f"{target}/script.txt") as f:
                    f.write(text.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["files"])

    return write


def write_archive_scripts(scripts: DataFrame, out: str) -> None:
    """Write one UTF-8 file per row to ``out/archive_id=<id>/table=<name>/chunk=<k>/``, replacing what ``out`` held.

    Archives give very many small files. Tasks write them in place: a commit
    that moves each of them afterwards takes longer than all the rest. A task
    that runs again writes the same files.
    """
    ship_package(scripts.sparkSession)
    by = ("archive_id", "table", "chunk")
    # Without rows, this only takes away what was there.
    scripts.sparkSession.createDataFrame([], scripts.select("text", *by).schema).write.mode("overwrite").partitionBy(*by).text(out)
    folder = F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by])
    scripts.select(folder.alias("folder"), "text").mapInArrow(_file_writer(out), "files bigint").agg(F.sum("files")).collect()


def export_archives(archives: DataFrame, out: str, database: str = DATABASE, rows_per_script: int = ROWS_PER_SCRIPT) -> DataFrame:
    """Write load scripts for every archive to ``out/archive_id=<id>/table=<name>/chunk=<k>/`` and return them.

    All of ``out`` is replaced. What was left out is in the table ``script_problems``.
    """
    scripts, problems = archive_scripts(cut_lineage(archive_contents(archives)), database, rows_per_script)
    scripts = cut_lineage(scripts)
    write_archive_scripts(scripts, out)
    replace_table(problems, "script_problems", database)
    return scripts


def export_archive_scripts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """SQL load scripts for every text file of every delivered archive, known to the layout or not.

    ``out`` defaults to ``archive_scripts`` under the shared folder.
    """
    deliveries = spark.read.parquet(f"{folder.rstrip('/')}/feed_deliveries.parquet")
    return export_archives(deliveries, out or shared_path(spark, "archive_scripts"))


# ---- reference SQL (DuckDB dialect, over the raw tables as views) ----------
# The literal rules restated in DuckDB, generated from the table layouts.

_BACKSLASH = "\\"


def _duck_quote(v: str) -> str:
    one, two = _BACKSLASH, _BACKSLASH * 2
    doubled = f"replace(replace({v}, '{one}', '{two}'), '''', '''''')"
    return f"'''' || replace(replace({doubled}, chr(10), '{one}n'), chr(13), '{one}r') || ''''"


def _duck_literal(col: str, kind: str, bare: bool) -> str:
    typed = duck_value(col, kind)
    if kind == "str":
        out = _duck_quote(typed)
    elif kind == "date":
        out = f"'''' || strftime({typed}, '%Y-%m-%d') || ''''"
    elif kind == "time":
        out = f"'''' || printf('%02d:%02d:%02d', {typed} // 3600, ({typed} % 3600) // 60, {typed} % 60) || ''''"
    elif bare:
        out = f"CAST({typed} AS VARCHAR)"
    else:
        out = f"CASE WHEN {typed} IS NOT NULL THEN {_duck_quote(col)} END"
    return f"coalesce({out}, 'NULL')"


def _tuples_sql() -> str:
    parts = []
    for t, s in TABLES.items():
        bare = SCRIPT_BARE_INTEGERS.get(t, set())
        values = ", ".join(_duck_literal(q(c.source), c.kind, c.source in bare) for c in s.columns)
        parts.append(
            f"SELECT '{t}' AS \"table\", CAST(row_number() OVER () - 1 AS BIGINT) AS position, "
            f"'(' || concat_ws(',', {values}) || ')' AS tuple FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


SQL_VALUE_TUPLES_SQL = _tuples_sql()
