"""Downloaded feed archives: zip files stored as binary cells.

An archive table has one row per download (``archive_id``, ``source``,
``fetched_at``, ``content`` ...). Opening a zip is the one step Spark's
built-in functions cannot express, so it runs in ``mapInPandas`` on the
executors, one archive at a time, and emits small rows: one per entry, or one
per text line of the table files. Everything after that (field counts,
checks, joins, aggregations) is ordinary DataFrame work.

Files are unpacked as they are read and lines are emitted in bounded batches,
so an archive's memory is its own compressed bytes plus one batch of lines,
however large its files are. Every line carries its file's header, so that
nothing has to be joined to find a column.
"""

from __future__ import annotations

import csv
import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import ship_package
from feedloom.specs import TableSpec

#: Lines, and characters of text, that are held before they are passed on.
BATCH_LINES, BATCH_CHARACTERS = 10_000, 4 << 20
csv.field_size_limit(1 << 30)

ENTRY_SCHEMA = "archive_id bigint, readable boolean, entry string, base string, table string, escapes boolean, bytes bigint"
LINE_SCHEMA = "archive_id bigint, table string, entry string, bytes bigint, sole boolean, line int, place int, names array<string>, fields array<string>"
_LINE_TYPES = pa.schema([
    ("archive_id", pa.int64()), ("table", pa.string()), ("entry", pa.string()), ("bytes", pa.int64()), ("sole", pa.bool_()),
    ("line", pa.int32()), ("place", pa.int32()), ("names", pa.list_(pa.string())), ("fields", pa.list_(pa.string())),
])


def distinct_archives(archives: DataFrame) -> DataFrame:
    """One row per archive_id (rows sharing an id are copies of one download).

    The de-duplication aggregates map-side, so repeated copies are dropped
    before they are shuffled. Its shuffle also bounds what one Python task
    holds: adaptive execution sizes the partitions (64 MB by default), so a
    task opens that much compressed content, not a whole table's worth.
    """
    return archives.dropDuplicates(["archive_id"])


def escapes_root(name: str) -> bool:
    """True when an entry path, resolved inside a folder, would land outside it."""
    if name.startswith("/") or name.startswith("\\"):
        return True
    norm = posixpath.normpath(name.replace("\\", "/"))
    return norm == ".." or norm.startswith("../")


def table_of(name: str) -> str | None:
    """Table fed by an entry: its base name without '.txt' (lower case exactly), or None.

    A leading slash does no harm where entries are only read; leaving the archive through '..' does.
    """
    if escapes_root(name.lstrip("/\\")):
        return None
    base = name.rsplit("/", 1)[-1]
    if base.endswith(".txt") and len(base) > len(".txt"):
        return base[: -len(".txt")]
    return None


def _open(content) -> zipfile.ZipFile | None:
    """The zip in ``content``, or None unless every member decompresses with a good CRC."""
    try:
        z = zipfile.ZipFile(io.BytesIO(bytes(content)))
        if z.testzip() is not None:
            return None
        return z
    except Exception:
        return None


def _entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for aid, content in zip(pdf["archive_id"], pdf["content"]):
            z = _open(content)
            if z is None:
                out.append((int(aid), False, None, None, None, None, None))
                continue
            for info in z.infolist():
                name = info.filename
                out.append((int(aid), True, name, name.rsplit("/", 1)[-1], table_of(name), escapes_root(name), int(info.file_size)))
        yield pd.DataFrame(out, columns=["archive_id", "readable", "entry", "base", "table", "escapes", "bytes"])


def archive_entries(archives: DataFrame) -> DataFrame:
    """One row per archive and file entry; unreadable archives give one row with ``readable`` false."""
    ship_package(archives.sparkSession)
    return distinct_archives(archives).select("archive_id", "content").mapInPandas(_entries, ENTRY_SCHEMA)


def _split_slow(line: str) -> list[str]:
    """RFC 4180 field splitting, one character at a time (used for lines csv refuses)."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"' and not cur:
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def split_fields(line: str) -> list[str]:
    """Fields of one line, honouring RFC 4180 quotes ('""' inside quotes is one quote)."""
    if line == "":
        return [""]
    try:
        return next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True, strict=False))
    except csv.Error:
        return _split_slow(line)


def file_lines(data: io.BufferedIOBase) -> Iterator[tuple[int, str]]:
    """(1-based number, text) for every line of a UTF-8 file, read as it goes; a BOM and one CR before LF are removed."""
    for number, line in enumerate(io.TextIOWrapper(data, "utf-8-sig", "replace", newline="\n"), start=1):
        line = line.removesuffix("\n")
        yield number, line.removesuffix("\r")


def _has_header(z: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    with z.open(info) as f:
        return f.read(4) not in (b"", b"\xef\xbb\xbf")


def _archive_rows(aid: int, content, tables: frozenset[str] | None) -> Iterator[tuple]:
    z = _open(content)
    yield aid, None, None, None, None, None if z is None else 0, None, None, None
    if z is None:
        return
    entries = [(info, table_of(info.filename)) for info in z.infolist() if not info.is_dir()]
    entries = [(info, table, _has_header(z, info)) for info, table in entries if table is not None]
    for info, table, headed in entries:
        sole = headed and sum(t == table and h for _, t, h in entries) == 1
        about = (aid, table, info.filename, info.file_size, sole)
        yield *about, 0, None, None, None
        if tables is not None and table not in tables:
            continue
        names, place = None, 0
        with z.open(info) as data:
            for number, line in file_lines(data):
                if number == 1:
                    names = split_fields(line)
                    yield *about, 1, None, names, names
                elif line:
                    fields = split_fields(line)
                    whole = len(fields) == len(names)
                    yield *about, number, place if whole else None, names, fields
                    place += whole


def _reader(tables: frozenset[str] | None):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for aid, content in zip(batch.column(0), batch.column(1)):
                for row in _archive_rows(aid.as_py(), content.as_py(), tables):
                    held.append(row)
                    size += sum(map(len, row[-1] or ()))
                    if len(held) >= BATCH_LINES or size >= BATCH_CHARACTERS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _LINE_TYPES.types)], schema=_LINE_TYPES)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _LINE_TYPES.types)], schema=_LINE_TYPES)

    return read


def archive_contents(archives: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """What archives hold, opened once: archives, their table files, and the lines of those.

    - One row per archive without a ``table``; ``line`` is NULL if any entry does not unpack undamaged.
    - One row per table file with ``line`` 0 and its unpacked ``bytes``.
    - One row per line that is not empty after the header (``line`` 1): ``fields``, the header's ``names``,
      and ``place``, its 0-based place among the lines with as many fields as the header (NULL for others).

    ``sole`` tells whether the file is the only one with a header that gives
    its table. ``tables`` limits the lines, not the other rows.
    """
    ship_package(archives.sparkSession)
    read = _reader(None if tables is None else frozenset(tables))
    return distinct_archives(archives).select("archive_id", "content").mapInArrow(read, LINE_SCHEMA)


def archive_lines(archives: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Only the lines of :func:`archive_contents`, headers included."""
    return archive_contents(archives, tables).where(F.col("line") > 0)


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") > 1)


def is_ragged() -> Column:
    """Whether a data line has more or fewer fields than its file's header."""
    return F.col("place").isNull()


def named_columns(table: TableSpec) -> list[Column]:
    """The layout's columns as text, picked by header name whatever a file's column order.

    Columns that a file's header lacks hold their default, or NULL without one.
    """
    picked = []
    for c in table.columns:
        at = F.array_position("names", c.source).cast("int")
        absent = F.lit(None if c.default is None else str(c.default)).cast("string")
        picked.append(F.when(at > 0, F.get("fields", at - 1)).otherwise(absent).alias(c.source))
    return picked


def content_sha256(content_col: str = "content"):
    """Lower-case hex SHA-256 of a binary column, computed by Spark."""
    return F.sha2(F.col(content_col), 256)


def is_zip_bytes(data: bytes) -> bool:
    return _open(data) is not None
