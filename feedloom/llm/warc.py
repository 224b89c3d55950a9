"""Web archives: writing pages as WARC records and reading records back.

Archives are gzip files, which Spark reads whole and one in a task. A record
starts with a magic line, but so may a part of a payload. Every place with the
magic is therefore a candidate whose header tells where its successor starts;
from the start of the file, pointer jumping over these offsets reaches exactly
the records, and the other candidates are dropped.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import shared_path, ship_package

MAGIC = b"WARC/1.0\r\n"
#: What stands between records.
RECORD_END = b"\r\n\r\n"
#: Payloads of at least so many bytes are stored once; equal ones revisit it.
REVISIT_BYTES = 1000
#: Records in an archive, so that archives stay small enough to be read by one task.
ARCHIVE_RECORDS = 20_000


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each page into gzip archives in ``folder``, which must not exist yet.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest id is a response and the others are revisits of it. Null
    payloads count as empty. Ids must be unique.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    size, digest = F.octet_length(payload), F.sha1(payload.cast("binary"))
    keys = pages.select(F.col(id_col).alias("copy"), digest.alias("digest"), size.alias("size")).where(F.col("size") >= REVISIT_BYTES)
    groups = keys.groupBy("digest", "size").agg(F.max("copy").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(groups, ["digest", "size"]).where("copy <> refers_to").select("copy", "refers_to")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).join(revisits, F.col("id") == F.col("copy"), "left")
    size, digest, again = F.octet_length("payload"), F.sha1(F.col("payload").cast("binary")), F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n", F.lit(MAGIC.decode().strip()), F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "")), F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    # The text writer ends each row with the bytes that end a record.
    rows.select(F.concat(header, F.lit("\r\n\r\n"), block)).write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder)


_FIELD = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*\r?$", re.M)


def _fields(head: bytes) -> dict[str, str]:
    return {k.decode().lower(): v.decode("utf-8", "replace") for k, v in _FIELD.findall(head)}


def _length(text: str | None) -> int | None:
    """A length as a header states it; None if it is no number, or larger than any archive."""
    return int(text) if text and text.isascii() and text.isdigit() and len(text) < 16 else None


class Candidates:
    """Takes one archive in pieces that each end before the next magic, and gives its candidates with their contents.

    Bytes are kept only while a candidate needs them that an earlier one
    points to; the others can't be reached and keep their offsets alone.
    """

    def __init__(self):
        self.held, self.base, self.open, self.expected = bytearray(), 0, [], {0}

    def add(self, piece: bytes, starts: bool) -> Iterator[tuple[int, int | None, dict, bytes]]:
        """Offset, successor, header fields and block of each candidate that is complete now."""
        at = self.base + len(self.held)
        self.held += MAGIC + piece if starts else piece
        if starts:
            head = piece.find(RECORD_END)
            fields = _fields(piece[:head]) if head >= 0 else {}
            length = _length(fields.get("content-length"))
            if length is not None:
                block = at + len(MAGIC) + head + len(RECORD_END)
                end = block + length
                if at in self.expected:
                    self.expected.add(end + len(RECORD_END))
                    self.open.append((at, block, end, fields))
                else:
                    yield at, end + len(RECORD_END), {}, b""
            else:
                yield at, None, {}, b""
        self.expected.discard(at)
        reach = self.base + len(self.held)
        for found in [x for x in self.open if x[2] <= reach]:
            self.open.remove(found)
            offset, block, end, fields = found
            yield offset, end + len(RECORD_END), fields, bytes(self.held[block - self.base:end - self.base])
        keep = min((x[0] for x in self.open), default=reach)
        del self.held[:keep - self.base]
        self.base = keep


def reachable(offset: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which candidates (by rising offset) the chain from the file's start visits, by pointer jumping."""
    n = len(offset)
    jump = np.searchsorted(offset, successor)
    jump = np.where((jump < n) & (offset[np.minimum(jump, n - 1)] == successor), jump, n) if n else jump
    jump = np.r_[jump, n]
    seen = np.zeros(n + 1, bool)
    seen[:1] = n > 0 and offset[0] == 0
    while (jump[:-1] < n).any():
        seen[jump[seen]] = True
        jump = jump[jump]  # every pointer now leaps twice as far
    return seen[:-1]


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of all gzip archives under ``path``, one row each.

    Columns: ``archive``, ``offset`` (in the unpacked archive), ``record_id``,
    ``record_type``, ``refers_to``, ``url``, ``payload_bytes`` and
    ``payload_digest`` (bare hex SHA-1), both of the full payload also for
    revisits, and ``payload`` on demand. A record that is cut short, and what
    follows it, is left out.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", MAGIC.decode()).text(path).select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))
    schema = "archive string, offset long, successor long, record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]

    def row(archive: str, offset: int, successor: int | None, fields: dict, block: bytes) -> tuple:
        http, _, payload = block.partition(RECORD_END) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if fields.get("warc-type") == "revisit":
            size = _length(_fields(http).get("content-length")) or 0
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        return archive, offset, successor, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), size, digest, payload if with_payload else None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, found = None, None
        for batch in batches:
            rows, held = [], 0
            for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                starts = own == archive
                if not starts:  # what stands before the first magic
                    archive, found = own, Candidates()
                    if not piece:
                        continue
                for x in found.add(piece, starts):
                    rows.append(row(archive, *x))
                    held += len(x[3]) if with_payload else 0
                if held > 16 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    candidates = pieces.mapInArrow(scan, schema)

    def chain(table: pa.Table) -> pa.Table:
        """One archive's offsets, a few bytes for each of its records."""
        table = table.sort_by("offset")
        offset, successor = table["offset"].to_numpy(), table["successor"].fill_null(-1).to_numpy()
        return table.filter(pa.array(reachable(offset, successor)))

    shown = [n for n in names if n != "successor" and (with_payload or n != "payload")]
    if not with_payload:
        return candidates.drop("payload").groupBy("archive").applyInArrow(chain, schema.removesuffix(", payload binary")).select(*shown)
    real = read_archives(spark, path).select("archive", "offset")
    return candidates.join(real, ["archive", "offset"]).select(*shown)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared folder, then list the records read back from them."""
    archives = shared_path(spark, "archives", uuid.uuid4().hex)
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    page_id, refers_to = (F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long").alias(name) for c, name in (("record_id", "page_id"), ("refers_to", "refers_to")))
    return read_archives(spark, archives).select(page_id, "payload_bytes", "payload_digest", "record_type", refers_to)


#: The same result, for checking.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
g AS (SELECT *, max(page_id) OVER (PARTITION BY html) AS newest FROM p)
SELECT page_id, octet_length(encode(html)) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN octet_length(encode(html)) >= 1000 AND page_id < newest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN octet_length(encode(html)) >= 1000 AND page_id < newest THEN newest END AS refers_to
FROM g
"""
