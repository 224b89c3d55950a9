"""Archive jobs on a hand-built set of downloads with every awkward case.

All archives, sources and file contents here are made up for the test.
"""

import datetime as dt
import hashlib
import io
import os
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from feedloom.streaming import archive_stream as S

UTC = dt.timezone.utc


def _zip(files: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)
    return buf.getvalue()


V1_FILES = {
    "agency.txt": b"agency_id,agency_name\nA1,Alpha Lines\n",
    "stops.txt": b'\xef\xbb\xbfstop_id,stop_name\r\n1,Central\r\n2,"Main St, North"\r\n',
    "trips.txt": b"route_id,trip_id,direction_id\nR1,T1,0\nR1,T2,1\n",
    "stop_times.txt": b"trip_id,stop_id,stop_sequence,arrival_time\nT1,1,1,08:00:00\nT1,2,2,08:05:00\nT2,2,1,09:00:00\nT2,1,2,09:05:00\n",
}
V3_FILES = {
    "agency.txt": b"agency_id,agency_name\nA1,Alpha Lines\n",
    "stops.txt": b'stop_name,stop_id\n"Main St, North",2\nCentral,1\nDepot,3\n\n',
    "trips.txt": b"trip_id,route_id,direction_id\nT1,R1,0\nT3,R1,inbound\nT4,R1\n",
    "stop_times.txt": b"trip_id,stop_id,stop_sequence,arrival_time\nT1,1,1,08:00:00\nT1,3,2,08:10:00\n",
    "fare_rules.txt": b"",
    "stops.txt.bak": b"stop_id\n9\n",
    "STOPS.TXT": b"stop_id\n9\n",
    "readme.html": b"<p>hi</p>",
    "../outside.txt": b"x\n",
    "gtfs/": b"",
    "gtfs/calendar.txt": b"service_id,monday\nWK,1\n",
}
V5_FILES = {"agency.txt": b"agency_id,agency_name\nA1,Alpha Old\n"}

V1, V3, V5 = _zip(V1_FILES), _zip(V3_FILES), _zip(V5_FILES)
CORRUPT = V1[: len(V1) // 2]


def _t(day, hour):
    return dt.datetime(2026, 1, day, hour, 0, tzinfo=UTC)


# (archive_id, source, fetched_at, content); archive 3 is stored twice, archive 5 arrives late.
ROWS = [
    (1, "alpha", _t(1, 10), V1),
    (2, "alpha", _t(2, 10), V1),
    (3, "alpha", _t(3, 10), V3),
    (4, "beta", _t(2, 0), CORRUPT),
    (3, "alpha", _t(3, 10), V3),
    (5, "alpha", _t(1, 9), V5),
]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("archives")
    table = pa.table(
        {
            "archive_id": pa.array([r[0] for r in ROWS], pa.int64()),
            "source": [r[1] for r in ROWS],
            "path": [f"/landing/{r[1]}/{r[0]}.zip" for r in ROWS],
            "fetched_at": pa.array([r[2] for r in ROWS], pa.timestamp("us", tz="UTC")),
            "length": pa.array([len(r[3]) for r in ROWS], pa.int64()),
            "content": pa.array([r[3] for r in ROWS], pa.binary()),
        }
    )
    pq.write_table(table, os.path.join(d, "feed_archives.parquet"))
    return str(d)


def test_streams_survive_restart(spark, feed_dir):
    first = sorted(tuple(r) for r in S.archive_stream_ingest(spark, feed_dir).collect())
    again = sorted(tuple(r) for r in S.archive_stream_ingest(spark, feed_dir).collect())
    def sha(b):
        return hashlib.sha256(b).hexdigest()

    want = sorted(
        [
            ("alpha", sha(V5), 5, dt.datetime(2026, 1, 1, 9, 0)),
            ("alpha", sha(V1), 1, dt.datetime(2026, 1, 1, 10, 0)),
            ("alpha", sha(V3), 3, dt.datetime(2026, 1, 3, 10, 0)),
        ]
    )
    assert first == want and again == want
    quality = sorted(tuple(r) for r in S.archive_quality_stream(spark, feed_dir).collect())
    assert quality == [
        ("alpha", dt.date(2026, 1, 1), 2, 0, 2),
        ("alpha", dt.date(2026, 1, 2), 1, 0, 1),
        ("alpha", dt.date(2026, 1, 3), 1, 0, 1),
        ("beta", dt.date(2026, 1, 2), 1, 1, 1),
    ]


def test_large_files_are_read_as_they_unpack():
    """A file of 200 MB takes a few MB of memory."""
    import tracemalloc

    from feedloom.sources import archives as A

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z, z.open("stops.txt", "w") as f:
        f.write(b"stop_id,stop_name\n")
        for _ in range(200):
            f.write((b"1," + b"x" * 1_000_000 + b"\n"))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([buf.getvalue()])], ["archive_id", "content"])
    tracemalloc.start()
    rows = sum(b.num_rows for b in A._reader(None)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 203 and peak < 40_000_000
