"""Small raw feeds written as Parquet folders for tests (all values made up)."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from feedloom.specs import TABLES


def write_feed(folder: str, tables: dict[str, tuple[list[str], list[tuple]]], fill: bool = True) -> str:
    """Write all-string raw tables; with ``fill`` every missing feed table gets its full header and no rows."""
    os.makedirs(folder, exist_ok=True)
    todo = dict(tables)
    if fill:
        for t, s in TABLES.items():
            todo.setdefault(t, (s.source_names, []))
    for t, (cols, rows) in todo.items():
        arrays = {c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(cols)}
        pq.write_table(pa.table(arrays), os.path.join(folder, f"{t}.parquet"))
    return folder


# The four-file feed that exercises every rule of both views.
MINI = {
    "trips": (
        ["route_id", "service_id", "trip_id", "direction_id"],
        [("1", "WK", "T1", "0"), ("1", "WK", "T2", "0"), ("12", "SA", "T3", "0"), ("1", "HOL", "T4", ""), ("1", "WK", "T5", "1")],
    ),
    "stops": (
        ["stop_id", "stop_name", "stop_lat", "stop_lon"],
        [("23", "O'Hara Square", "42.5", "-84.5"), ("3", "Depot", "42.25", "-84.75"), ("9", "Unserved", "", "")],
    ),
    "calendar": (
        ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday", "start_date", "end_date"],
        [
            ("WK", "1", "1", "1", "1", "1", "0", "0", "20240101", "20240630"),
            ("WK", "1", "1", "1", "1", "1", "0", "0", "20240101", "20240630"),
            ("SA", "0", "0", "0", "0", "0", "1", "0", "20240101", "20240331"),
            ("SA", "0", "0", "0", "0", "0", "1", "0", "20240401", "20240631"),
        ],
    ),
    "stop_times": (
        ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"],
        [
            ("T1", "8:00:00", "8:00:30", "23", "2"),
            ("T1", "08:10:00", "08:10:00", "3", "3"),
            ("T2", "25:10:00", "25:10:00", "23", "10"),
            ("T2", "25:10:00", "25:10:00", "23", "10"),
            ("T2", "", "", "77", "11"),
            ("T3", "09:00:00", "09:00:00", "3", "1"),
            ("T4", "10:00:00", "10:00:00", "23", "4"),
            ("T9", "11:00:00", "11:00:00", "23", "1"),
        ],
    ),
}
