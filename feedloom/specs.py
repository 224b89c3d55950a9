"""Target layout of the eleven feed tables.

Each table is described by an ordered list of columns. A column names its
source header, its target name, how its text is typed, its text length limit
(for text columns) and whether it is required. The layout is plain data: one
``select`` per table is derived from it, so the mapping is resolved once per
plan and never per row.

Kinds of typing:

``str``       text kept as given
``int``       32-bit integer: optional '-' and digits
``tinyint``   8-bit integer: optional '-' and digits within -128..127
``flag``      like ``tinyint``, plus 'true'/'false' in any case as 1/0
``int_text``  32-bit integer stored as its canonical decimal text
``double``    optional sign, digits, optional '.' and digits
``float``     same text rule, stored in single precision
``date``      exactly eight digits yyyyMMdd, rolled over like a lenient calendar
``time``      H:MM:SS with one to three hour digits, stored as seconds
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    source: str
    kind: str = "str"
    limit: int | None = None
    target: str | None = None
    required: bool = False
    default: int | None = None

    @property
    def name(self) -> str:
        return self.target or self.source


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    natural_key: str | None = None  # source name of the key column, if any
    keyed_by_row: bool = False  # gets a generated 36-character id
    extra: dict = field(default_factory=dict)

    @property
    def source_names(self) -> list[str]:
        return [c.source for c in self.columns]

    def column(self, source: str) -> Column:
        for c in self.columns:
            if c.source == source:
                return c
        raise KeyError(f"{self.name} has no column {source!r}")

    @property
    def target_names(self) -> list[str]:
        names = [c.name for c in self.columns]
        return (["id"] + names) if self.keyed_by_row else names


KINDS = {"str", "int", "tinyint", "flag", "int_text", "double", "float", "date", "time"}

# Integer kinds rendered as bare numbers in SQL scripts.
BARE_INTEGER_KINDS = {"tinyint", "flag", "int_text"}


def _s(source, limit, **kw):
    return Column(source, "str", limit, **kw)


# Column layouts of the target tables, in target order. Text limits are the
# VARCHAR sizes of the target schema; renamed natural keys allow 36 characters.
TABLES: dict[str, TableSpec] = {
    "agency": TableSpec(
        "agency",
        (
            _s("agency_id", 36, target="id", required=True),
            _s("agency_name", 100),
            _s("agency_url", 255),
            _s("agency_timezone", 32),
            _s("agency_lang", 32),
            _s("agency_phone", 32),
            _s("agency_fare_url", 255),
        ),
        natural_key="agency_id",
    ),
    "calendar": TableSpec(
        "calendar",
        (
            _s("service_id", 32, required=True),
            Column("monday", "flag", required=True, default=0),
            Column("tuesday", "flag", required=True, default=0),
            Column("wednesday", "flag", required=True, default=0),
            Column("thursday", "flag", required=True, default=0),
            Column("friday", "flag", required=True, default=0),
            Column("saturday", "flag", required=True, default=0),
            Column("sunday", "flag", required=True, default=0),
            Column("start_date", "date", required=True),
            Column("end_date", "date", required=True),
        ),
        keyed_by_row=True,
    ),
    "calendar_dates": TableSpec(
        "calendar_dates",
        (
            _s("service_id", 32, required=True),
            Column("date", "date", required=True),
            Column("exception_type", "int", required=True, default=0),
        ),
        keyed_by_row=True,
    ),
    "fare_attributes": TableSpec(
        "fare_attributes",
        (
            _s("fare_id", 32, required=True),
            Column("price", "float"),
            _s("currency_type", 32),
            Column("payment_method", "int"),
            Column("transfers", "int"),
            Column("transfer_duration", "int"),
        ),
        keyed_by_row=True,
    ),
    "fare_rules": TableSpec(
        "fare_rules",
        (
            _s("fare_id", 32, required=True),
            _s("route_id", 32),
            _s("origin_id", 32),
            _s("destination_id", 32),
            _s("contains_id", 32),
        ),
        keyed_by_row=True,
    ),
    "feed_info": TableSpec(
        "feed_info",
        (
            _s("feed_publisher_name", 255),
            _s("feed_publisher_url", 255),
            _s("feed_lang", 32),
            Column("feed_start_date", "date"),
            Column("feed_end_date", "date"),
            _s("feed_version", 32),
        ),
        keyed_by_row=True,
    ),
    "routes": TableSpec(
        "routes",
        (
            _s("route_id", 36, target="id", required=True),
            _s("agency_id", 32),
            _s("route_short_name", 100),
            _s("route_long_name", 100),
            _s("route_desc", 100),
            Column("route_type", "int_text", 32),
            _s("route_url", 100),
            _s("route_color", 32),
            _s("route_text_color", 32),
        ),
        natural_key="route_id",
    ),
    "shapes": TableSpec(
        "shapes",
        (
            _s("shape_id", 36, required=True),
            Column("shape_pt_lat", "double"),
            Column("shape_pt_lon", "double"),
            Column("shape_pt_sequence", "int"),
            Column("shape_dist_traveled", "double"),
        ),
        keyed_by_row=True,
    ),
    "stop_times": TableSpec(
        "stop_times",
        (
            _s("trip_id", 32),
            Column("arrival_time", "time"),
            Column("departure_time", "time"),
            _s("stop_id", 32),
            Column("stop_sequence", "int"),
            _s("stop_headsign", 100),
            Column("pickup_type", "int"),
            Column("drop_off_type", "int"),
            Column("shape_dist_traveled", "double"),
            Column("timepoint", "int"),
        ),
        keyed_by_row=True,
    ),
    "stops": TableSpec(
        "stops",
        (
            _s("stop_id", 36, target="id", required=True),
            _s("stop_code", 32),
            _s("stop_name", 100),
            _s("stop_desc", 100),
            Column("stop_lat", "double"),
            Column("stop_lon", "double"),
            _s("zone_id", 32),
            _s("stop_url", 100),
            Column("location_type", "tinyint"),
            _s("parent_station", 36),
            _s("stop_timezone", 32),
            Column("wheelchair_boarding", "tinyint"),
        ),
        natural_key="stop_id",
    ),
    "trips": TableSpec(
        "trips",
        (
            _s("trip_id", 36, target="id", required=True),
            _s("route_id", 32),
            _s("service_id", 32),
            _s("trip_headsign", 100),
            _s("trip_short_name", 100),
            Column("direction_id", "tinyint"),
            _s("block_id", 32),
            _s("shape_id", 32),
            Column("wheelchair_accessible", "tinyint"),
            Column("bikes_allowed", "tinyint"),
        ),
        natural_key="trip_id",
    ),
}

FEED_TABLES = tuple(TABLES)

# Integer columns that the SQL script export writes as bare numbers; every
# other value is quoted text, a quoted date or a quoted time.
SCRIPT_BARE_INTEGERS = {
    "calendar": {"monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"},
    "calendar_dates": {"exception_type"},
    "routes": {"route_type"},
    "shapes": {"shape_pt_sequence"},
    "stops": {"location_type", "wheelchair_boarding"},
    "stop_times": {"stop_sequence", "pickup_type", "drop_off_type", "timepoint"},
    "trips": {"direction_id", "wheelchair_accessible", "bikes_allowed"},
}


def spec(table: str) -> TableSpec:
    try:
        return TABLES[table]
    except KeyError:
        raise KeyError(f"unknown feed table {table!r}; known: {', '.join(TABLES)}") from None


def check_specs() -> None:
    """Refuse layouts with unknown kinds, so a typo cannot blank a column."""
    for t in TABLES.values():
        for c in t.columns:
            if c.kind not in KINDS:
                raise ValueError(f"{t.name}.{c.source}: unknown kind {c.kind!r}")


check_specs()
