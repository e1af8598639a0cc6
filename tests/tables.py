"""Helpers for building small test tables. All trips are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faremill.schemas import (
    FILE_LINE_SCHEMA,
    MESSAGE_SCHEMA,
    STORED_SCHEMA,
    TRIP_FIELDS,
    ZONE_NAME_COLUMNS,
    ZONE_TABLE_SCHEMA,
)

NAN, INF = float("nan"), float("inf")
NOON = datetime(2023, 2, 13, 12)

SCHEMAS = {
    "trip_file_lines": FILE_LINE_SCHEMA,
    "trip_messages": MESSAGE_SCHEMA,
    "zone_lookup": ZONE_TABLE_SCHEMA,
    "stored_trips": STORED_SCHEMA,
    "stored_anomalies": StructType(
        [f for f in STORED_SCHEMA if f.name not in ZONE_NAME_COLUMNS]
    ),
}

HEADER = "\t".join(field.header for field in TRIP_FIELDS)

ZONES = [
    dict(zip(ZONE_TABLE_SCHEMA.names, zone))
    for zone in [
        (1, "North", "Mill", "Inner"),
        (2, "North", "Mill", "Outer"),
        (3, "Île Sud ", 'Quay, "Old" Side', None),
        (4, "Unknown", "Not recorded", "N/A"),
        (5, "N/A", "", ""),
        (6, "", None, "Outer"),
        (7, None, "Back\\slash\nTwo lines", "Outer"),
    ]
]

# All strings of length 1 to 3 built from characters that can break CSV quoting or parsing.
SPECIAL_CHAR_NAMES = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a ",\\\n\r\t#\0\ufeffé', repeat=length)
]


def format_meter_time(time: datetime) -> str:
    return f"{time.month}/{time.day}/{time.year} {time.hour}:{time.minute:02d}"


def make_trip(pickup: datetime = NOON, minutes: float = 10, **overrides) -> dict:
    """Return the 18 fields of a default trip, with overrides applied."""
    return {
        "vendor_id": 1,
        "pickup_datetime": format_meter_time(pickup),
        "dropoff_datetime": format_meter_time(pickup + timedelta(minutes=minutes)),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pu_location_id": 1,
        "do_location_id": 3,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.25,
        "total_amount": 15.75,
        "congestion_surcharge": 2.5,
    } | overrides


def refund_of(trip: dict) -> dict:
    return trip | {name: -trip[name] for name in ("fare_amount", "total_amount")}


def make_message(
    offset: int, payload: dict | bytes | None, arrival_time: datetime = NOON
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(payload).encode()
    return {"msg_offset": offset, "payload": payload, "kafka_timestamp": arrival_time}


def make_stored_row(
    offset: int, pickup: datetime = NOON, minutes: float = 10, **overrides
) -> dict:
    """Return the stored row for a default trip, with overrides applied."""
    dropoff = pickup + timedelta(minutes=minutes)
    return {
        "msg_offset": offset,
        **make_trip(pickup, minutes),
        "kafka_timestamp": dropoff + timedelta(seconds=20.5),
        "pickup_ts": pickup,
        "dropoff_ts": dropoff,
        "trip_duration_min": float(minutes),
        "tip_pct": 20.0,
        "pu_borough": "North",
        "pu_zone": "Mill",
        "do_borough": "Île Sud ",
        "do_zone": 'Quay, "Old" Side',
    } | overrides


def make_line(**overrides) -> str:
    """Return a tab-separated trip line in the column order of `HEADER`."""
    return "\t".join(str(value) for value in make_trip(**overrides).values())


def file_lines(file_name: str, lines: list[str], first: int = 1) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, first)
    ]


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )
    return str(path)


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all five tables to ``directory`` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            directory / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(directory)
