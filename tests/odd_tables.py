"""Five small edge-case tables: nulls, NaN, boundary values, duplicates, bad timestamps, invalid bytes.

All data here is synthetic, including the corrupted payloads and lines.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.tables import (
    HEADER,
    INF,
    NAN,
    ZONES,
    file_lines,
    make_line,
    make_message,
    refund_of,
    make_stored_row,
    make_trip,
    write_tables,
)

_DAYS = [datetime(2023, 3, day) for day in (4, 5, 6, 11, 12, 12, 13)] + [
    datetime(2009, 1, 1)
]

_EDGE_CASE_FIELDS = {
    "passenger_count": [-1, 0, 6, 7, 8, 9],
    "trip_distance": [-1.0, 0.0, 60.0, 60.5, 100.0, 100.5, INF, NAN],
    "rate_code_id": [None, 2, 99, -3],
    "store_and_fwd_flag": [None, "", "Y", "y", " N", "Ｎ", 'a"b\\c', "x" * 30_000],
    "payment_type": [None, 2],
    "fare_amount": [-10.0, 0.0, 0.125, 250.0, 250.5, 500.0, 500.5, NAN],
    "extra": [None, 0.005, 2e9, NAN],
    "tip_amount": [None, -0.5, 0.0, 3.3],
    "total_amount": [-1.0, 0.0, 15.76, 15.77, 700.0],
    "pickup_datetime": ["", "2/30/2023 7:05", "3/12/2023 24:00", "2023-03-12 02:30:00"],
    "dropoff_datetime": [
        "########",
        " 3/12/2023 2:45 ",
        "3/12/2023 2:45:30",
        "3/12/2023 12:05 AM",
    ],
}

_EDGE_CASE_STORED_VALUES = {
    "pickup_ts": [None],
    "dropoff_ts": [None],
    "trip_duration_min": [None, NAN, INF, 0.5, 0.0, -3.0, 180.0, 240.0, 240.5],
    "tip_pct": [None, 0.0, -0.0, -5.0, 19.99, 20.01, 1e-300],
    "pu_borough": [
        None,
        "",
        "Unknown",
        "N/A",
        "north",
        " North",
        'South, "West"',
        "Two\nlines",
    ],
    "pu_zone": [None, "", "mill"],
    "do_borough": [None, "", "North"],
}

_EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"42",
    b'"trip"',
    b"{}",
    b'{"vendor_id": "1"}',
    b'{"vendor_id": 2}',
    b"\xff\xfe\x00",
    json.dumps([make_trip()]).encode(),
    json.dumps(make_trip()).encode()[:-1],
    json.dumps(make_trip()).encode()[:40],
    json.dumps(dict(reversed(make_trip().items())), indent=2).encode(),
    make_trip(vendor_id=1.0),
    make_trip(pu_location_id=2**31),
    make_trip(
        rate_code_id=[1], extra=True, tip_amount="2.0", payment_type={"vendor_id": 9}
    ),
    make_trip(extra="NaN", mta_tax="-Infinity", trip_distance="Infinity"),
    make_trip(fare_amount=12, tip_amount=NAN, pu_location_id=5),
    make_trip(device={"fare_amount": 1}, note=None, **{"a,b:c": 1, "": 2}),
    {
        name.upper() if name == "fare_amount" else name: value
        for name, value in make_trip().items()
    },
]

_EDGE_CASE_LINES = [
    "",
    " \t ",
    '""',
    '"',
    '" "',
    "\r",
    HEADER,
    "1\t2/13/2023 7:05",
    f'"{make_line()}"\r',
    f'"{make_line()}',
    f"  {make_line()}\textra\tcells",
    make_line(vendor_id="1.0"),
    make_line(vendor_id=" +5 "),
    make_line(vendor_id=2**31),
    make_line(payment_type=-(2**31)),
    make_line(pu_location_id="１"),
    make_line(passenger_count="1.9", rate_code_id="-0.9"),
    make_line(passenger_count="2e0"),
    make_line(passenger_count="nan"),
    make_line(passenger_count="inf"),
    make_line(passenger_count="2147483648.0"),
    make_line(passenger_count=""),
    make_line(fare_amount="7d"),
    make_line(fare_amount="0x1p3"),
    make_line(fare_amount="1_0"),
    make_line(fare_amount="NaN"),
    make_line(fare_amount=".5", extra="5.", mta_tax="1E+1"),
    make_line(trip_distance="-Infinity"),
    make_line(trip_distance="1e999"),
    make_line(pickup_datetime="", store_and_fwd_flag=' "N" '),
    make_line(store_and_fwd_flag="a\rb"),
    make_line(minutes=0),
    make_line(congestion_surcharge=""),
    '"{}"'.format(make_line(congestion_surcharge="")),
    '"{}"'.format(make_line(congestion_surcharge=" ")),
    make_line(congestion_surcharge="x"),
]


def write_edge_case_tables(directory: Path) -> str:
    rng = random.Random(7)
    trips = _generate_stored_rows(rng, 600)
    anomalies = _generate_stored_rows(
        rng, 250, first_offset=10_000
    ) + _generate_refunds(rng, trips)
    return write_tables(
        directory,
        zone_lookup=ZONES,
        stored_trips=trips + rng.choices(trips, k=60),
        stored_anomalies=anomalies + rng.choices(anomalies, k=30),
        trip_messages=_generate_messages(rng),
        trip_file_lines=_generate_lines(rng),
    )


def _sample_edge_cases(rng: random.Random, edge_cases: dict[str, list]) -> dict:
    return {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.08
    }


def _random_overrides(rng: random.Random) -> dict:
    """Return random overrides for the default trip; a third are empty, which produces duplicates."""
    if rng.random() < 1 / 3:
        return {}
    return {
        "pickup": rng.choice(_DAYS) + timedelta(minutes=15 * rng.randrange(-4, 16)),
        "minutes": rng.choice([-5, 0, 1, 7, 10, 15, 15, 30, 30, 45, 180, 181, 3000]),
        "vendor_id": rng.choice([1, 1, 2]),
        "pu_location_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 999]),
        "do_location_id": rng.choice([-1, 1, 2, 3, 3, 4, 999]),
        "fare_amount": rng.choice([9.5, 10.0, 10.0, 10.5, 31.7]),
    } | _sample_edge_cases(rng, _EDGE_CASE_FIELDS)


def _generate_stored_rows(
    rng: random.Random, count: int, first_offset: int = 0
) -> list[dict]:
    rows = []
    for i in range(count):
        overrides = _random_overrides(rng)
        for prefix in ("pickup", "dropoff"):
            if f"{prefix}_datetime" in overrides:
                overrides[f"{prefix}_ts"] = None
        offset = first_offset + (i - 100) * 20_011
        rows.append(
            make_stored_row(
                offset, **overrides | _sample_edge_cases(rng, _EDGE_CASE_STORED_VALUES)
            )
        )
    return rows


def _generate_refunds(rng: random.Random, trips: list[dict]) -> list[dict]:
    refunded_trips = rng.choices(trips[:60], k=90)
    return [
        refund_of(row) | {"msg_offset": 10**9 + 30_000 * i, "kafka_timestamp": _DAYS[2]}
        for i, row in enumerate(refunded_trips)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    trips = [make_trip(**_random_overrides(rng)) for _ in range(400)]
    payloads = trips + [refund_of(trip) for trip in trips[:40]] + _EDGE_CASE_PAYLOADS
    payloads += [make_trip(vendor_id=7)] * 3
    sparse_offsets = [
        -(2**62),
        -(2**16),
        -1,
        0,
        2**16 - 1,
        2**16,
        2**32,
        2**32 + 1,
        2**48 + 5,
        2**61,
    ]
    offsets = sparse_offsets + rng.sample(
        range(1, 600), len(payloads) - len(sparse_offsets)
    )
    rng.shuffle(offsets)
    jitters = [timedelta(0), timedelta(0), timedelta(microseconds=1)]
    return [
        make_message(
            offset,
            payload,
            rng.choice(_DAYS) + rng.randrange(12) * timedelta(minutes=30) + jitter,
        )
        for offset, payload, jitter in zip(
            offsets, payloads, rng.choices(jitters, k=len(payloads))
        )
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    def reverse_columns(line: str) -> str:
        return "\t".join(reversed(line.split("\t")))

    duplicate_lines = [make_line(vendor_id=7)] * 2
    rows = [
        *file_lines("a.csv", [HEADER, *_EDGE_CASE_LINES, *duplicate_lines]),
        *file_lines(
            "b é=[1].csv",
            [f'"{HEADER}"\r', *duplicate_lines, make_line(vendor_id=8)],
            first=2**18 - 1,
        ),
        *file_lines(
            "backwards.csv",
            [reverse_columns(HEADER), reverse_columns(make_line(vendor_id=9)), "2.5"],
        ),
        *file_lines("no_surcharge.csv", [HEADER.rpartition("\t")[0], make_line()]),
        *file_lines(
            "misspelt.csv",
            [HEADER.replace("RatecodeID", "RateCodeID"), make_line(), "x"],
        ),
        *file_lines(
            "twice.csv", [f"{HEADER}\tVendorID", f"{make_line()}\t4", make_line()]
        ),
        *file_lines("blank_header.csv", ["", HEADER, make_line()]),
        *file_lines("header_only.csv", [HEADER]),
    ]
    rng.shuffle(rows)
    return rows
