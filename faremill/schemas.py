"""The trip record and the tables built from it."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class CellFormat(Enum):
    """How a field is written in a trip file."""

    INTEGER = auto()
    TRUNCATED_DECIMAL = auto()
    DECIMAL = auto()
    TEXT = auto()


@dataclass(frozen=True)
class TripField:
    """One field of a trip.

    ``header`` is its name in trip files. A message without a ``required`` field is
    incomplete. A file may leave out a field that has a ``default``.
    """

    name: str
    header: str
    form: CellFormat
    required: bool = False
    default: float | None = None

    @property
    def data_type(self) -> DataType:
        """The field's type once a message is decoded."""
        if self.form is CellFormat.TEXT:
            return StringType()
        return FloatType() if self.form is CellFormat.DECIMAL else IntegerType()


# The 18 fields of a trip in message order, with the header names that meter vendors use.
TRIP_FIELDS = (
    TripField("vendor_id", "VendorID", CellFormat.INTEGER, required=True),
    TripField(
        "pickup_datetime", "tpep_pickup_datetime", CellFormat.TEXT, required=True
    ),
    TripField(
        "dropoff_datetime", "tpep_dropoff_datetime", CellFormat.TEXT, required=True
    ),
    TripField(
        "passenger_count",
        "passenger_count",
        CellFormat.TRUNCATED_DECIMAL,
        required=True,
    ),
    TripField("trip_distance", "trip_distance", CellFormat.DECIMAL, required=True),
    TripField("rate_code_id", "RatecodeID", CellFormat.TRUNCATED_DECIMAL),
    TripField("store_and_fwd_flag", "store_and_fwd_flag", CellFormat.TEXT),
    TripField("pu_location_id", "PULocationID", CellFormat.INTEGER, required=True),
    TripField("do_location_id", "DOLocationID", CellFormat.INTEGER, required=True),
    TripField("payment_type", "payment_type", CellFormat.INTEGER),
    TripField("fare_amount", "fare_amount", CellFormat.DECIMAL, required=True),
    TripField("extra", "extra", CellFormat.DECIMAL),
    TripField("mta_tax", "mta_tax", CellFormat.DECIMAL),
    TripField("tip_amount", "tip_amount", CellFormat.DECIMAL),
    TripField("tolls_amount", "tolls_amount", CellFormat.DECIMAL),
    TripField("improvement_surcharge", "improvement_surcharge", CellFormat.DECIMAL),
    TripField("total_amount", "total_amount", CellFormat.DECIMAL, required=True),
    TripField(
        "congestion_surcharge", "congestion_surcharge", CellFormat.DECIMAL, default=0.0
    ),
)

FIELD_NAMES = tuple(field.name for field in TRIP_FIELDS)
REQUIRED_FIELDS = tuple(field for field in TRIP_FIELDS if field.required)

# The seven charges that normally add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Column prefixes of a trip's two ends: pickup and dropoff.
TRIP_END_PREFIXES = ("pu", "do")
ROUTE_COLUMNS = ("pu_location_id", "do_location_id")
ZONE_NAME_COLUMNS = ("pu_borough", "pu_zone", "do_borough", "do_zone")

# What a trip shares with its resends, corrections and refunds.
TRIP_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "trip_distance",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TRIP_TYPES = {field.name: field.data_type for field in TRIP_FIELDS}
_WIDE_TRIP_TYPES = _TRIP_TYPES | dict.fromkeys(ROUTE_COLUMNS, LongType())

MESSAGE_SCHEMA = _build_schema(
    msg_offset=LongType(), payload=BinaryType(), kafka_timestamp=TimestampNTZType()
)

TRIP_SCHEMA = _build_schema(**_TRIP_TYPES)

# The fields that cleaning and the rules look at. Jobs that store no trips decode only these.
CORE_SCHEMA = _build_schema(
    **{f.name: f.data_type for f in TRIP_FIELDS if f.required or f.name == "tip_amount"}
)

# Ingest publishes decimals at double precision; the stream narrows them when it decodes.
PUBLISHED_SCHEMA = _build_schema(
    **{
        f.name: DoubleType() if f.form is CellFormat.DECIMAL else f.data_type
        for f in TRIP_FIELDS
    }
)

# Stored history keeps location ids as 64-bit integers; Parquet widens the stream's on read.
WIDE_TRIP_SCHEMA = _build_schema(**_WIDE_TRIP_TYPES)

STORED_SCHEMA = _build_schema(
    msg_offset=LongType(),
    **_WIDE_TRIP_TYPES,
    kafka_timestamp=TimestampNTZType(),
    pickup_ts=TimestampNTZType(),
    dropoff_ts=TimestampNTZType(),
    trip_duration_min=DoubleType(),
    tip_pct=DoubleType(),
    **dict.fromkeys(ZONE_NAME_COLUMNS, StringType()),
)

FILE_LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

_ZONE_STRING_TYPES = dict.fromkeys(
    ("borough", "zone_name", "service_zone"), StringType()
)
ZONE_SCHEMA = _build_schema(zone_location_id=LongType(), **_ZONE_STRING_TYPES)
ZONE_TABLE_SCHEMA = _build_schema(location_id=LongType(), **_ZONE_STRING_TYPES)
