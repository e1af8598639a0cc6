"""Trip payload serialization. The wire format is one UTF-8 JSON object with the 18 trip fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, regexp_replace, struct, to_json, when
from pyspark.sql.types import StructType

from faremill.schemas import FIELD_NAMES, TRIP_FIELDS, TRIP_KEY, TRIP_SCHEMA, CellFormat

# Match infinity literals in decimal fields that Spark's parser accepts but the wire format doesn't.
_DECIMAL_FIELDS_PATTERN = "|".join(
    field.name for field in TRIP_FIELDS if field.form is CellFormat.DECIMAL
)
_NONSTANDARD_INFINITY_PATTERN = (
    rf'("(?:{_DECIMAL_FIELDS_PATTERN})"\s*+:\s*+)("?)(?:[+-]?INF|\+Infinity)\2'
)


def encode_trip() -> Column:
    """Serialize a row's 18 trip fields to a JSON payload, including null fields."""
    json_str = to_json(struct(*FIELD_NAMES), {"ignoreNullFields": "false"})
    return json_str.cast("binary").alias("payload")


def decode_trip(payload: Column, schema: StructType = TRIP_SCHEMA) -> Column:
    """Deserialize a JSON payload into a struct.

    A field that is missing or has the wrong type becomes null. If the payload is not a JSON
    object, all fields are null.
    """
    json_str = payload.cast("string")
    has_inf_token = json_str.contains("INF") | json_str.contains("+Inf")
    sanitized = when(
        has_inf_token, regexp_replace(json_str, _NONSTANDARD_INFINITY_PATTERN, "$1null")
    ).otherwise(json_str)
    return from_json(sanitized, schema)


def message_key() -> Column:
    """Build the binary key shared by all messages of a trip from a row's decoded fields."""
    # Adding zero normalizes -0.0 to 0.0.
    distance = (col("trip_distance") + 0.0).alias("trip_distance")
    key_cols = (distance if name == "trip_distance" else name for name in TRIP_KEY)
    return to_json(struct(*key_cols)).cast("binary")


def parse_payload_fields(payload: Column) -> Column:
    """Parse a payload's top-level fields into a string map, or null if it is not a JSON object."""
    return from_json(payload.cast("string"), "map<string,string>")
