"""Transform messages into normal and anomalous trips. All steps support batch and streaming."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, isnull, octet_length, when
from pyspark.sql.types import StructType

from faremill.functions.payloads import decode_trip, parse_payload_fields
from faremill.functions.rules import (
    DEFAULT_LIMITS,
    AnomalyLimits,
    violates_any_rule,
    rule_checks,
)
from faremill.functions.times import minutes_between, parse_meter_time
from faremill.operators.columns import with_computed_columns, with_struct_fields
from faremill.schemas import (
    CORE_SCHEMA,
    REQUIRED_FIELDS,
    TRIP_SCHEMA,
    CellFormat,
    TripField,
)


def with_trip_fields(
    messages: DataFrame, schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Append the fields decoded from each payload. Invalid payloads never raise or drop rows."""
    return with_struct_fields(messages, decode_trip(col("payload"), schema))


def decode_messages(messages: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Decode each message into its offset, typed fields and arrival timestamp."""
    return with_trip_fields(messages, schema).select(
        "msg_offset", *schema.names, "kafka_timestamp"
    )


def lacks(field: TripField) -> Column:
    """Check whether a decoded field is null or NaN."""
    is_null = isnull(field.name)
    return is_null | isnan(field.name) if field.form is CellFormat.DECIMAL else is_null


def is_complete() -> Column:
    """Check whether a decoded message has all nine required fields."""
    return ~reduce(or_, map(lacks, REQUIRED_FIELDS))


def is_malformed() -> Column:
    """Check whether a payload is not a JSON object.

    This parses the payload, so only apply it to incomplete messages.
    """
    return parse_payload_fields(col("payload")).isNull()


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Append ``pickup_ts``, ``dropoff_ts``, ``trip_duration_min`` and ``tip_pct``.

    The duration is null if a timestamp can't be parsed. The tip is 0% unless the fare is positive.
    """
    with_timestamps = with_computed_columns(
        trips,
        pickup_ts=parse_meter_time(col("pickup_datetime")),
        dropoff_ts=parse_meter_time(col("dropoff_datetime")),
    )
    fare = col("fare_amount")
    tip = col("tip_amount").cast("double")
    return with_timestamps.withColumns(
        {
            "trip_duration_min": minutes_between(col("pickup_ts"), col("dropoff_ts")),
            "tip_pct": when(fare > 0, 100 * tip / fare).otherwise(0.0),
        }
    )


def flag_trips(
    messages: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Decode complete messages into trips with derived columns and an ``is_anomaly`` flag."""
    complete = decode_messages(messages, schema).filter(is_complete())
    return with_derived_columns(complete).withColumn(
        "is_anomaly", violates_any_rule(rule_checks(limits))
    )


def filter_normal(flagged_trips: DataFrame) -> DataFrame:
    """Return the trips that violate no anomaly rule, dropping the ``is_anomaly`` flag."""
    return flagged_trips.filter(~col("is_anomaly")).drop("is_anomaly")


def filter_anomalous(flagged_trips: DataFrame) -> DataFrame:
    """Return the trips that violate at least one anomaly rule."""
    return flagged_trips.filter("is_anomaly")


def extract_normal_trips(
    messages: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Decode complete messages and return the non-anomalous trips with their derived columns."""
    return filter_normal(flag_trips(messages, limits, schema))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return the messages dropped during cleaning, with their raw payload and rejection reason.

    ``reason`` is ``empty``, ``unreadable`` (not a JSON object) or ``incomplete``. For incomplete
    messages, ``bad_fields`` lists the required fields that are null or NaN.
    """
    size = octet_length("payload")
    reason = when(size.isNull() | (size == 0), "empty").when(
        is_malformed(), "unreadable"
    )
    missing_fields = concat_ws(
        ",", *(when(lacks(field), field.name) for field in REQUIRED_FIELDS)
    )
    rejected = with_trip_fields(messages, CORE_SCHEMA).filter(~is_complete())
    return rejected.withColumn("reason", reason.otherwise("incomplete")).select(
        "msg_offset",
        "kafka_timestamp",
        size.alias("payload_bytes"),
        "reason",
        when(col("reason") == "incomplete", missing_fields).alias("bad_fields"),
        "payload",
    )


def deduplicate_by_offset(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``msg_offset`` and the given columns, dropping duplicates caused by replays.

    Stored rows with the same offset are identical, so a plain ``distinct`` is enough: it needs
    no sort, and partial aggregation removes duplicates before the shuffle.
    """
    return df.select("msg_offset", *columns).distinct()
