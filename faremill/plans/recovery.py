"""Recover trips rejected only because of a producer's field name casing or number formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    col,
    get,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    rint,
    size,
    transform,
    translate,
    when,
)

from faremill.functions.payloads import encode_trip, parse_payload_fields
from faremill.functions.rules import violates_any_rule, rule_checks
from faremill.operators.columns import with_computed_columns
from faremill.operators.trips import is_complete, with_derived_columns, with_trip_fields
from faremill.schemas import (
    CORE_SCHEMA,
    FIELD_NAMES,
    TRIP_FIELDS,
    CellFormat,
    TripField,
)
from faremill.sources.scratch import materialize
from faremill.sources.topics import Topic

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_NON_FINITE_LITERALS = ["NaN", "Infinity", "-Infinity"]


def recover_messages(
    messages: DataFrame, topic: Topic, dead_letter_path: str
) -> DataFrame:
    """Decode incomplete messages leniently and return each one's offset, ``outcome`` and fields.

    Field names match case-insensitively (ASCII only) if unambiguous, numbers may be quoted, and
    integers may be written like ``1.0``. No values are guessed or imputed. Recovered trips are
    ``normal`` or ``anomalous`` and are published to ``topic`` in canonical form. The rest are
    ``unreadable`` or ``incomplete`` and are written unchanged to a new Parquet directory at
    ``dead_letter_path``.
    """
    df = (
        with_trip_fields(messages, CORE_SCHEMA)
        .filter(~is_complete())
        .select(*messages.columns)
    )
    df = with_computed_columns(df, members=parse_payload_fields(col("payload")))
    df = with_computed_columns(
        df, lower_names=transform(map_keys("members"), _ascii_lower)
    )
    df = with_computed_columns(
        df, **{f"{name}_text": _get_json_field(name) for name in FIELD_NAMES}
    )
    df = with_computed_columns(
        df, **{field.name: _coerce_field(field) for field in TRIP_FIELDS}
    )
    outcome = (
        when(isnull("members"), "unreadable")
        .when(~is_complete(), "incomplete")
        .when(violates_any_rule(rule_checks()), "anomalous")
        .otherwise("normal")
    )
    classified = with_derived_columns(df).withColumn("outcome", outcome)
    classified = materialize(
        classified.select(*messages.columns, "outcome", *FIELD_NAMES)
    )

    classified.filter(~is_complete()).drop(*FIELD_NAMES).write.parquet(dead_letter_path)
    source_offset = col("msg_offset").alias("source_offset")
    topic.publish(classified.filter(is_complete()).select(encode_trip(), source_offset))
    return classified.select("msg_offset", "outcome", *FIELD_NAMES)


def _ascii_lower(name: Column) -> Column:
    return translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _get_json_field(name: str) -> Column:
    """Return a JSON field's text by exact name, or else by a unique case-insensitive match."""
    members = col("members")
    lower_names = col("lower_names")
    is_unique = size(lower_names) - size(array_remove(lower_names, name)) == 1
    fallback = get(
        map_values(members), array_position(lower_names, name).cast("int") - 1
    )
    return when(map_contains_key(members, name), members[name]).when(
        is_unique, fallback
    )


def _coerce_field(field: TripField) -> Column:
    text = col(f"{field.name}_text")
    if field.form is CellFormat.TEXT:
        return text
    if field.form is CellFormat.DECIMAL:
        # The parser adds quotes around a bare NaN or Infinity when returning it as a string.
        non_finite = [
            *_NON_FINITE_LITERALS,
            *(f'"{name}"' for name in _NON_FINITE_LITERALS),
        ]
        is_float = text.rlike(_JSON_NUMBER_PATTERN) | text.isin(non_finite)
        return when(is_float, btrim(text, lit('"')).try_cast("float"))
    number = when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))
    return when(number == rint(number), number.try_cast("int"))
