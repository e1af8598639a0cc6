"""Kafka topic health reports: message completeness, schema drift, offset gaps and latency."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    str_to_map,
    struct,
    substring_index,
    when,
)

from faremill.functions.numbers import integer_divide
from faremill.functions.payloads import parse_payload_fields
from faremill.functions.rules import violates_any_rule, rule_checks
from faremill.functions.times import arrival_date, seconds_between
from faremill.operators.columns import with_computed_columns
from faremill.operators.trips import (
    is_complete,
    is_malformed,
    with_derived_columns,
    with_trip_fields,
)
from faremill.schemas import CORE_SCHEMA, FIELD_NAMES

# Four merge levels with this fan-in cover the full 64-bit offset range.
_BLOCKS_PER_MERGE = 2**16
_MERGE_LEVELS = 4

# Inclusive upper bound of each arrival delay band, in seconds.
_DELAY_BANDS = {"minute": 60, "hour": 3600, "day": 86400}


def funnel_by_day(messages: DataFrame) -> DataFrame:
    """Count each day's messages by status: unreadable, incomplete, anomalous or normal.

    ``untimed_count`` is the number of normal trips whose duration could not be validated.
    """
    status = (
        when(~is_complete(), when(is_malformed(), "unreadable").otherwise("incomplete"))
        .when(violates_any_rule(rule_checks()), "anomaly")
        .otherwise("normal")
    )
    parsed = with_derived_columns(with_trip_fields(messages, CORE_SCHEMA))
    classified = with_computed_columns(parsed, fate=status)
    missing_duration = (col("fate") == "normal") & isnull("trip_duration_min")
    return classified.groupBy(arrival_date()).agg(
        count("*").alias("received_count"),
        *(
            count_if(col("fate") == name).alias(f"{name}_count")
            for name in ("unreadable", "incomplete", "anomaly", "normal")
        ),
        count_if(missing_duration).alias("untimed_count"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report JSON deviations from the 18-field schema, with counts and first/last seen times.

    An unexpected key is ``unknown``; an expected field can be ``missing``, ``null`` or
    ``wrong_type``. Messages are pre-aggregated by combination of issues, which has low
    cardinality, so only the aggregated rows are exploded.
    """
    # A message with all 18 fields and fewer than 18 commas conforms, so skip reparsing it.
    payload_text = col("payload").cast("string")
    matches_schema = reduce(and_, map(isnotnull, FIELD_NAMES)) & (
        substring_index(payload_text, ",", len(FIELD_NAMES)) == payload_text
    )
    candidates = with_trip_fields(messages).filter(~matches_schema)
    payload_fields = col("members")
    json_objects = with_computed_columns(
        candidates, members=parse_payload_fields(col("payload"))
    )
    json_objects = json_objects.filter(payload_fields.isNotNull())
    field_issues = [
        when(isnotnull(name), None)
        .when(payload_fields[name].isNotNull(), f"{name}:wrong_type")
        .when(map_contains_key(payload_fields, name), f"{name}:null")
        .otherwise(f"{name}:missing")
        for name in FIELD_NAMES
    ]
    schema_variants = json_objects.groupBy(
        array_except(map_keys(payload_fields), lit(list(FIELD_NAMES))).alias("unknown"),
        concat_ws(",", *field_issues).alias("field_issues"),
    ).agg(
        count("*").alias("message_count"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    issues = map_concat(
        map_from_arrays("unknown", array_repeat(lit("unknown"), size("unknown"))),
        map_filter(str_to_map("field_issues"), lambda _, issue: issue.isNotNull()),
    )
    return (
        schema_variants.select("*", explode(issues).alias("member_name", "issue"))
        .groupBy("member_name", "issue")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def lost_offset_ranges(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets, with the arrival times before and after each gap.

    To avoid a global sort, gaps are detected within blocks of adjacent offsets. Each block is
    then reduced to its first and last message, and the process repeats on larger blocks. Pass one
    Kafka partition at a time, or the offset range between partitions would be reported as a gap.
    """

    def get_block_id(column: str) -> Column:
        return integer_divide(column, _BLOCKS_PER_MERGE)

    blocks = messages.withColumn("block", get_block_id("msg_offset")).repartition(
        "block"
    )
    message = struct("msg_offset", "kafka_timestamp")
    spans = blocks.select("block", message.alias("first"), message.alias("last"))
    block_window = Window.partitionBy("block").orderBy("first.msg_offset")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjacent_pairs = []
    for _ in range(_MERGE_LEVELS):
        spans = spans.withColumns(
            {
                "before": lag("last").over(block_window),
                "last": last("last").over(full_block_window),
            }
        )
        adjacent_pairs.append(spans.select("before", col("first").alias("after")))
        spans = spans.filter(isnull("before")).withColumn(
            "block", get_block_id("block")
        )
    prev_offset = col("before.msg_offset")
    next_offset = col("after.msg_offset")
    gaps = reduce(DataFrame.union, adjacent_pairs).filter(prev_offset + 1 < next_offset)
    return gaps.select(
        (prev_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - prev_offset - 1).alias("missing_count"),
        col("before.kafka_timestamp").alias("before_ts"),
        col("after.kafka_timestamp").alias("after_ts"),
    )


def arrival_delay_by_vendor(trips: DataFrame) -> DataFrame:
    """Summarize dropoff-to-Kafka latency by vendor, store-and-forward flag and delay band."""
    delay = col("delay_s")
    band = when(delay < 0, "negative")
    for name, upper_bound in _DELAY_BANDS.items():
        band = band.when(delay <= upper_bound, name)
    return (
        trips.filter(isnotnull("dropoff_ts"))
        .withColumn(
            "delay_s", seconds_between(col("dropoff_ts"), col("kafka_timestamp"))
        )
        .groupBy(
            "vendor_id",
            col("store_and_fwd_flag").eqNullSafe("Y").alias("was_held"),
            band.otherwise("longer").alias("delay_band"),
        )
        .agg(
            count("*").alias("trip_count"),
            avg(delay).alias("avg_delay_s"),
            F.max(delay).alias("max_delay_s"),
        )
    )
