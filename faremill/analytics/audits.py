"""Data quality audits of the stored tables, for issues the ten anomaly rules don't cover."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from faremill.functions.numbers import or_zero, whole_cents
from faremill.functions.rules import DEFAULT_LIMITS, AnomalyLimits
from faremill.functions.times import parse_time_leniently, seconds_between
from faremill.operators.columns import with_computed_columns
from faremill.operators.trips import deduplicate_by_offset
from faremill.schemas import CHARGE_COLUMNS, ROUTE_COLUMNS

_MAX_VALID_AMOUNT = 1e9


def profile_table(table: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row count, null count and numeric min/max in a single scan.

    NaN values are excluded from the min and max.
    """
    profiles = array(*map(_profile_column, table.schema)).alias("profiles")
    return table.agg(profiles).select(
        lit(table_name).alias("table_name"), inline("profiles")
    )


def _profile_column(column: StructField) -> Column:
    min_value = max_value = lit(None).cast("double")
    if isinstance(column.dataType, NumericType):
        numeric_value = nanvl(col(column.name).cast("double"), lit(None))
        min_value = F.min(numeric_value)
        max_value = F.max(numeric_value)
    return struct(
        lit(column.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(column.name)).alias("null_count"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def unmatched_location_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find location ids missing from the zone lookup, with trip counts and first/last seen times."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("trips"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    location_id = col("location_id")
    endpoints = routes.withColumn(
        "location_id", explode(array_distinct(array(*ROUTE_COLUMNS)))
    )
    pickup_count, dropoff_count = (
        F.sum(when(location_id == col(name), col("trips")).otherwise(0))
        for name in ROUTE_COLUMNS
    )
    return (
        endpoints.join(zones, location_id == col("zone_location_id"), "anti")
        .groupBy(location_id)
        .agg(
            pickup_count.alias("pickup_count"),
            dropoff_count.alias("dropoff_count"),
            F.sum("trips").alias("trip_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def total_mismatches(trips: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Find trips whose total differs from the sum of their charges, compared in whole cents.

    Amounts that are NaN or exceed one billion in magnitude are invalid, so those trips are skipped.
    """

    def to_cents(name: str) -> Column:
        amount = or_zero(name)
        return when(F.abs(amount) <= _MAX_VALID_AMOUNT, whole_cents(amount))

    amounts = with_computed_columns(
        trips,
        charged_cents=reduce(add, map(to_cents, CHARGE_COLUMNS)),
        total_cents=to_cents("total_amount"),
    )
    difference = col("total_cents") - col("charged_cents")
    mismatches = amounts.filter(F.abs(difference) > tolerance_cents)
    return deduplicate_by_offset(
        mismatches,
        "vendor_id",
        "charged_cents",
        "total_cents",
        difference.alias("difference_cents"),
    )


def repair_times(trips: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS) -> DataFrame:
    """Reparse timestamps that the streaming job could not parse and validate the trip duration.

    These trips were classified as normal with a null duration. ``status`` is ``normal``,
    ``anomalous`` or, if a timestamp still cannot be parsed, ``unreadable``.
    """
    unparsed = trips.filter(isnull("pickup_ts") | isnull("dropoff_ts"))
    timestamp_cols = [
        coalesce(f"{prefix}_ts", parse_time_leniently(col(f"{prefix}_datetime"))).alias(
            f"{prefix}_ts"
        )
        for prefix in ("pickup", "dropoff")
    ]
    repaired = deduplicate_by_offset(unparsed, *timestamp_cols).withColumn(
        "trip_duration_min", seconds_between(col("pickup_ts"), col("dropoff_ts")) / 60
    )
    within_limits = col("trip_duration_min").between(
        limits.min_duration_min, limits.max_duration_min
    )
    status = (
        when(within_limits, "normal")
        .when(~within_limits, "anomalous")
        .otherwise("unreadable")
    )
    return repaired.withColumn("status", status)
