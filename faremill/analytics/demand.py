"""Taxi demand reports by time and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    to_date,
    weekday,
    when,
)

from faremill.analytics.revenue import pickup_borough_or_unknown
from faremill.functions.numbers import is_finite
from faremill.functions.times import hour_start
from faremill.operators.ordering import with_running_total
from faremill.operators.trips import deduplicate_by_offset


def explode_trip_endpoints(**columns: tuple[str, str]) -> Column:
    """Explode each trip into a pickup row and a dropoff row, distinguished by ``is_pickup``.

    Each keyword argument maps an output column to its (pickup, dropoff) source columns.
    """
    endpoints = [
        struct(
            lit(i == 0).alias("is_pickup"),
            *(col(source_cols[i]).alias(name) for name, source_cols in columns.items()),
        )
        for i in range(2)
    ]
    return inline(array(*endpoints))


def endpoint_count_aggs() -> list[Column]:
    """Return ``pickup_count`` and ``dropoff_count`` aggregates for `explode_trip_endpoints` rows."""
    return [
        count_if("is_pickup").alias("pickup_count"),
        count_if(~col("is_pickup")).alias("dropoff_count"),
    ]


def demand_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, mean fare and speed by borough, weekday (1 = Monday) and hour."""
    duration = col("trip_duration_min")
    has_duration = is_finite(duration) & (duration > 0)
    miles = F.sum(when(has_duration, col("trip_distance")))
    minutes = F.sum(when(has_duration, duration))
    return (
        trips.filter(isnotnull("pickup_ts"))
        .groupBy(
            pickup_borough_or_unknown(),
            (weekday("pickup_ts") + 1).alias("weekday"),
            hour("pickup_ts").alias("pickup_hour"),
        )
        .agg(
            count("*").alias("trip_count"),
            F.sum("passenger_count").alias("passengers"),
            avg("fare_amount").alias("avg_fare"),
            (60 * miles / minutes).alias("speed_mph"),
        )
    )


def net_flow_by_hour(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and hour, with a daily running total."""
    endpoints = trips.select(
        explode_trip_endpoints(
            location_id=("pu_location_id", "do_location_id"),
            at=("pickup_ts", "dropoff_ts"),
        )
    )
    hourly = (
        endpoints.filter(isnotnull("at"))
        .groupBy("location_id", hour_start(col("at")).alias("hour_start"))
        .agg(*endpoint_count_aggs())
        .withColumn("net_inflow", col("dropoff_count") - col("pickup_count"))
    )
    day_window = Window.partitionBy("location_id", to_date("hour_start")).orderBy(
        "hour_start"
    )
    return hourly.withColumn("running_net", F.sum("net_inflow").over(day_window))


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Find each borough's daily peak of concurrent trips and the time it is first reached.

    Uses a sweep line: each pickup counts as +1 and each dropoff as -1. The deltas are summed
    per timestamp and then accumulated in time order.
    """
    intervals = trips.filter(col("dropoff_ts") > col("pickup_ts"))
    intervals = deduplicate_by_offset(
        intervals, pickup_borough_or_unknown(), "pickup_ts", "dropoff_ts"
    )
    endpoints = intervals.select(
        "borough", explode_trip_endpoints(at=("pickup_ts", "dropoff_ts"))
    )
    event_counts = endpoints.groupBy("borough", "at").agg(*endpoint_count_aggs())
    delta = col("pickup_count") - col("dropoff_count")
    concurrency = with_running_total(event_counts, ["borough"], ["at"], delta)
    return (
        concurrency.filter(col("pickup_count") > 0)
        .groupBy("borough", to_date("at").alias("pickup_date"))
        .agg(
            F.sum("pickup_count").alias("trip_count"),
            F.max("running_total").alias("peak_trips"),
            min_by("at", struct(-col("running_total"), "at")).alias("peak_at"),
        )
    )
