"""Origin-destination reports on trip volume, duration and fares, by zone and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from faremill.functions.numbers import is_finite
from faremill.functions.text import or_unknown
from faremill.operators.ordering import quantile, value_distribution
from faremill.operators.trips import deduplicate_by_offset
from faremill.operators.zones import with_pickup_borough, with_zone_names
from faremill.schemas import ROUTE_COLUMNS
from faremill.sources.scratch import materialize_lookup, materialize


def borough_flow_matrix(trips: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean distance and duration, and origin share per borough pair."""
    borough_cols = [
        or_unknown(name).alias(name) for name in ("pu_borough", "do_borough")
    ]
    flows = trips.groupBy(*borough_cols).agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        avg("trip_distance").alias("avg_distance"),
        avg("trip_duration_min").alias("avg_duration_min"),
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy("pu_borough"))
    return flows.withColumn("origin_share", col("trip_count") / origin_total)


def top_routes_per_borough(
    trips: DataFrame, zones: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top ``size`` routes by trip count per pickup borough, with current zone names."""
    routes = trips.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("trip_count"), F.sum("total_amount").alias("total_revenue")
    )
    rank_window = Window.partitionBy("borough").orderBy(
        desc("trip_count"), *ROUTE_COLUMNS
    )
    ranked = with_pickup_borough(routes, zones).withColumn(
        "route_rank", row_number().over(rank_window)
    )
    return with_zone_names(ranked.filter(col("route_rank") <= size), zones).select(
        "borough",
        "route_rank",
        *ROUTE_COLUMNS,
        "pu_zone",
        "do_zone",
        "trip_count",
        "total_revenue",
    )


def busiest_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Callers may treat ``trip_estimate`` as approximate, but it is the exact count. Route
    cardinality is low enough that exact per-task counters are no larger than a sketch.
    """
    routes = materialize(
        trips.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("trip_estimate"))
    )
    total_trips = routes.agg(F.sum("trip_estimate")).scalar()
    return routes.withColumn("total_trips", total_trips).filter(
        col("trip_estimate") >= col("total_trips") * min_share
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact 50th, 90th and 99th percentiles of trip duration per route."""
    trips_with_duration = trips.filter(is_finite("trip_duration_min"))
    return (
        value_distribution(trips_with_duration, ROUTE_COLUMNS, "trip_duration_min")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.max("group_total").alias("trip_count"),
            *(
                quantile(percentile).alias(f"p{percentile}_min")
                for percentile in (50, 90, 99)
            ),
        )
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 5, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find trips whose fare is more than ``iqr_multiplier`` IQRs outside the route's quartiles.

    Routes with fewer than ``min_trips`` trips are skipped because they have no reliable baseline.
    """
    fares = trips.filter(is_finite("fare_amount")).select(
        "msg_offset", *ROUTE_COLUMNS, "fare_amount"
    )
    quartiles = (
        value_distribution(fares.distinct(), ROUTE_COLUMNS, "fare_amount")
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.max("group_total").alias("route_trips"),
            quantile(25).alias("q1"),
            quantile(75).alias("q3"),
        )
        .filter(col("route_trips") >= min_trips)
    )
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    direction = when(fare > q3 + margin, "high").when(fare < q1 - margin, "low")
    outliers = fares.join(materialize_lookup(quartiles), list(ROUTE_COLUMNS)).filter(
        direction.isNotNull()
    )
    return deduplicate_by_offset(
        outliers,
        *ROUTE_COLUMNS,
        "fare_amount",
        "route_trips",
        q1,
        q3,
        direction.alias("direction"),
    )
