"""Approximate aggregations that scan once and shuffle mergeable sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
    trunc,
    xxhash64,
)

from faremill.analytics.revenue import pickup_borough_or_unknown
from faremill.functions.numbers import is_finite
from faremill.functions.times import pickup_date
from faremill.schemas import ROUTE_COLUMNS

MEASURES = ("fare_amount", "trip_distance", "trip_duration_min", "tip_pct")

# Each group's sketches are pre-merged in this many buckets, so no single task merges them all.
_NUM_BUCKETS = 1024


def measure_quantiles(
    trips: DataFrame,
    per_milles: Sequence[int] = (10, 500, 900, 990, 999),
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate per-vendor quantiles of the finite fares, distances, durations and tip percentages.

    Each estimate is an observed value from a KLL sketch. With 99% confidence, its normalized rank
    error is at most ``3 / accuracy``.
    """
    values = trips.select(
        "vendor_id",
        _partition_bucket(),
        *(col(name).cast("double") for name in MEASURES),
    )
    values = values.unpivot(["vendor_id", "lot"], None, "measure", "value")
    buckets = values.filter(is_finite("value")).groupBy("vendor_id", "measure", "lot")
    buckets = buckets.agg(
        count("*").alias("value_count"),
        kll_sketch_agg_double("value", accuracy).alias("sketch"),
    )
    probabilities = lit([per_mille / 1000 for per_mille in per_milles])
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", accuracy), probabilities
    )
    merged = buckets.groupBy("vendor_id", "measure").agg(
        F.sum("value_count").alias("value_count"),
        map_from_arrays(lit(list(per_milles)), estimates).alias("points"),
    )
    return merged.select("*", explode("points").alias("per_mille", "estimate")).select(
        "vendor_id", "measure", "per_mille", "value_count", "estimate"
    )


def distinct_routes(trips: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct routes per pickup borough by day, by week and overall.

    Builds one HyperLogLog sketch per borough and day, then merges them for longer periods.
    The default precision has a standard error of 0.8%.
    """
    daily = (
        trips.filter(isnotnull("pickup_ts"))
        .select("*", _partition_bucket())
        .groupBy(pickup_borough_or_unknown(), pickup_date(), "lot")
        .agg(
            count("*").alias("trip_count"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), precision_bits).alias("routes"),
        )
        .groupBy("borough", "pickup_date")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_union_agg("routes").alias("routes"),
        )
    )
    period_starts = array("pickup_date", trunc("pickup_date", "week"), lit(None))
    periods = map_from_arrays(lit(["day", "week", "all"]), period_starts)
    return (
        daily.select("*", explode(periods).alias("period", "start"))
        .groupBy("borough", "period", "start")
        .agg(
            coalesce("start", F.min("pickup_date")).alias("period_start"),
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("route_estimate"),
        )
        .drop("start")
    )


def _partition_bucket() -> Column:
    return (spark_partition_id() % _NUM_BUCKETS).alias("lot")
