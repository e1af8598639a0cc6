"""Trip count, revenue and tip reports by borough and zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    get,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from faremill.functions.numbers import integer_divide, or_zero, round_money
from faremill.functions.text import or_unknown
from faremill.functions.times import pickup_date
from faremill.operators.ordering import quantile, value_at, value_distribution
from faremill.operators.zones import join_zone_lookup

# Maps each sum column in the revenue report to its source column.
_SUM_COLUMNS = {
    "total_revenue": "total_amount",
    "total_fares": "fare_amount",
    "total_tips": "tip_amount",
}


def pickup_borough_or_unknown() -> Column:
    """Return the trip's stored pickup borough as ``borough``, defaulting to ``Unknown``."""
    return or_unknown("pu_borough").alias("borough")


def trips_per_borough(trips: DataFrame) -> DataFrame:
    """Count trips per pickup borough."""
    return trips.groupBy(pickup_borough_or_unknown()).agg(
        count("*").alias("trip_count")
    )


def revenue_totals(trips: DataFrame) -> DataFrame:
    """Compute unrounded sums and the trip count per pickup borough."""
    sums = [
        F.sum(or_zero(source_col)).alias(name)
        for name, source_col in _SUM_COLUMNS.items()
    ]
    return trips.groupBy(pickup_borough_or_unknown()).agg(
        *sums, count("*").alias("trip_count")
    )


def merge_revenue_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `revenue_totals` aggregates into one row per borough."""
    sums = [F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "trip_count")]
    return totals.groupBy("borough").agg(*sums)


def format_revenue_report(totals: DataFrame) -> DataFrame:
    """Round `revenue_totals` to cents and add the per-trip average of the unrounded revenue."""
    avg_revenue = col("total_revenue") / col("trip_count")
    return totals.select(
        "borough",
        *(round_money(col(name)).alias(name) for name in _SUM_COLUMNS),
        "trip_count",
        round_money(avg_revenue).alias("avg_revenue_per_trip"),
    )


def revenue_per_borough(trips: DataFrame) -> DataFrame:
    """Compute revenue, fares, tips, trip count and revenue per trip for each pickup borough."""
    return format_revenue_report(revenue_totals(trips))


def revenue_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute revenue per pickup zone, rolled up to service zone, borough and city.

    Trips are pre-aggregated by zone, so the lookup join and the rollup process one row per zone.
    """
    per_zone = trips.groupBy(col("pu_location_id").alias("location_id")).agg(
        count("*").alias("trip_count"),
        F.sum(or_zero("total_amount")).alias("total_revenue"),
        F.sum(or_zero("tip_amount")).alias("total_tips"),
    )
    measures = per_zone.columns[1:]
    enriched = join_zone_lookup(
        per_zone, zones, "location_id", borough="borough", service_zone="service_zone"
    )
    enriched = enriched.withColumns(
        {name: or_unknown(name) for name in ("borough", "service_zone")}
    )
    rollup_cols = ("borough", "service_zone", "location_id")
    row_kinds = lit(["zone", "service_zone", "borough", "city"])
    rolled_up = enriched.rollup(*rollup_cols).agg(
        get(row_kinds, bit_count(grouping_id())).alias("row_kind"),
        *(F.sum(name).alias(name) for name in measures),
    )
    return rolled_up.select("row_kind", *rollup_cols, *measures)


def daily_revenue_trend(trips: DataFrame) -> DataFrame:
    """Compute daily revenue per borough, its 7-day moving average and its week-over-week ratio.

    The window frames span calendar days rather than rows, so a day without trips counts as 0.
    """
    daily = (
        trips.filter(isnotnull("pickup_ts"))
        .groupBy(pickup_borough_or_unknown(), pickup_date())
        .agg(count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
    )
    date_window = Window.partitionBy("borough").orderBy(unix_date("pickup_date"))
    revenue_sum = F.sum("revenue")
    return daily.withColumns(
        {
            "avg_revenue_7d": revenue_sum.over(date_window.rangeBetween(-6, 0)) / 7,
            "week_ratio": try_divide(
                "revenue", revenue_sum.over(date_window.rangeBetween(-7, -7))
            ),
        }
    )


def tipping_by_borough_payment(trips: DataFrame) -> DataFrame:
    """Compute tip counts and the mean and exact median tip percentage by borough and payment type.

    A null tip is treated as unknown, not as zero.
    """
    keys = ("borough", "payment_type")
    tips = trips.select(pickup_borough_or_unknown(), "payment_type", "tip_pct")
    tip_pct = col("value")
    frequency = col("frequency")
    non_null_count = col("group_total")
    upper_median = value_at(integer_divide(non_null_count, 2) + 1)
    return (
        value_distribution(tips, keys, "tip_pct")
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("trip_count"),
            F.max(non_null_count).alias("known_count"),
            F.sum(when(tip_pct > 0, frequency).otherwise(0)).alias("tipped_count"),
            try_divide(F.sum(tip_pct * frequency), F.max(non_null_count)).alias(
                "avg_tip_pct"
            ),
            ((quantile(50) + upper_median) / 2).alias("median_tip_pct"),
        )
    )
