"""Per-vendor distribution drift, which row-level checks cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from faremill.functions.numbers import is_finite
from faremill.functions.times import arrival_date
from faremill.operators.ordering import value_distribution, with_running_totals
from faremill.sources.scratch import materialize

MEASURES = (
    "fare_amount",
    "trip_distance",
    "passenger_count",
    "tip_amount",
    "total_amount",
    "trip_duration_min",
)
_SERIES_KEYS = ["vendor_id", "measure"]


def measure_drift(history: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from history per vendor, day and measure.

    Non-finite values are ignored, and the distance is null for a vendor with no history. The
    largest CDF difference occurs at or just below one of the day's values, so the historical CDF
    is computed once and looked up at those values instead of being merged with every day.
    """
    daily_keys = ["vendor_id", "arrival_date", "measure"]
    new_measures = materialize(new_trips.select("vendor_id", arrival_date(), *MEASURES))
    daily_cdf = materialize(
        value_distribution(
            _unpivot_measures(new_measures, "arrival_date"), daily_keys, "value"
        )
    )

    lookup_points = daily_cdf.select(*_SERIES_KEYS, "value", lit(0).alias("past"))
    history_cdf = (
        _unpivot_measures(history).withColumn("past", lit(1)).unionByName(lookup_points)
    )
    history_cdf = history_cdf.groupBy(*_SERIES_KEYS, "value").agg(
        F.sum("past").alias("past")
    )
    history_cdf = with_running_totals(
        history_cdf, _SERIES_KEYS, ["value"], past=col("past")
    )

    day_cumsum = col("running_total")
    history_cumsum = col("running_past")
    cdf_diffs = [
        F.abs(day_rank / col("group_total") - try_divide(history_rank, "group_past"))
        for day_rank, history_rank in [
            (day_cumsum, history_cumsum),
            (day_cumsum - col("frequency"), history_cumsum - col("past")),
        ]
    ]
    return (
        daily_cdf.join(history_cdf, [*_SERIES_KEYS, "value"])
        .groupBy(*daily_keys)
        .agg(
            F.max("group_total").alias("day_count"),
            F.max("group_past").alias("history_count"),
            F.max(greatest(*cdf_diffs)).alias("ks_distance"),
        )
    )


def _unpivot_measures(trips: DataFrame, *id_cols: str) -> DataFrame:
    wide = trips.select(
        "vendor_id", *id_cols, *(col(name).cast("double") for name in MEASURES)
    )
    return wide.unpivot(["vendor_id", *id_cols], None, "measure", "value").filter(
        is_finite("value")
    )
