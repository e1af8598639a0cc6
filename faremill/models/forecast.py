"""Forecast hourly pickups per borough for the next week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from faremill.functions.times import add_hours, hour_start, start_of_day
from faremill.operators.zones import with_pickup_borough
from faremill.sources.scratch import materialize

_HOURS_PER_WEEK = 168

# Strength of the citywide weekly prior, as an equivalent number of trips per borough and hour.
_PRIOR_TRIPS = 50


def forecast_demand(
    trips: DataFrame, zones: DataFrame, cutoff: date, half_life_weeks: float = 8
) -> DataFrame:
    """Return forecast and actual pickups for the 168 hours starting at ``cutoff``.

    The forecast is the borough's weighted mean for that hour of the week over all earlier pickups,
    with day weights decaying exponentially with a half-life of ``half_life_weeks``. Estimates based
    on few trips are shrunk toward a prior: the citywide mean for that hour of the week, multiplied
    by the borough's share at that hour of the day.
    """
    pickups = with_pickup_borough(trips.filter(isnotnull("pickup_ts")), zones)
    grouped = pickups.groupBy(
        "borough", hour_start(col("pickup_ts")).alias("hour_start")
    )
    hourly = materialize(grouped.agg(count("*").alias("trips")))
    hourly = hourly.withColumn("day", to_date("hour_start"))
    day_weights = materialize(
        _day_weights(hourly.filter(col("day") < cutoff), 7 * half_life_weeks)
    )
    weekday_weights = day_weights.groupBy(weekday("day").alias("weekday")).agg(
        F.sum("weight").alias("seen")
    )
    grid = _build_forecast_grid(hourly.join(day_weights, "day", "left"), cutoff)
    grid = grid.join(weekday_weights, weekday("hour_start") == col("weekday"), "left")

    def sum_past_trips(*keys: Column | str) -> Column:
        return F.sum("past_trips").over(Window.partitionBy(*keys))

    observed_days = zeroifnull("seen")
    hour_of_day = hour("hour_start")
    all_days_mean = try_divide(
        sum_past_trips(hour_of_day), day_weights.agg(F.sum("weight")).scalar()
    )
    # If a weekday's total weight is below one full day, impute the rest with the mean of all days.
    imputed_days = greatest(1 - observed_days, lit(0))
    city_mean = (sum_past_trips("hour_start") + imputed_days * all_days_mean) / (
        observed_days + imputed_days
    )
    prior_mean = city_mean * try_divide(
        sum_past_trips("borough", hour_of_day), sum_past_trips(hour_of_day)
    )
    # The posterior mean of a Poisson rate under a gamma prior centred on prior_mean.
    forecast = (
        prior_mean
        * (col("past_trips") + _PRIOR_TRIPS)
        / (prior_mean * observed_days + _PRIOR_TRIPS)
    )
    return grid.select(
        "borough",
        "hour_start",
        "actual_trips",
        zeroifnull(forecast).alias("forecast_trips"),
    )


def _day_weights(history: DataFrame, half_life_days: float) -> DataFrame:
    """Compute the ``weight`` of each ``day`` that has pickups.

    A day with under half the typical trip count suggests an outage or an incorrect meter clock, and
    is downweighted according to its shortfall. Age is measured from the last complete day, so a
    pause in the feed does not decay the weights.
    """
    days = materialize(
        history.groupBy("day").agg(F.sum("trips").cast("double").alias("trips"))
    )
    trips = col("trips")
    typical_trips = days.agg(F.sum(trips * trips) / F.sum(trips)).scalar()
    days = days.withColumn("fullness", least(2 * trips / typical_trips, lit(1)))
    last_complete_day = days.filter(col("fullness") == 1).agg(F.max("day")).scalar()
    age = greatest(datediff(last_complete_day, "day"), lit(0))
    weight = col("fullness") ** 2 * 0.5 ** (age / half_life_days)
    return days.select("day", weight.alias("weight"))


def _build_forecast_grid(hourly: DataFrame, cutoff: date) -> DataFrame:
    """Build 168 hourly rows per known borough, with actual and weighted historical trip counts."""
    hours_after_cutoff = datediff("day", lit(cutoff)) * 24 + hour("hour_start")
    counts = hourly.groupBy(
        "borough", pmod(hours_after_cutoff, _HOURS_PER_WEEK).alias("slot")
    ).agg(
        F.sum(col("weight") * col("trips")).alias("past_trips"),
        F.sum(
            when(hours_after_cutoff.between(0, _HOURS_PER_WEEK - 1), col("trips"))
        ).alias("actual_trips"),
    )
    boroughs = hourly.filter(col("day") < cutoff).select("borough").distinct()
    slots = boroughs.withColumn(
        "slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    )
    grid = slots.join(counts, ["borough", "slot"], "left").fillna(0)
    return grid.withColumn("hour_start", add_hours(start_of_day(cutoff), col("slot")))
