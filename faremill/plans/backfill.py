"""Batch backfill of the joined trips table from a topic, partitioned by pickup date."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import DateType, StructField, StructType

from faremill.functions.text import empty_to_null
from faremill.functions.times import pickup_date
from faremill.operators.trips import extract_normal_trips
from faremill.operators.zones import with_zone_names
from faremill.schemas import STORED_SCHEMA

_SCHEMA = StructType([*STORED_SCHEMA, StructField("pickup_date", DateType())])


def backfill_trips(
    messages: DataFrame,
    zones: DataFrame,
    table: str,
    date_range: tuple[date, date] | None = None,
) -> None:
    """Write the normal trips in ``messages``, with zone names, partitioned by pickup date.

    ``date_range`` restricts the run to an inclusive range. Only partitions that receive trips
    are overwritten; all others are left untouched. All messages are scanned even with a range,
    because a trip can arrive any time after its pickup.
    """
    if date_range:
        trips = extract_normal_trips(messages.filter(_may_contain_dates(*date_range)))
        trips = trips.filter(pickup_date().between(*date_range))
    else:
        trips = extract_normal_trips(messages)
    trips = with_zone_names(trips, zones).select("*", pickup_date())
    # Rebalance to write small partitions as few files and split skewed ones across many tasks.
    writer = trips.hint("rebalance", "pickup_date").write.partitionBy("pickup_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table)


def backfill_totals(spark: SparkSession, table: str) -> DataFrame:
    """Compute control totals for each pickup date of a backfilled table."""
    trips = spark.read.schema(_SCHEMA).parquet(table)
    return trips.groupBy("pickup_date").agg(
        count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        count_if(empty_to_null("pu_borough").isNull()).alias("unlocated_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _may_contain_dates(start_date: date, end_date: date) -> Column:
    """Match payloads that contain a date in the range, or an escape sequence that could encode one.

    This prefilter is much cheaper than decoding and eliminates most messages of a large topic.
    """
    days = (
        start_date + timedelta(days=i) for i in range((end_date - start_date).days + 1)
    )
    text = col("payload").cast("string")
    condition = text.contains("\\")
    for year, days_in_year in groupby(days, key=lambda day: f"/{day.year:04d} "):
        # A regex with a literal prefix scans faster, so match the year and then use a lookbehind.
        day_pattern = "|".join(f"{day.month}/0?{day.day}" for day in days_in_year)
        condition |= text.rlike(f"{year}(?<=(?:{day_pattern}){year})")
    return condition
