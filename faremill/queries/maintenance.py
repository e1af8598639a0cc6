"""Jobs that rewrite historical data without modifying the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faremill.functions.rules import AnomalyLimits
from faremill.plans import restatement
from faremill.plans.backfill import backfill_totals, backfill_trips
from faremill.plans.versions import write_version_history
from faremill.schemas import FIELD_NAMES
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path

REPROCESS_DATE_RANGE = (date(2023, 2, 20), date(2023, 2, 26))
NEW_LIMITS = AnomalyLimits(
    max_fare=250, max_distance=60, max_passengers=8, max_duration_min=240
)


def backfill_trips_by_day(
    spark: SparkSession,
    data_dir: str,
    reprocess_range: tuple[date, date] = REPROCESS_DATE_RANGE,
) -> DataFrame:
    """Backfill the topic's trips by pickup date, reprocess a date range and return daily totals."""
    data = DataFolder(spark, data_dir)
    messages = data.messages()
    zones = data.zones()
    table_path = scratch_path(spark, "backfill")
    backfill_trips(messages, zones, table_path)
    backfill_trips(messages, zones, table_path, reprocess_range)
    return backfill_totals(spark, table_path)


def dedupe_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated stored trips and return each trip's occurrence count."""
    trips = DataFolder(spark, data_dir).trips()
    return restatement.dedupe_trips(trips, scratch_path(spark, "distinct-trips"))


def upsert_trips_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new and corrected trips into stored trips; return each key's outcome."""
    data = DataFolder(spark, data_dir)
    out_path = scratch_path(spark, "merged-trips")
    return restatement.upsert_trips(
        data.trips(), data.messages(), data.zones(), out_path
    )


def refresh_stored_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored trips with the current zone lookup and return the names that changed."""
    data = DataFolder(spark, data_dir)
    out_path = scratch_path(spark, "restated-trips")
    return restatement.refresh_zone_names(data.trips(), data.zones(), out_path)


def reclassify_with_new_limits(
    spark: SparkSession, data_dir: str, limits: AnomalyLimits = NEW_LIMITS
) -> DataFrame:
    """Reclassify all stored rows using ``limits`` and return those whose classification changed."""
    data = DataFolder(spark, data_dir)
    out_paths = scratch_path(spark, "trips"), scratch_path(spark, "anomalies")
    return restatement.reclassify(
        data.trips(), data.anomalies(), data.zones(), limits, *out_paths
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip version history; return each version's validity period and changed fields."""
    data = DataFolder(spark, data_dir)
    out_path = scratch_path(spark, "versions")
    history = write_version_history(
        data.trips(), data.anomalies(), data.messages(), out_path
    )
    return history.drop(*(name for name in FIELD_NAMES if name != "total_amount"))
