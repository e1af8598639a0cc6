"""Data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.analytics import audits, refunds, routes
from faremill.sources.data_folder import DataFolder
from faremill.sources.stores import read_with_inferred_schema


def stored_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row counts, null counts and value ranges for every column of both stored tables."""
    data = DataFolder(spark, data_dir)
    trips_profile, anomalies_profile = (
        audits.profile_table(read_with_inferred_schema(spark, data.path(name)), name)
        for name in ("stored_trips", "stored_anomalies")
    )
    return trips_profile.union(anomalies_profile)


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location IDs in either stored table that are missing from the zone lookup."""
    data = DataFolder(spark, data_dir)
    return audits.unmatched_location_ids(data.trips_and_anomalies(), data.zones())


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored trips whose total does not equal the sum of their charges."""
    return audits.total_mismatches(DataFolder(spark, data_dir).trips())


def repair_unreadable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invalid timestamps with fallback formats and check if their trips are still normal."""
    return audits.repair_times(DataFolder(spark, data_dir).trips())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fares that are within the fixed limits but are outliers for their route."""
    return routes.fare_outliers(DataFolder(spark, data_dir).trips())


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored refund to the stored trip it reverses."""
    data = DataFolder(spark, data_dir)
    return refunds.refund_pairs(data.trips(), data.anomalies())
