"""Reports on stored anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.analytics import anomalies
from faremill.functions.rules import label_checks
from faremill.operators.zones import with_zone_names
from faremill.plans.reports import report_anomalies, report_anomalies_by_borough
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of anomaly counts per label."""
    input_path = DataFolder(spark, data_dir).path("stored_anomalies")
    return report_anomalies(spark, input_path, scratch_path(spark, "anomaly-report"))


def anomaly_counts_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of anomalies per actual pickup borough and violated rule."""
    data = DataFolder(spark, data_dir)
    out_path = scratch_path(spark, "anomaly-report")
    return report_anomalies_by_borough(
        spark, data.path("stored_anomalies"), data.zones(), out_path
    )


def anomaly_report_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label counts per borough in display order, with trip subtotals and a grand total."""
    data = DataFolder(spark, data_dir)
    enriched_df = with_zone_names(data.anomalies(), data.zones(), ends=["pu"])
    return anomalies.add_label_totals(
        anomalies.count_anomaly_labels(enriched_df, label_checks())
    )


def anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each label that applies to each stored anomaly."""
    return anomalies.explode_anomaly_labels(DataFolder(spark, data_dir).anomalies())


def anomaly_label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label co-occurrence to help identify common causes and redundant rules."""
    return anomalies.label_overlap(DataFolder(spark, data_dir).anomalies())


def anomaly_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored row count and revenue that tighter or looser upper limits would flag."""
    return anomalies.limit_sensitivity(
        DataFolder(spark, data_dir).trips_and_anomalies()
    )


def anomaly_rate_by_vendor_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily anomaly rate with the rate across all vendors."""
    data = DataFolder(spark, data_dir)
    return anomalies.anomaly_rate_by_vendor_day(data.trips(), data.anomalies())


def anomaly_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten anomalies per day and label, ranked by amount at risk."""
    data = DataFolder(spark, data_dir)
    return anomalies.review_queue(data.anomalies(), data.zones())


def anomaly_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return an unbiased audit sample of 50 anomalies per vendor and label."""
    return anomalies.review_sample(DataFolder(spark, data_dir).anomalies(), seed=seed)
