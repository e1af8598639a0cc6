"""Standard CSV reports. Each job scans its input once and returns the rows it wrote."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from faremill.analytics.anomalies import count_anomaly_labels
from faremill.analytics.revenue import revenue_per_borough, trips_per_borough
from faremill.functions.rules import label_checks, rule_checks
from faremill.operators.zones import with_zone_names
from faremill.sources.csv_reports import write_csv_report
from faremill.sources.scratch import materialize
from faremill.sources.stores import read_anomalies, read_trips
from faremill.sources.tally import ObservedMetrics

log = logging.getLogger(__name__)


def report_trips(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Report the trips per pickup borough of the table in ``source``, busiest first."""
    return write_borough_report(
        trips_per_borough(read_trips(spark, source)), "trip_count", target
    )


def report_revenue(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Report the revenue per pickup borough of the table in ``source``, highest first."""
    report = revenue_per_borough(read_trips(spark, source))
    return write_borough_report(report, "total_revenue", target)


def write_borough_report(report: DataFrame, sort_col: str, target: str) -> DataFrame:
    """Write one row per borough, ordered by ``sort_col`` descending, and log the trip count."""
    # Every trip is counted under some borough, so the counts sum to the number of input rows.
    metrics = ObservedMetrics(trips=F.sum("trip_count"))
    written = write_csv_report(report, target, [desc(sort_col), "borough"], metrics)
    log.info("%d rows read for the report in %s", metrics["trips"], target)
    return written


def report_anomalies(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Report the anomalies in ``source`` by borough and label; log subtotals and the grand total.

    The stream stores anomalies without zone names, so those all fall under ``Unknown``.
    Use `report_anomalies_by_borough` to look up their boroughs.
    """
    counts = materialize(
        count_anomaly_labels(read_trips(spark, source), label_checks())
    )
    written = _write_anomaly_report(counts.drop("borough_rows"), target)
    rows_read = 0
    subtotals = counts.groupBy("borough", "borough_rows").sum("count")
    for borough, row_count, label_count in subtotals.orderBy(
        "borough"
    ).toLocalIterator():
        log.info("subtotal for %s: %d labels", borough, label_count)
        rows_read += row_count
    log.info("grand total: %d rows read for the report in %s", rows_read, target)
    return written


def report_anomalies_by_borough(
    spark: SparkSession, source: str, zones: DataFrame, target: str
) -> DataFrame:
    """Report anomalies by their actual pickup borough, labelled with the stream's anomaly rules.

    Unlike in `report_anomalies`, zero and negative durations count as too short.
    """
    anomalies = with_zone_names(read_anomalies(spark, source), zones, ends=["pu"])
    return _write_anomaly_report(count_anomaly_labels(anomalies, rule_checks()), target)


def _write_anomaly_report(counts: DataFrame, target: str) -> DataFrame:
    return write_csv_report(counts, target, ["borough", desc("count"), "anomaly_type"])
