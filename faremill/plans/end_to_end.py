"""End-to-end pipeline: ingest trip files to a topic, store the trips and write the reports."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faremill.plans.ingest import IngestCounts, ingest_files
from faremill.plans.reports import report_anomalies, report_revenue, report_trips
from faremill.sources.topics import Topic
from faremill.streaming.sorting import ANOMALIES, JOINED, route_trips
from faremill.streaming.workspace import Workspace


@dataclass(frozen=True)
class RunResult:
    """Ingest counts and the written reports, keyed by report name."""

    counts: IngestCounts
    reports: dict[str, DataFrame]

    def figures(self) -> DataFrame:
        """Return all three reports in long format: ``report, borough, measure, value``."""
        return reduce(
            DataFrame.union, (_unpivot_report(*item) for item in self.reports.items())
        )


def run_pipeline(
    spark: SparkSession,
    files: str | Sequence[str],
    topic: Topic,
    zones: DataFrame,
    base_path: str,
) -> RunResult:
    """Publish trip files, route the topic's new messages to ``base_path`` and refresh the reports.

    Reports are written to ``<base_path>/reports`` and cover all data stored so far.
    """
    counts = ingest_files(spark, files, topic)
    workspace = Workspace(base_path, trigger_seconds=None)
    route_trips(topic.read_stream(spark), zones, workspace)
    jobs = {
        "trips_per_borough": (report_trips, JOINED),
        "revenue_per_borough": (report_revenue, JOINED),
        "anomaly_counts": (report_anomalies, ANOMALIES),
    }
    reports = {
        name: job(
            spark, workspace.path(source), posixpath.join(base_path, "reports", name)
        )
        for name, (job, source) in jobs.items()
    }
    return RunResult(counts, reports)


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    if "anomaly_type" in report.columns:
        unpivoted = report.toDF("borough", "measure", "value")
    else:
        unpivoted = report.unpivot("borough", None, "measure", "value")
    value = col("value").cast("double")
    return unpivoted.select(lit(name).alias("report"), "borough", "measure", value)
