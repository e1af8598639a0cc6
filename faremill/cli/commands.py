"""CLI command handlers. The first line of each function's docstring is its help text."""

from __future__ import annotations

import posixpath
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from faremill.functions.rules import AnomalyLimits
from faremill.plans import backfill as backfills
from faremill.plans import compaction, end_to_end, reports, restatement, versions
from faremill.plans import ingest as ingests
from faremill.plans.ordered_ingest import ingest_in_order
from faremill.plans.recovery import recover_messages
from faremill.plans.repartitioning import partition_by_trip
from faremill.plans.revenue_ledger import RevenueLedger
from faremill.queries.catalog import get_named_queries
from faremill.sources.stores import read_anomalies, read_trips
from faremill.sources.topics import FolderTopic
from faremill.sources.trip_files import with_layouts, number_lines, read_text
from faremill.sources.zones import read_zone_csv
from faremill.streaming import backlog, monitors, oddities, refunds, resends, sorting
from faremill.streaming.ingest import ingest_arriving_files
from faremill.streaming.workspace import Workspace

_MAX_DISPLAY_ROWS = 100


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid lines of trip files as JSON messages."""
    ingests.ingest_files(spark, args.files, args.topic)


def ingest_ordered(spark: SparkSession, args: Namespace) -> None:
    """Append trip files to a folder topic in line order, reporting progress."""
    ingest_in_order(
        _read_numbered_lines(spark, args), FolderTopic(args.topic), args.progress
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Publish only the valid lines that are not yet in the topic."""
    ingests.resume_ingest(
        _read_numbered_lines(spark, args), args.topic.read(spark), args.topic
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the lines that ingest rejects, each with its rejection reason."""
    ingests.quarantine_lines(_read_numbered_lines(spark, args), args.target)


def republish(spark: SparkSession, args: Namespace) -> None:
    """Republish stored trips or anomalies as messages."""
    ingests.republish(read_trips(spark, args.source), args.topic)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Repair messages dropped only for formatting errors and publish them to a second topic."""
    recover_messages(args.topic.read(spark), args.publish_to, args.target)


def partition_topic(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the topic, partitioned by trip key."""
    partition_by_trip(args.topic.read(spark), args.target, args.partitions)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and publish each new trip file."""
    ingest_arriving_files(spark, args.inbox, args.topic, _workspace_from_args(args))


def sort(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the clean, joined and anomalies folders."""
    messages = args.topic.read_stream(spark)
    zones = read_zone_csv(spark, args.zones)
    sorting.route_trips(
        messages,
        zones,
        _workspace_from_args(args),
        _limits_from_args(args),
        args.by_date,
    )


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Process a folder topic's backlog in bounded batches, logging each batch."""
    zones = read_zone_csv(spark, args.zones)
    workspace = Workspace(args.base, trigger_seconds=None)
    backlog.process_backlog(
        FolderTopic(args.topic), zones, workspace, args.offsets, args.batches
    )


def keep_dead_letters(spark: SparkSession, args: Namespace) -> None:
    """Stream the messages dropped during cleaning into a dead-letter folder."""
    sorting.write_dead_letters(
        args.topic.read_stream(spark), _workspace_from_args(args)
    )


def keep_unusual(spark: SparkSession, args: Namespace) -> None:
    """Stream non-anomalous trips that are rare in a historical table into a folder."""
    history = read_trips(spark, args.source)
    oddities.write_unusual_trips(
        args.topic.read_stream(spark), history, _workspace_from_args(args)
    )


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Stream deduplicated trips into a folder."""
    resends.deduplicate_trip_stream(
        args.topic.read_stream(spark), _workspace_from_args(args)
    )


def match_refunds(spark: SparkSession, args: Namespace) -> None:
    """Stream refunds, joined to their original trips, into a folder."""
    refunds.match_refunds(args.topic.read_stream(spark), _workspace_from_args(args))


def track_revenue(spark: SparkSession, args: Namespace) -> None:
    """Maintain running revenue totals per borough as messages arrive."""
    zones = read_zone_csv(spark, args.zones)
    monitors.track_revenue(
        args.topic.read_stream(spark), zones, _workspace_from_args(args)
    )


def track_hourly_trips(spark: SparkSession, args: Namespace) -> None:
    """Maintain running trip counts per borough and pickup hour."""
    zones = read_zone_csv(spark, args.zones)
    monitors.track_hourly_trips(
        args.topic.read_stream(spark), zones, _workspace_from_args(args)
    )


def track_anomaly_rates(spark: SparkSession, args: Namespace) -> None:
    """Track each vendor's anomaly rate over sliding windows, with alerts."""
    monitors.track_anomaly_rates(
        args.topic.read_stream(spark), _workspace_from_args(args)
    )


def track_feed_sessions(spark: SparkSession, args: Namespace) -> None:
    """Track sessions of continuous activity in each vendor's feed."""
    monitors.track_feed_sessions(
        args.topic.read_stream(spark), _workspace_from_args(args)
    )


def report_trips(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of trips per pickup borough."""
    _show(reports.report_trips(spark, args.source, args.target))


def report_revenue(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of revenue per pickup borough."""
    _show(reports.report_revenue(spark, args.source, args.target))


def report_anomalies(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of anomalies per label."""
    _show(reports.report_anomalies(spark, args.source, args.target))


def report_anomalies_by_borough(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of anomalies per pickup borough (from the zone lookup) and label."""
    zones = read_zone_csv(spark, args.zones)
    _show(reports.report_anomalies_by_borough(spark, args.source, zones, args.target))


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Ingest trip files, route the new messages and refresh the three reports."""
    zones = read_zone_csv(spark, args.zones)
    result = end_to_end.run_pipeline(spark, args.files, args.topic, zones, args.base)
    for report in result.reports.values():
        _show(report)


def open_ledger(spark: SparkSession, args: Namespace) -> None:
    """Save the revenue totals of stored trips, for update-revenue to add to."""
    RevenueLedger(spark, args.ledger).add_history(read_trips(spark, args.source))


def update_revenue(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a ledger from the topic and write its revenue report."""
    ledger = RevenueLedger(spark, args.ledger)
    ledger.add_messages(args.topic.read(spark), read_zone_csv(spark, args.zones))
    _show(ledger.write_report(args.target))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the joined trips from the whole topic, partitioned by pickup date."""
    zones = read_zone_csv(spark, args.zones)
    backfills.backfill_trips(args.topic.read(spark), zones, args.target, args.dates)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a table, with a few large files per arrival date."""
    compaction.compact_trips(spark, args.source, args.target, args.file_mib * 2**20)


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Copy a table, removing duplicates caused by retries and replays."""
    restatement.dedupe_trips(read_trips(spark, args.source), args.target)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Copy a table, upserting new and corrected trips from the topic."""
    trips = read_trips(spark, args.source)
    zones = read_zone_csv(spark, args.zones)
    restatement.upsert_trips(trips, args.topic.read(spark), zones, args.target)


def refresh_zones(spark: SparkSession, args: Namespace) -> None:
    """Copy a table, refreshing borough and zone names from the zone lookup."""
    trips = read_trips(spark, args.source)
    zones = read_zone_csv(spark, args.zones)
    restatement.refresh_zone_names(trips, zones, args.target)


def reclassify(spark: SparkSession, args: Namespace) -> None:
    """Reclassify stored trips and anomalies using new anomaly limits."""
    stored_dfs = read_trips(spark, args.source), read_anomalies(spark, args.anomalies)
    target_paths = (
        posixpath.join(args.target, name)
        for name in (sorting.JOINED, sorting.ANOMALIES)
    )
    restatement.reclassify(
        *stored_dfs,
        read_zone_csv(spark, args.zones),
        _limits_from_args(args),
        *target_paths,
    )


def version_history(spark: SparkSession, args: Namespace) -> None:
    """Write the version history of stored and incoming trips, with each version's changes."""
    stored_dfs = read_trips(spark, args.source), read_anomalies(spark, args.anomalies)
    versions.write_version_history(*stored_dfs, args.topic.read(spark), args.target)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = get_named_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def _read_numbered_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_layouts(number_lines(read_text(spark, args.files)))


def _workspace_from_args(args: Namespace) -> Workspace:
    return Workspace(args.base, None if args.once else args.trigger_seconds)


def _limits_from_args(args: Namespace) -> AnomalyLimits:
    return AnomalyLimits(
        *(getattr(args, field.name) for field in fields(AnomalyLimits))
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
