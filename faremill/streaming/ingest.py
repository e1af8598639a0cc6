"""Publish trip files to a topic as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from faremill.operators.trips import with_trip_fields
from faremill.plans.ingest import IngestCounts, ingest_files
from faremill.schemas import PUBLISHED_SCHEMA
from faremill.sources.scratch import scratch_scope
from faremill.sources.topics import Topic
from faremill.sources.trip_files import get_batch_paths, watch_files
from faremill.streaming.workspace import Workspace

INGEST = "ingest"


def ingest_arriving_files(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    workspace: Workspace,
    files_per_batch: int = 1000,
) -> IngestCounts:
    """Publish each new file in ``folder`` once, and return the counts for this run.

    Files must arrive atomically, for example by a rename. The checkpoint tracks processed
    files. Replaying a batch after a crash is idempotent for a folder topic, but produces
    duplicates in Kafka.
    """
    total_counts = IngestCounts()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal total_counts
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            counts = ingest_files(
                spark,
                get_batch_paths(batch_df),
                topic,
                delivery=f"{query_id}-{batch_id}",
            )
        total_counts = IngestCounts(
            total_counts.sent + counts.sent, total_counts.skipped + counts.skipped
        )

    workspace.for_each_batch(
        INGEST, watch_files(spark, folder, files_per_batch), publish_batch
    )
    return total_counts


def published_totals(messages: DataFrame) -> DataFrame:
    """Compute control totals per file and vendor. Requires the ``file_name`` metadata column."""
    return (
        with_trip_fields(messages, PUBLISHED_SCHEMA)
        .groupBy("file_name", "vendor_id")
        .agg(
            count("*").alias("message_count"),
            F.sum("passenger_count").alias("passengers"),
            F.sum("total_amount").alias("amount_sum"),
        )
    )
