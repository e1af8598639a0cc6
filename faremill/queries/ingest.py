"""Queries that read archived trip files or publish messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from faremill.operators.lines import parse_lines, count_lines_per_file
from faremill.operators.trips import with_trip_fields
from faremill.plans.ingest import quarantine_lines, republish, resume_ingest
from faremill.schemas import FIELD_NAMES, WIDE_TRIP_SCHEMA
from faremill.sources.data_folder import DataFolder
from faremill.sources.scratch import scratch_path
from faremill.sources.topics import FolderTopic


def ingest_tally_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, blank, sent and skipped lines in each trip file."""
    return count_lines_per_file(parse_lines(DataFolder(spark, data_dir).file_lines()))


def ingest_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines rejected by ingestion and return the failing field and reason for each."""
    lines = DataFolder(spark, data_dir).file_lines()
    return quarantine_lines(lines, scratch_path(spark, "quarantine")).drop("line_text")


def resume_ingest_without_resending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the valid lines that are not already in the archived topic."""
    data = DataFolder(spark, data_dir)
    topic = FolderTopic(scratch_path(spark, "topic"))
    published_df, _ = resume_ingest(data.file_lines(), data.messages(), topic)
    total_amount = col("total_amount").cast("float")
    return published_df.select(
        "file_name", "line_no", "vendor_id", "pickup_datetime", total_amount
    )


def publish_anomalies_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored anomalies and return each message with its decoded fields."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    republish(DataFolder(spark, data_dir).anomalies(), topic)
    published_df = with_trip_fields(
        topic.read(spark, source_offset=LongType()), WIDE_TRIP_SCHEMA
    )
    return published_df.select(
        col("source_offset").alias("msg_offset"),
        col("payload").cast("string"),
        *FIELD_NAMES,
    )
