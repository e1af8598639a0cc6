"""Publish trip files in line order, for consumers that depend on message ordering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when, zeroifnull

from faremill.functions.payloads import encode_trip
from faremill.operators.lines import ACCEPTED, REJECTED, has_status, parse_lines
from faremill.operators.ordering import with_running_totals
from faremill.plans.ingest import IngestCounts
from faremill.sources.scratch import materialize
from faremill.sources.storage import ensure_folder
from faremill.sources.tally import ObservedMetrics
from faremill.sources.topics import FolderTopic

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "sent long, skipped long"


def ingest_in_order(
    lines: DataFrame,
    topic: FolderTopic,
    progress_path: str,
    lines_per_part: int = 500_000_000,
) -> IngestCounts:
    """Append the accepted numbered lines to a topic, ordered by file name and line number.

    Each message includes its ``file_name``, ``line_position`` and ``skipped_before``, the number
    of preceding rejected lines in this and previous runs. Offsets come from running totals, so all
    tasks write in parallel. Each batch of ``lines_per_part`` data lines is committed separately;
    its counts are logged and appended as Parquet to ``progress_path``, where later runs read them
    to continue counting.
    """
    spark = lines.sparkSession
    ensure_folder(spark, progress_path)
    previous_progress = spark.read.schema(_PROGRESS_SCHEMA).parquet(progress_path)
    (previously_skipped,) = previous_progress.agg(zeroifnull(F.sum("skipped"))).first()
    numbered = _with_line_positions(lines)
    is_sent = isnotnull("payload")
    running_lines = col("running_lines")

    total = IngestCounts()
    for start in range(0, max(1, numbered.count()), lines_per_part):
        metrics = ObservedMetrics(sent=count_if(is_sent), skipped=count_if(~is_sent))
        batch = metrics.watch(
            numbered.filter(running_lines.between(start + 1, start + lines_per_part))
        )
        topic.publish_in_order(
            batch.filter(is_sent).select(
                (col("running_sent") - 1 - total.sent).alias("position"),
                "payload",
                "file_name",
                col("line_no").alias("line_position"),
                (running_lines - col("running_sent") + previously_skipped).alias(
                    "skipped_before"
                ),
            )
        )
        sent = metrics["sent"]
        skipped = metrics["skipped"]
        batch_progress = spark.createDataFrame([(sent, skipped)], _PROGRESS_SCHEMA)
        batch_progress.repartition(1).write.mode("append").parquet(progress_path)
        total = IngestCounts(total.sent + sent, total.skipped + skipped)
        log.info("so far sent %d messages, skipped %d lines", total.sent, total.skipped)
    return total


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Return data lines with a payload (if accepted) and running total and accepted counts."""
    payload = when(has_status(ACCEPTED), encode_trip()).alias("payload")
    data_lines = parse_lines(lines).filter(has_status(ACCEPTED) | has_status(REJECTED))
    order_by = ["file_name", "line_no"]
    increments = {"lines": lit(1), "sent": isnotnull("payload").cast("int")}
    # Materialize first: sorting samples its input and would otherwise parse every line twice.
    data_lines = materialize(data_lines.select(*order_by, payload))
    return materialize(with_running_totals(data_lines, [], order_by, **increments))
