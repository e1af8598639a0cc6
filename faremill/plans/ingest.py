"""Publish trips to a topic: ingest files, resume an interrupted ingest or replay stored trips."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from faremill.functions.payloads import encode_trip
from faremill.operators.lines import (
    ACCEPTED,
    REJECTED,
    has_status,
    parse_lines,
    get_rejected_lines,
)
from faremill.operators.ordering import with_row_number
from faremill.operators.trips import decode_messages, deduplicate_by_offset
from faremill.schemas import FIELD_NAMES, TRIP_FIELDS
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.tally import ObservedMetrics
from faremill.sources.topics import Topic
from faremill.sources.trip_files import read_trip_files

log = logging.getLogger(__name__)

_LINE_KEY = ["file_name", "line_no"]


@dataclass(frozen=True)
class IngestCounts:
    """Counts of an ingest's data lines by outcome."""

    sent: int = 0
    skipped: int = 0
    already_published: int = 0


def ingest_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    topic: Topic,
    delivery: str | None = None,
) -> IngestCounts:
    """Publish each accepted line of the trip files as a JSON message, with its ``file_name``.

    Rejected lines are counted as skipped. A ``delivery`` already in the topic is not resent.
    """
    if delivery and topic.holds(spark, delivery):
        log.info("the topic already holds delivery %s", delivery)
        return IngestCounts()
    files = read_trip_files(spark, paths)
    accepted, metrics = _parse_accepted_lines(files.lines)
    topic.publish(accepted.select(encode_trip(), "file_name"), delivery)
    counts = IngestCounts(
        sent=metrics[ACCEPTED], skipped=metrics[REJECTED] - files.header_count
    )
    log.info("sent %d messages, skipped %d lines", counts.sent, counts.skipped)
    return counts


def quarantine_lines(lines: DataFrame, target: str) -> DataFrame:
    """Parse numbered lines, write the rejected ones to a new Parquet directory and return them."""
    rejected = get_rejected_lines(parse_lines(lines))
    rejected.hint("rebalance").write.parquet(target)
    return lines.sparkSession.read.schema(rejected.schema).parquet(target)


def resume_ingest(
    lines: DataFrame, published: DataFrame, topic: Topic
) -> tuple[DataFrame, IngestCounts]:
    """Publish the accepted numbered lines missing from ``published``; return them with counts.

    Lines have no id, so all 18 fields form the join key. If m messages match several identical
    lines, the first m lines count as published, which preserves legitimate duplicates.
    """
    accepted, metrics = _parse_accepted_lines(lines)
    accepted = materialize(accepted.select(*_LINE_KEY, *FIELD_NAMES))
    remaining = accepted.join(
        materialize_lookup(_find_published_lines(accepted, published)),
        _LINE_KEY,
        "anti",
    )
    sent_metrics = ObservedMetrics(lines=count("*"))
    topic.publish(sent_metrics.watch(remaining).select(encode_trip(), "file_name"))
    counts = IngestCounts(
        sent_metrics["lines"],
        metrics[REJECTED],
        metrics[ACCEPTED] - sent_metrics["lines"],
    )
    log.info(
        "found %d lines already published, sent %d, skipped %d",
        counts.already_published,
        counts.sent,
        counts.skipped,
    )
    return remaining, counts


def republish(stored_trips: DataFrame, topic: Topic) -> None:
    """Republish each stored message's 18 fields, with its original offset as ``source_offset``."""
    messages = deduplicate_by_offset(stored_trips, encode_trip())
    topic.publish(messages.withColumnRenamed("msg_offset", "source_offset"))


def _parse_accepted_lines(lines: DataFrame) -> tuple[DataFrame, ObservedMetrics]:
    metrics = ObservedMetrics(
        **{status: count_if(has_status(status)) for status in (ACCEPTED, REJECTED)}
    )
    parsed = parse_lines(lines).drop("line_text", "layout", "cells")
    return metrics.watch(parsed).filter(has_status(ACCEPTED)), metrics


def _find_published_lines(accepted: DataFrame, published: DataFrame) -> DataFrame:
    typed_lines = accepted.select(
        *_LINE_KEY, *(col(f.name).cast(f.data_type) for f in TRIP_FIELDS)
    )
    message_counts = (
        decode_messages(published).groupBy(*FIELD_NAMES).agg(count("*").alias("copies"))
    )
    message_counts = materialize(
        message_counts.withColumn("trip_id", monotonically_increasing_id())
    )
    matched = typed_lines.join(message_counts, list(FIELD_NAMES))
    matched = materialize(matched.select(*_LINE_KEY, "trip_id", "copies"))
    numbered = with_row_number(matched, ["trip_id"], _LINE_KEY)
    return numbered.filter(col("row_number") <= col("copies")).select(*_LINE_KEY)
