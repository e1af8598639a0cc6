"""Match refunds to their original trips as both arrive on the stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    format_string,
    lit,
    pmod,
    substring_index,
)

from faremill.analytics.refunds import CHARGE_KEY, normalize_charges, is_refund
from faremill.functions.times import arrival_date, seconds_between
from faremill.operators.trips import flag_trips
from faremill.schemas import CORE_SCHEMA
from faremill.sources.scratch import materialize_lookup, materialize, scratch_scope
from faremill.sources.storage import exists
from faremill.streaming.batches import append_batch
from faremill.streaming.workspace import Workspace

REFUND_MATCHES = "refund_matches"
CHARGES = "charges"

_SECONDS_PER_DAY = 24 * 3600
_PARTITION_COLUMNS = ("is_refund", "arrival_date")
_PARTITION_PATH_TEMPLATE = "is_refund=%s/arrival_date=%s"

# Pickup hours are hashed into this many buckets to bound the IN list pushed down to the scan.
_HOUR_CODES = 1024


def match_refunds(messages: DataFrame, workspace: Workspace) -> None:
    """Join each refund to every matching normal trip within 24 hours, writing to ``refund_matches``.

    Arrival times can be out of order relative to offsets, so a stream-stream join would have to
    drop late messages or keep every trip in its state. Instead, each batch is appended to
    ``charges``, partitioned by ``is_refund`` and ``arrival_date``. Its refunds are then joined with
    the stored trips, and its trips with refunds from earlier batches, reading only the same or
    adjacent dates and the same pickup hours. Date partitions in ``charges`` can be deleted once
    no more messages are expected for them.
    """
    flagged_trips = flag_trips(messages, schema=CORE_SCHEMA)
    charges = normalize_charges(
        flagged_trips.filter(~col("is_anomaly") | is_refund()), is_refund()
    )
    hour_code = pmod(
        F.hash(substring_index("pickup_datetime", ":", 1)), lit(_HOUR_CODES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        with scratch_scope(batch_df.sparkSession):
            batch_df, charges_path = materialize(batch_df), workspace.path(CHARGES)
            writer = batch_df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
                *_PARTITION_COLUMNS
            )
            writer.mode("append").parquet(charges_path)
            refunds = batch_df.filter("is_refund")
            trips = batch_df.filter(~col("is_refund"))
            earlier_refunds = read_match_candidates(trips, charges_path).filter(
                col("batch_id") < batch_id
            )
            matches = _join_refunds_to_trips(
                refunds, read_match_candidates(refunds, charges_path)
            )
            matches = matches.union(_join_refunds_to_trips(earlier_refunds, trips))
            append_batch(matches, workspace.path(REFUND_MATCHES), batch_id)

    charges = charges.select("*", arrival_date(), hour_code.alias("hour_code"))
    workspace.for_each_batch(REFUND_MATCHES, charges, process_batch)


def read_match_candidates(charges: DataFrame, charges_path: str) -> DataFrame:
    """Read the stored charges that could match ``charges``: trips for refunds, and vice versa.

    Only partitions within one day of an arrival date are listed, and predicate pushdown skips
    row groups that contain only other pickup hours.
    """
    spark = charges.sparkSession
    day = col("arrival_date")
    exploded_df = charges.withColumn("day", explode(array(day - 1, day, day + 1)))
    partition_dir = format_string(
        _PARTITION_PATH_TEMPLATE, ~col("is_refund"), col("day").cast("string")
    )
    partition_dirs, hour_codes = exploded_df.agg(
        collect_set(partition_dir), collect_set("hour_code")
    ).first()
    paths = [
        path
        for name in partition_dirs
        if exists(spark, path := posixpath.join(charges_path, name))
    ]
    if not paths:
        return charges.limit(0)
    stored_charges = (
        spark.read.schema(charges.schema)
        .option("basePath", charges_path)
        .parquet(*paths)
    )
    return stored_charges.filter(f"hour_code IN ({', '.join(map(str, hour_codes))})")


def _join_refunds_to_trips(refunds: DataFrame, trips: DataFrame) -> DataFrame:
    """Return distinct refund-trip matches, even if a replayed batch stored duplicate charges."""
    refunds = refunds.select(
        *CHARGE_KEY,
        col("msg_offset").alias("refund_offset"),
        col("kafka_timestamp").alias("refund_arrival"),
    )
    refunds = materialize_lookup(refunds.distinct())
    join_keys = list(CHARGE_KEY)
    trips = trips.select(
        *join_keys, col("msg_offset").alias("original_offset"), "kafka_timestamp"
    )
    # Repartition by offset before the join to avoid skew from trips that were resent many times.
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    refunded_trips = (
        trips.join(refunds, join_keys, "semi")
        .repartition(num_partitions, "original_offset")
        .distinct()
    )
    delay = seconds_between(col("kafka_timestamp"), col("refund_arrival"))
    matches = refunded_trips.join(refunds, join_keys).filter(
        F.abs(delay) <= _SECONDS_PER_DAY
    )
    return matches.select(
        "refund_offset", "original_offset", "total_amount", delay.alias("delay_s")
    )
