"""Repartition a topic, keeping all messages of a trip in the same partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from faremill.functions.numbers import integer_divide
from faremill.functions.payloads import message_key
from faremill.operators.ordering import with_row_number
from faremill.operators.trips import is_complete, with_trip_fields
from faremill.schemas import CORE_SCHEMA
from faremill.sources.scratch import materialize_lookup, materialize, materialize_split
from faremill.sources.storage import new_folder

# Offsets are numbered in buckets that hold about this many messages per partition.
_OFFSETS_PER_BUCKET = 1024


def partition_by_trip(
    messages: DataFrame, target: str, num_partitions: int = 8
) -> DataFrame:
    """Copy all messages, unchanged, to a new partitioned directory and return them.

    Complete messages are hash-partitioned by ``message_key``; the rest are distributed evenly.
    Within a ``topic_partition``, ``partition_offset`` counts from 0 in ``source_offset`` order.
    """
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    keyed = with_trip_fields(messages, CORE_SCHEMA).select(
        col("msg_offset").alias("source_offset"),
        "kafka_timestamp",
        when(is_complete(), message_key()).alias("message_key"),
        "payload",
    )
    null_key_salt = when(isnull("message_key"), col("source_offset"))
    partition = pmod(xxhash64("message_key", null_key_salt), lit(num_partitions)).cast(
        "int"
    )
    partitioned = materialize(keyed.withColumn("topic_partition", partition))
    bucket = integer_divide(col("source_offset"), _OFFSETS_PER_BUCKET * num_partitions)
    numbered = with_row_number(
        partitioned, ["topic_partition"], ["source_offset"], bucket
    )
    records = numbered.withColumn("partition_offset", col("row_number") - 1).drop(
        "row_number"
    )
    with new_folder(messages.sparkSession, target) as staging_path:
        records.write.partitionBy("topic_partition").parquet(staging_path)
    return messages.sparkSession.read.schema(records.schema).parquet(target)


def compute_trip_sequences(records: DataFrame) -> DataFrame:
    """Return each repartitioned message's partition, offset and sequence number within its trip."""
    size = octet_length("payload").alias("payload_bytes")
    position_cols = "topic_partition", "partition_offset"
    positions = records.select(
        "source_offset", "kafka_timestamp", size, *position_cols, "message_key"
    )
    trips = positions.groupBy("message_key").agg(
        F.min("source_offset").alias("first_offset"), count("*").alias("messages")
    )
    repeated_keys = materialize_lookup(trips.filter(col("messages") > 1))
    has_key = isnotnull("message_key")
    joined = positions.join(repeated_keys, "message_key", "left").select(
        *positions.drop("message_key").columns,
        when(has_key, coalesce("first_offset", "source_offset")).alias(
            "trip_first_offset"
        ),
        when(isnotnull("first_offset"), col("message_key")).alias("repeated_key"),
    )
    # Most trips have a single message, which gets sequence number 1 without a sort.
    repeated, remaining = materialize_split(joined, isnotnull("repeated_key"))
    numbered = with_row_number(repeated, ["repeated_key"], ["source_offset"])
    sequence_no = when(isnotnull("trip_first_offset"), coalesce("row_number", lit(1)))
    sequences = numbered.unionByName(remaining, allowMissingColumns=True)
    return sequences.withColumn("trip_message_no", sequence_no).drop(
        "repeated_key", "row_number"
    )
