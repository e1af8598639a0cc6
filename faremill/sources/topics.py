"""Trip message topics, backed by Kafka or by a folder of Parquet files.

Both backends return ``msg_offset`` (unique), ``payload`` and ``kafka_timestamp`` (arrival, UTC).
Both publish the ``payload`` column of a DataFrame and attach any other columns as metadata.

The latest version of a trip is the one with the highest offset. Kafka guarantees ordering only
within a partition, so messages are keyed by trip; other producers must use the same key.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StructField, StructType

from faremill.functions.payloads import message_key
from faremill.operators.trips import with_trip_fields
from faremill.schemas import CORE_SCHEMA, MESSAGE_SCHEMA
from faremill.sources.scratch import materialize, scratch_scope
from faremill.sources.storage import ensure_folder, list_names, new_folder

KAFKA_FORMAT = "kafka"

# Start from the earliest offset, and skip offsets that the broker no longer retains.
_KAFKA_READ_OPTIONS = {"startingOffsets": "earliest", "failOnDataLoss": "false"}

# Wait for acks from all in-sync replicas, and retry a failed send up to three times.
_KAFKA_WRITE_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}

# msg_offset stores the Kafka offset in this many low bits and the partition in the high bits.
_PARTITION_SHIFT = 48

# Cap the micro-batch size so that a restart during a backlog reprocesses little data.
_BATCH_OFFSETS_PER_CORE = 1_000_000
_BATCH_BYTES_PER_CORE = 256 * 2**20

_OFFSET_DIGITS = 19


def _to_utc(timestamp: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return epoch + expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` package on the classpath.

    Reads use one task per core, even for a single-partition topic. ``options`` are passed to
    the connector, for example ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch."""
        return self._load(spark, spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        max_offsets = spark.sparkContext.defaultParallelism * _BATCH_OFFSETS_PER_CORE
        return self._load(
            spark, spark.readStream.option("maxOffsetsPerTrigger", max_offsets)
        )

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Publish messages with at-least-once semantics."""
        writer = to_kafka_records(messages).write.format(KAFKA_FORMAT).mode("append")
        writer.options(topic=self.name, **self._options(_KAFKA_WRITE_OPTIONS)).save()

    def holds(self, spark: SparkSession, delivery: str) -> bool:
        """Return False. Kafka does not track delivery IDs, so a retried delivery is sent again."""
        return False

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        partition_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism)
        }
        options = self._options(_KAFKA_READ_OPTIONS | partition_options)
        return from_kafka_records(
            reader.format(KAFKA_FORMAT).load(subscribe=self.name, **options)
        )

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages whose offsets are unique across partitions."""
    partition_bits = shiftleft(col("partition").cast("long"), _PARTITION_SHIFT)
    return records.select(
        (partition_bits + col("offset")).alias("msg_offset"),
        col("value").alias("payload"),
        _to_utc(col("timestamp")).alias("kafka_timestamp"),
    )


def partition_of(offset: Column | str) -> Column:
    """Extract the Kafka partition from a ``msg_offset``. Always 0 for a folder topic."""
    return shiftright(offset, _PARTITION_SHIFT)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records keyed by trip, with metadata columns as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name != "payload"
    ]
    header_columns = [array(*headers).alias("headers")] if headers else []
    records = messages.select("payload", *header_columns)
    keyed_records = with_trip_fields(records, CORE_SCHEMA).withColumn(
        "key", message_key()
    )
    return keyed_records.select("key", *records.columns).withColumnRenamed(
        "payload", "value"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, for archives and deployments without a broker.

    Each delivery is committed atomically as a subfolder named after its first offset. Offsets
    are contiguous and start at 0. Concurrent publishers are not supported.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``. Set
    ``partitions`` to decode a topic with few files in that many tasks, at the cost of a shuffle.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def read(self, spark: SparkSession, **metadata_types: DataType) -> DataFrame:
        """Read all messages in the topic as a batch, including the given metadata columns."""
        metadata_fields = [
            StructField(name, data_type) for name, data_type in metadata_types.items()
        ]
        return self._load(
            spark.read.schema(StructType([*MESSAGE_SCHEMA, *metadata_fields]))
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""
        ensure_folder(spark, self.path)
        max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        return self._load(reader.option("maxBytesPerTrigger", max_bytes))

    def publish(self, messages: DataFrame, delivery: str | None = None) -> None:
        """Append messages atomically under the ID ``delivery``, or a random ID if omitted."""
        ensure_folder(messages.sparkSession, self.path)
        with scratch_scope(messages.sparkSession):
            self.publish_in_order(_with_positions(messages), delivery)

    def publish_in_order(
        self, messages: DataFrame, delivery: str | None = None
    ) -> None:
        """Like `publish`, for messages that already have a contiguous, zero-based ``position``."""
        spark = messages.sparkSession
        first_offset = self._next_offset(spark)
        records = messages.select(
            (col("position").cast("long") + first_offset).alias("msg_offset"),
            _to_utc(current_timestamp()).alias("kafka_timestamp"),
            "*",
        )
        segment = f"{first_offset:0{_OFFSET_DIGITS}d}-{delivery or uuid.uuid4().hex}"
        with new_folder(spark, posixpath.join(self.path, segment)) as staging_dir:
            records.drop("position").write.parquet(staging_dir)

    def holds(self, spark: SparkSession, delivery: str) -> bool:
        """Return whether a delivery with this ID has already been published."""
        return bool(list_names(spark, self.path, f"{'?' * _OFFSET_DIGITS}-{delivery}"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        messages = reader.options(recursiveFileLookup="true", **self.options).parquet(
            self.path
        )
        return (
            messages.repartition(self.partitions, "msg_offset")
            if self.partitions
            else messages
        )

    def _next_offset(self, spark: SparkSession) -> int:
        if not (segments := list_names(spark, self.path, "[0-9]*-*")):
            return 0
        # An empty segment has the same first offset as the next one, so read all with this prefix.
        offset_prefix = segments[-1].partition("-")[0]
        messages = FolderTopic(posixpath.join(self.path, f"{offset_prefix}-*")).read(
            spark
        )
        max_offset = messages.agg(F.max("msg_offset")).first()[0]
        return int(offset_prefix) if max_offset is None else max_offset + 1


def _with_positions(messages: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``position``, using per-partition counts to avoid shuffling rows."""
    id_columns = {
        "task": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    indexed_df = materialize(messages.withColumns(id_columns))
    partition_stats = sorted(
        indexed_df.groupBy("task").agg(F.min("position"), F.count("*")).collect()
    )
    start_positions = accumulate((count for *_, count in partition_stats), initial=0)
    shifts = {
        "task": pa.array(
            [partition_id for partition_id, *_ in partition_stats], pa.int32()
        ),
        "shift": pa.array(
            [
                start - min_id
                for (_, min_id, _), start in zip(partition_stats, start_positions)
            ],
            "int64",
        ),
    }
    joined_df = indexed_df.join(
        broadcast(indexed_df.sparkSession.createDataFrame(pa.table(shifts))), "task"
    )
    return joined_df.select(
        *messages.columns, (col("position") + col("shift")).alias("position")
    )


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic for a ``kafka://host:port[,host:port]/name[?option=value]`` URI or a folder path."""
    uri = urlsplit(address)
    if uri.scheme != "kafka":
        return FolderTopic(address)
    name = uri.path.strip("/")
    if not uri.netloc or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(uri.netloc, name, dict(parse_qsl(uri.query)))
