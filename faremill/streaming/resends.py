"""Deduplicate trips that producers send more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from faremill.operators.trips import decode_messages, is_complete
from faremill.schemas import FIELD_NAMES
from faremill.streaming.batches import append_batch
from faremill.streaming.workspace import Workspace

DISTINCT_TRIPS = "distinct_trips"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_trip_stream(messages: DataFrame, workspace: Workspace) -> None:
    """Deduplicate complete trips and stream them to ``distinct_trips``.

    Duplicates are removed however far apart they arrive, so the state has an entry for every
    trip and is kept in RocksDB. ``dropDuplicates`` would shuffle every duplicate of a trip to the
    same task, whereas an aggregation combines them before the shuffle. A trip is new when its
    first-seen and last-seen batch timestamps are equal.
    """
    trips = decode_messages(messages).filter(is_complete())
    grouped_trips = trips.withColumn("batch_time", current_timestamp()).groupBy(
        *FIELD_NAMES
    )
    grouped_trips = grouped_trips.agg(
        F.min("msg_offset").alias("msg_offset"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_trips = grouped_trips.filter("is_new").select("msg_offset", *FIELD_NAMES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, workspace.path(DISTINCT_TRIPS), batch_id)

    workspace.for_each_batch(
        DISTINCT_TRIPS, new_trips, write_batch, "update", _ROCKSDB_STATE_CONF
    )
