"""Trip version history (SCD Type 2): an audit trail of corrections and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from faremill.operators.ordering import with_row_number, with_running_totals
from faremill.operators.trips import decode_messages, is_complete, deduplicate_by_offset
from faremill.schemas import FIELD_NAMES, TRIP_KEY
from faremill.session import overridden
from faremill.sources.scratch import materialize, materialize_split

_VERSION_ORDER = ["is_message", "msg_offset", "is_anomaly"]

# A hot key's records compress so well that AQE would coalesce too many into one partition.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_version_history(
    trips: DataFrame, anomalies: DataFrame, messages: DataFrame, target: str
) -> DataFrame:
    """Write one row per trip version, with its 18 fields, to a new table and return it.

    A trip's records are its stored rows, then its complete messages, each in offset order. A record
    that differs from the previous one starts a new version; resends only add to ``record_count``.
    A version is valid from the arrival of its first record until the next version arrives.

    Adjacent records are compared with a self-join on row number, so no task holds a whole trip.
    """
    records = materialize(_union_sources(trips, anomalies, messages))
    # Most trips have a single record and can skip the numbering and self-joins.
    repeated, singletons = _split_duplicate_candidates(records)
    with overridden(trips.sparkSession, _NO_COALESCE_CONF):
        numbered = with_running_totals(
            repeated, TRIP_KEY, _VERSION_ORDER, records=lit(1)
        )
    with_previous = _with_neighbour(materialize(numbered), "running_records", -1)
    version_starts = with_previous.withColumn("changed_fields", _changed_fields()).drop(
        "neighbour"
    )
    version_starts = version_starts.filter(~col("changed_fields").eqNullSafe(""))
    version_starts = materialize(
        with_row_number(version_starts, TRIP_KEY, ["running_records"])
    )
    versions = _with_neighbour(version_starts, "row_number", 1)

    next_start = coalesce("neighbour.running_records", col("group_records") + 1)
    history = versions.unionByName(singletons, allowMissingColumns=True).select(
        "source_table",
        "msg_offset",
        coalesce("row_number", lit(1)).cast("int").alias("version_no"),
        coalesce(next_start - col("running_records"), lit(1)).alias("record_count"),
        col("kafka_timestamp").alias("valid_from"),
        col("neighbour.kafka_timestamp").alias("valid_to"),
        *FIELD_NAMES,
        "changed_fields",
    )
    history.write.parquet(target)
    return trips.sparkSession.read.schema(history.schema).parquet(target)


def _union_sources(
    trips: DataFrame, anomalies: DataFrame, messages: DataFrame
) -> DataFrame:
    columns = ["kafka_timestamp", *FIELD_NAMES]
    source = col("source_table")

    def tag_source(rows: DataFrame, table: str) -> DataFrame:
        return rows.select(lit(table).alias("source_table"), "msg_offset", *columns)

    records = (
        tag_source(deduplicate_by_offset(trips, *columns), "stored_trips")
        .union(
            tag_source(deduplicate_by_offset(anomalies, *columns), "stored_anomalies")
        )
        .union(
            tag_source(decode_messages(messages).filter(is_complete()), "trip_messages")
        )
    )
    return records.withColumns(
        {
            "is_message": source == "trip_messages",
            "is_anomaly": source == "stored_anomalies",
        }
    )


def _split_duplicate_candidates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into those whose trip key may be duplicated and those whose key is unique.

    Records are counted by a hash of the trip key. A collision only adds a unique record to the
    duplicate candidates, which are later grouped by the full key.
    """
    trip_hash = xxhash64(*TRIP_KEY)
    counts = records.groupBy(trip_hash.alias("repeated_hash")).count()
    # Join to a materialized table so that AQE can split a hot key's skewed partition.
    repeated_hashes = materialize(counts.filter("count > 1").drop("count"))
    joined = records.join(
        repeated_hashes.hint("shuffle_hash"), trip_hash == col("repeated_hash"), "left"
    )
    repeated, singletons = materialize_split(joined, isnotnull("repeated_hash"))
    return repeated.drop("repeated_hash"), singletons.drop("repeated_hash")


def _with_neighbour(rows: DataFrame, sequence_col: str, offset: int) -> DataFrame:
    """Append as ``neighbour`` the same trip's row at ``sequence_col + offset``, or null if none."""
    shifted = (col(sequence_col) - offset).alias(sequence_col)
    neighbours = rows.select(*TRIP_KEY, shifted, struct("*").alias("neighbour"))
    return rows.join(neighbours, [*TRIP_KEY, sequence_col], "left")


def _changed_fields() -> Column:
    previous = col("neighbour")
    changes = (
        when(~col(name).eqNullSafe(previous[name]), name) for name in FIELD_NAMES
    )
    return when(previous.isNotNull(), concat_ws(",", *changes))
