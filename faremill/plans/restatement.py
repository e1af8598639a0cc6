"""Jobs that restate historical data. Each writes new tables and leaves its input unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    equal_null,
    every,
    inline,
    lit,
    some,
    struct,
    when,
)

from faremill.functions.rules import (
    AnomalyLimits,
    violates_any_rule,
    count_violations,
    rule_checks,
)
from faremill.operators.copies import deduplicate_by_key
from faremill.operators.trips import extract_normal_trips, deduplicate_by_offset
from faremill.operators.zones import with_zone_names
from faremill.schemas import FIELD_NAMES, TRIP_END_PREFIXES, TRIP_KEY, ZONE_NAME_COLUMNS
from faremill.sources.scratch import materialize


def dedupe_trips(trips: DataFrame, target: str) -> DataFrame:
    """Write one row per distinct trip, keeping the row with the lowest offset.

    Rows are duplicates if all 18 fields are equal. The returned DataFrame has the original
    row and message counts for each retained row.
    """
    count_aggs = {"row_count": count("*"), "message_count": countDistinct("msg_offset")}
    deduplicated = materialize(
        deduplicate_by_key(trips, FIELD_NAMES, -col("msg_offset"), **count_aggs)
    )
    deduplicated.select(*trips.columns).write.parquet(target)
    return deduplicated.select(
        "msg_offset", "kafka_timestamp", "total_amount", *count_aggs
    )


def upsert_trips(
    trips: DataFrame, messages: DataFrame, zones: DataFrame, target: str
) -> DataFrame:
    """Write ``trips`` merged with the normal trips in ``messages``, one row per trip key.

    Messages take precedence over stored rows, with ties broken by highest offset. The returned
    DataFrame marks each key as ``kept``, ``updated`` or ``inserted``.
    """
    incoming = with_zone_names(extract_normal_trips(messages), zones).withColumn(
        "is_new", lit(True)
    )
    versions = trips.withColumn("is_new", lit(False)).unionByName(incoming)
    is_new = col("is_new")
    outcome = (
        when(every(is_new), "inserted").when(some(is_new), "updated").otherwise("kept")
    )
    precedence = struct(is_new, "msg_offset")
    merged = materialize(
        deduplicate_by_key(versions, TRIP_KEY, precedence, outcome=outcome)
    )
    merged.select(*trips.columns).write.parquet(target)
    return merged.select(
        "outcome", "msg_offset", *TRIP_KEY, "tip_amount", "total_amount"
    )


def refresh_zone_names(trips: DataFrame, zones: DataFrame, target: str) -> DataFrame:
    """Write ``trips`` with current zone names; return the pickups and dropoffs that changed."""
    renamed = trips.withColumnsRenamed(
        {name: f"old_{name}" for name in ZONE_NAME_COLUMNS}
    )
    restated = with_zone_names(renamed, zones)
    restated.select(*trips.columns).write.parquet(target)

    trip_ends = [
        struct(
            lit(prefix).alias("trip_end"),
            col(f"{prefix}_location_id").alias("location_id"),
            col(f"old_{prefix}_borough").alias("old_borough"),
            col(f"{prefix}_borough").alias("new_borough"),
            col(f"old_{prefix}_zone").alias("old_zone"),
            col(f"{prefix}_zone").alias("new_zone"),
        )
        for prefix in TRIP_END_PREFIXES
    ]
    is_unchanged = equal_null("old_borough", "new_borough") & equal_null(
        "old_zone", "new_zone"
    )
    return (
        restated.select("msg_offset", inline(array(*trip_ends)))
        .filter(~is_unchanged)
        .distinct()
    )


def reclassify(
    trips: DataFrame,
    anomalies: DataFrame,
    zones: DataFrame,
    limits: AnomalyLimits,
    trips_target: str,
    anomalies_target: str,
) -> DataFrame:
    """Reclassify all stored rows using ``limits``; return the messages whose class changed.

    Together the two new tables contain every input row. Zone names are added to anomalies that
    become normal and dropped from trips that become anomalous.
    """
    checks = rule_checks(limits)
    is_anomaly = violates_any_rule(checks)
    newly_anomalous = trips.filter(is_anomaly)
    newly_normal = anomalies.filter(~is_anomaly)
    all_normal = trips.filter(~is_anomaly).unionByName(
        with_zone_names(newly_normal, zones)
    )
    all_anomalous = anomalies.filter(is_anomaly).unionByName(
        newly_anomalous.drop(*ZONE_NAME_COLUMNS)
    )
    all_normal.write.parquet(trips_target)
    all_anomalous.hint("rebalance").write.parquet(anomalies_target)

    def build_changelog(df: DataFrame, source_table: str) -> DataFrame:
        result_cols = (
            is_anomaly.alias("is_anomaly"),
            count_violations(checks).alias("broken_rules"),
        )
        changes = deduplicate_by_offset(df, *result_cols)
        return changes.select(lit(source_table).alias("source_table"), "*")

    return build_changelog(newly_anomalous, "stored_trips").union(
        build_changelog(newly_normal, "stored_anomalies")
    )
