"""Refund matching and net revenue. A refund is a trip resent with negated amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, some, when

from faremill.analytics.revenue import pickup_borough_or_unknown
from faremill.functions.numbers import or_zero
from faremill.functions.times import seconds_between
from faremill.operators.copies import deduplicate_by_key
from faremill.operators.ordering import with_row_number
from faremill.schemas import TRIP_KEY
from faremill.sources.scratch import materialize_lookup

# Join key between a refund and its original trip, after `normalize_charges` restores the sign.
CHARGE_KEY = (*TRIP_KEY, "fare_amount", "total_amount")


def is_refund() -> Column:
    """Return whether a trip's fare is negative."""
    return col("fare_amount") < 0


def normalize_charges(trips: DataFrame, refund_flag: Column) -> DataFrame:
    """Select the offset, arrival time and charge key, restoring the sign of refund amounts."""
    amounts = [
        when(refund_flag, -col(name)).otherwise(col(name)).alias(name)
        for name in ("fare_amount", "total_amount")
    ]
    return trips.select(
        "msg_offset",
        "kafka_timestamp",
        *TRIP_KEY,
        *amounts,
        refund_flag.alias("is_refund"),
    )


def refund_pairs(trips: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Match each refund to the stored trip it reverses, if an unmatched one remains.

    Within a charge key, the k-th refund matches the k-th trip, so no trip is refunded twice.
    Both sides are paired by row number, which avoids a many-to-many join on duplicate keys.
    """
    refunds = normalize_charges(anomalies.filter(is_refund()), lit(True))
    refund_keys = materialize_lookup(refunds.select(*CHARGE_KEY).distinct())
    candidates = normalize_charges(trips, lit(False)).join(
        refund_keys, list(CHARGE_KEY), "semi"
    )
    charges = refunds.unionByName(candidates).distinct()
    numbered = with_row_number(charges, (*CHARGE_KEY, "is_refund"), ["msg_offset"])

    def get_side_value(refund_side: bool, name: str) -> Column:
        return F.max(when(col("is_refund") == refund_side, col(name)))

    delay = seconds_between(
        get_side_value(False, "kafka_timestamp"),
        get_side_value(True, "kafka_timestamp"),
    )
    pairs = numbered.groupBy(*CHARGE_KEY, "row_number").agg(
        get_side_value(True, "msg_offset").alias("refund_offset"),
        get_side_value(False, "msg_offset").alias("original_offset"),
        col("total_amount").cast("double").alias("refunded_amount"),
        delay.alias("delay_s"),
    )
    return pairs.filter(isnotnull("refund_offset")).drop(*CHARGE_KEY, "row_number")


def net_revenue_per_borough(trips: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute trips and revenue per borough, both as reported and net of duplicates and refunds.

    The standard report counts every stored row. Here trips are deduplicated to their latest
    version. A trip is ``refunded`` if a refund exactly negates the fare and total of any of its
    versions, as in `refund_pairs`. All other trips, including partially refunded ones, are ``net``.
    """
    refunds = normalize_charges(anomalies.filter(is_refund()), lit(True))
    refund_keys = materialize_lookup(
        refunds.select(*CHARGE_KEY, "is_refund").distinct()
    )
    report_cols = pickup_borough_or_unknown(), or_zero("total_amount").alias("total")
    versions = trips.join(refund_keys, list(CHARGE_KEY), "left")
    versions = versions.select(*TRIP_KEY, "msg_offset", "is_refund", *report_cols)
    status = when(some("is_refund"), "refunded").otherwise("net")
    latest = deduplicate_by_key(versions, TRIP_KEY, col("msg_offset"), standing=status)
    reported = trips.select(*report_cols, lit("reported").alias("standing"))
    combined = reported.union(latest.select(*reported.columns))
    agg_exprs = []
    for name in ("reported", "refunded", "net"):
        has_status = col("standing") == name
        agg_exprs.append(count_if(has_status).alias(f"{name}_trips"))
        agg_exprs.append(
            F.sum(when(has_status, col("total")).otherwise(0)).alias(f"{name}_revenue")
        )
    return combined.groupBy("borough").agg(*agg_exprs)
