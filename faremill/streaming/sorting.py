"""The main streaming job: route trip messages to the clean, joined and anomalies outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from faremill.functions.rules import DEFAULT_LIMITS, AnomalyLimits
from faremill.functions.times import arrival_date
from faremill.operators.trips import (
    dead_letters,
    flag_trips,
    filter_anomalous,
    filter_normal,
)
from faremill.operators.zones import with_zone_names
from faremill.sources.stores import read_trips
from faremill.streaming.workspace import Workspace

FOLDERS = CLEAN, JOINED, ANOMALIES = "clean", "joined", "anomalies"
DEAD_LETTERS = "dead_letters"


def split_messages_by_output(
    messages: DataFrame, zones: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> dict[str, DataFrame]:
    """Split messages into one DataFrame per output, dropping incomplete messages."""
    return split_flagged_by_output(flag_trips(messages, limits), zones)


def split_flagged_by_output(
    flagged_df: DataFrame, zones: DataFrame
) -> dict[str, DataFrame]:
    """Split already flagged trips into one DataFrame per output."""
    clean_df = filter_normal(flagged_df)
    return {
        CLEAN: clean_df,
        JOINED: with_zone_names(clean_df, zones),
        ANOMALIES: filter_anomalous(flagged_df),
    }


def route_trips(
    messages: DataFrame,
    zones: DataFrame,
    workspace: Workspace,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    by_date: bool = False,
) -> None:
    """Stream normal trips to ``clean`` and, with zone names, ``joined``; the rest to ``anomalies``.

    Each output has its own query and checkpoint and is written exactly once, though one
    output may be a micro-batch ahead of another. The queries are stateless and do not shuffle.
    ``by_date`` partitions the outputs by arrival date, and must stay the same across restarts.
    """
    outputs = split_messages_by_output(messages, zones, limits)
    if by_date:
        outputs = {name: df.select("*", arrival_date()) for name, df in outputs.items()}
    workspace.append(outputs, partition_by=["arrival_date"] if by_date else [])


def write_dead_letters(messages: DataFrame, workspace: Workspace) -> None:
    """Stream the messages that `route_trips` drops to ``dead_letters``, with the reason."""
    workspace.append({DEAD_LETTERS: dead_letters(messages)})


def read_routed_trips(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Union the committed batches of all three outputs, tagging each row with its ``folder``."""
    output_dfs = (
        read_trips(spark, workspace.path(name)).select(lit(name).alias("folder"), "*")
        for name in FOLDERS
    )
    return reduce(DataFrame.union, output_dfs)


def control_totals(routed_df: DataFrame) -> DataFrame:
    """Aggregate `read_routed_trips` rows by folder and arrival date for reconciliation."""
    has_boroughs = (col("pu_borough") != "") & (col("do_borough") != "")
    return routed_df.groupBy("folder", arrival_date()).agg(
        count("*").alias("row_count"),
        F.sum("total_amount").alias("amount_sum"),
        count("trip_duration_min").alias("timed_count"),
        count_if(has_boroughs).alias("located_count"),
    )
