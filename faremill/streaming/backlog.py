"""Process a folder topic's backlog in fixed-size offset ranges, logging each batch.

The Kafka connector can limit a batch by offsets, but Spark's file source only reads whole files.
Batches are therefore planned up front, one small file per batch, and the stream reads that plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from faremill.functions.numbers import integer_divide
from faremill.operators.trips import flag_trips
from faremill.sources.scratch import materialize, scratch_scope
from faremill.sources.storage import ensure_folder
from faremill.sources.tally import ObservedMetrics
from faremill.sources.topics import FolderTopic
from faremill.streaming.batches import append_batch
from faremill.streaming.sorting import split_flagged_by_output
from faremill.streaming.workspace import Workspace

BACKLOG_LOG = "backlog_log"
BACKLOG_PLAN = "backlog_plan"

_BATCH_COLUMNS_DDL = (
    "batch_no int, first_offset long, last_offset long, message_count long"
)
_PLAN_SCHEMA = f"{_BATCH_COLUMNS_DDL}, origin long, offset_lag long"
_COUNT_COLUMNS_DDL = "normal_count long, anomaly_count long, dropped_count long"
_LOG_SCHEMA = f"{_BATCH_COLUMNS_DDL}, {_COUNT_COLUMNS_DDL}, offset_lag long"


def process_backlog(
    topic: FolderTopic,
    zones: DataFrame,
    workspace: Workspace,
    offsets_per_batch: int,
    max_batches: int | None = None,
) -> None:
    """Route pending messages to the three output folders, writing one partition per batch.

    Each batch covers ``offsets_per_batch`` consecutive offsets, counted from the topic's lowest
    offset; empty ranges are skipped. ``max_batches`` limits the number of new batches per run.
    Later runs resume without duplicating output or log entries. Each batch is decoded once.
    """
    if offsets_per_batch < 1:
        raise ValueError("a batch needs at least one offset")
    spark = zones.sparkSession
    messages = topic.read(spark)
    plan_path = workspace.path(BACKLOG_PLAN)
    log_path = workspace.path(BACKLOG_LOG)
    _extend_plan(messages, plan_path, offsets_per_batch, max_batches)

    def process_batch(plan_df: DataFrame, batch_id: int) -> None:
        (batch,) = plan_df.collect()
        metrics = ObservedMetrics(
            normal=count_if(~col("is_anomaly")), anomalous=count_if("is_anomaly")
        )
        batch_messages = messages.filter(
            col("msg_offset").between(batch.first_offset, batch.last_offset)
        )
        with scratch_scope(spark):
            flagged_trips = materialize(metrics.watch(flag_trips(batch_messages)))
            for name, output_df in split_flagged_by_output(
                flagged_trips, zones
            ).items():
                append_batch(output_df, workspace.path(name), batch.batch_no)
        trip_counts = metrics["normal"], metrics["anomalous"]
        log_entry = (
            *batch[:4],
            *trip_counts,
            batch.message_count - sum(trip_counts),
            batch.offset_lag,
        )
        append_batch(
            _create_single_row_df(spark, log_entry, _LOG_SCHEMA),
            log_path,
            batch.batch_no,
        )

    reader = spark.readStream.schema(_PLAN_SCHEMA).option("maxFilesPerTrigger", 1)
    workspace.for_each_batch(
        BACKLOG_LOG, reader.parquet(plan_path, recursiveFileLookup=True), process_batch
    )


def read_backlog_log(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Return one row per completed batch, with its offset range, message counts and remaining lag."""
    return _read_parquet_recursive(spark, workspace.path(BACKLOG_LOG), _LOG_SCHEMA)


def _extend_plan(
    messages: DataFrame, plan_path: str, offsets_per_batch: int, max_batches: int | None
) -> None:
    spark = messages.sparkSession
    offset = col("msg_offset")
    min_offset, max_offset = messages.agg(F.min(offset), F.max(offset)).first()
    plan_df = _read_parquet_recursive(spark, plan_path, _PLAN_SCHEMA)
    batch_count, last_offset, origin = plan_df.agg(
        count("*"), F.max("last_offset"), F.max("origin")
    ).first()
    pending_messages, origin = (
        (messages.filter(offset > last_offset), origin)
        if batch_count
        else (messages, min_offset)
    )
    offset_ranges = pending_messages.groupBy(
        integer_divide(offset - lit(origin).cast("long"), offsets_per_batch)
    )
    offset_ranges = sorted(
        offset_ranges.agg(F.min(offset), F.max(offset), count("*")).collect()
    )
    for batch_no, (_, first_offset, last_offset, message_count) in enumerate(
        offset_ranges[:max_batches], batch_count + 1
    ):
        plan_entry = (
            batch_no,
            first_offset,
            last_offset,
            message_count,
            origin,
            max_offset - last_offset,
        )
        append_batch(
            _create_single_row_df(spark, plan_entry, _PLAN_SCHEMA), plan_path, batch_no
        )


def _create_single_row_df(
    spark: SparkSession, values: tuple[int, ...], schema: str
) -> DataFrame:
    row = struct(*map(lit, values)).cast(f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(inline(array(row)))


def _read_parquet_recursive(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    ensure_folder(spark, folder)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
