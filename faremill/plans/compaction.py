"""Compact the stream's small files into a few large files per arrival date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import DateType, StructField, StructType

from faremill.functions.times import arrival_date
from faremill.operators.ordering import with_running_total
from faremill.schemas import STORED_SCHEMA
from faremill.session import overridden
from faremill.sources.scratch import materialize_lookup
from faremill.sources.storage import new_folder, size_in_bytes
from faremill.sources.stores import read_with_inferred_schema

log = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 256 * 2**20

_SCHEMA = StructType([*STORED_SCHEMA, StructField("arrival_date", DateType())])

# Spark sorts each task's rows by date in memory unless the writer limit exceeds what it needs.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


class CompactionError(RuntimeError):
    """Raised when the compacted table's row counts don't match the source."""


def compact_trips(
    spark: SparkSession, source: str, target: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> None:
    """Copy a table to a new one partitioned by arrival date, in files of about ``file_bytes``.

    ``target`` is committed only after its row counts per date are verified against the source.
    The source is not modified. Each output file is streamed by its own task, so task memory
    doesn't grow with the table size.
    """
    trips = read_with_inferred_schema(spark, source).withColumn(
        "arrival_date", arrival_date()
    )
    days = materialize_lookup(
        trips.groupBy("arrival_date").agg(count("*").alias("day_rows"))
    )
    row_count = days.agg(F.sum("day_rows")).first()[0] or 0
    rows_per_file = max(
        1, row_count * file_bytes // max(1, size_in_bytes(spark, source))
    )
    repartitioned = _repartition_by_output_file(trips, days, rows_per_file)

    with new_folder(spark, target) as staging_path:
        with overridden(spark, _CONCURRENT_WRITER_CONF):
            writer = repartitioned.write.partitionBy("arrival_date")
            writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
        verify_row_counts(spark.read.schema(trips.schema).parquet(staging_path), days)
    log.info("compacted %d rows from %s into %s", row_count, source, target)


def verify_row_counts(written: DataFrame, days: DataFrame) -> None:
    """Raise unless ``written`` has exactly ``day_rows`` rows for each date in ``days``."""
    decrements = written.select("arrival_date", lit(-1).alias("day_rows"))
    diffs = (
        decrements.unionByName(days)
        .groupBy("arrival_date")
        .agg(F.sum("day_rows").alias("lost"))
    )
    mismatch = diffs.filter(col("lost") != 0).first()
    if mismatch:
        raise CompactionError(
            f"the row count of {mismatch.arrival_date} is off by {-mismatch.lost}"
        )


def compaction_totals(spark: SparkSession, table: str) -> DataFrame:
    """Compute row, message and file counts and revenue per arrival date of a compacted table."""
    trips = spark.read.schema(_SCHEMA).parquet(table)
    per_file = trips.groupBy("arrival_date", "_metadata.file_name").agg(
        count("*").alias("rows"), F.sum("total_amount").alias("revenue")
    )
    per_date = per_file.groupBy("arrival_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum("revenue").alias("total_revenue"),
        count("*").alias("file_count"),
    )
    offset_counts = trips.groupBy("arrival_date").agg(
        countDistinct("msg_offset").alias("offset_count")
    )
    return per_date.join(offset_counts, "arrival_date").select(
        "arrival_date", "row_count", "offset_count", "total_revenue", "file_count"
    )


def _repartition_by_output_file(
    trips: DataFrame, days: DataFrame, rows_per_file: int
) -> DataFrame:
    file_counts = days.select(
        col("arrival_date").alias("file_date"),
        ceil(col("day_rows") / rows_per_file).alias("day_files"),
    )
    cumulative = with_running_total(file_counts, [], ["file_date"], col("day_files"))
    first_file = (col("running_total") - col("day_files")).alias("first_file")
    layout = materialize_lookup(cumulative.select(*file_counts.columns, first_file))
    num_partitions = layout.agg(F.sum("day_files")).first()[0] or 1

    # Assign each date's rows round-robin in scan order, so even duplicate rows fill files evenly.
    indexed = trips.withColumn("scan_no", monotonically_increasing_id())
    indexed = indexed.join(
        layout, col("arrival_date").eqNullSafe(col("file_date")), "left"
    )
    file_index = col("first_file") + col("scan_no") % col("day_files")
    return indexed.repartitionById(num_partitions, file_index.cast("int")).select(
        *trips.columns
    )
