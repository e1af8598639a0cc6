"""Running totals, row numbers and exact quantiles for groups too large for one task.

A window partitioned by a key sorts each key's rows in a single task. These operators instead
range-partition all rows into blocks of roughly equal size, regardless of key or value skew. Each
block is summed independently, and only the totals of groups that span blocks are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from faremill.functions.numbers import integer_divide
from faremill.sources.scratch import materialize_lookup, materialize
from faremill.sources.tally import ObservedMetrics

_BLOCK_GROUP_KEYS = ["block", "group"]

# Smaller blocks don't justify the overhead of a separate task.
_MIN_BLOCK_ROWS = 2**14


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **weights: Column
) -> DataFrame:
    """Append the running total and the group total of each weight.

    The new columns are ``running_<name>`` and ``group_<name>``. ``order_by`` must be unique within
    a group. Null is treated as a regular key value, and with no keys all rows form one group.
    """
    # Range boundaries are sampled, so materialize the blocks to keep both uses consistent.
    metrics = ObservedMetrics(last_block=F.max("block"))
    blocks = rows.repartitionByRange(*keys, *order_by).withColumn(
        "block", spark_partition_id()
    )
    blocks = materialize(metrics.watch(blocks))
    group = (struct(*keys) if keys else lit(0)).alias("group")

    # Only a block's first and last groups can span blocks, which bounds the size of this broadcast.
    offsets = broadcast(
        _compute_cross_block_weights(blocks.select("*", group), weights)
    )
    partitioned = blocks.repartitionById(metrics["last_block"] + 1, "block").select(
        "*", group
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)

    def build_totals(
        prefix: str, frame_end: int, offset_suffix: str
    ) -> Iterator[Column]:
        frame = block_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for name, weight in weights.items():
            total = F.sum(weight).over(frame) + zeroifnull(f"{name}_{offset_suffix}")
            yield total.alias(f"{prefix}_{name}")

    return partitioned.join(offsets, _BLOCK_GROUP_KEYS, "left").select(
        *rows.columns,
        *build_totals("running", Window.currentRow, "in_earlier_blocks"),
        *build_totals("group", Window.unboundedFollowing, "in_other_blocks"),
    )


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Append ``running_total`` and ``group_total`` for one weight. See `with_running_totals`."""
    return with_running_totals(rows, keys, order_by, total=weight)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    stretch: Column | None = None,
) -> DataFrame:
    """Append a 1-based ``row_number`` within each group, ordered by ``order_by``.

    For materialized input, pass ``stretch`` if possible: a bucket expression that is non-decreasing
    along ``order_by``, with hundreds or thousands of a group's rows per bucket. Rows are then
    counted per bucket and shuffled once, instead of being sampled, rematerialized and shuffled twice.
    """
    if stretch is not None:
        return _with_row_number_by_bucket(rows, keys, order_by, stretch)
    numbered = with_running_total(rows, keys, order_by, lit(1))
    return numbered.withColumnRenamed("running_total", "row_number").drop("group_total")


def value_distribution(rows: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Compute each group's cumulative distribution of a measure, for `value_at` and `quantile`.

    Returns the keys, each distinct ``value``, its ``frequency``, the cumulative count
    ``running_total`` and the ``group_total``. Null has a row and a frequency but is excluded from
    the totals. Equal values are counted before the first shuffle, so later stages process few rows.
    """
    value = col("value")
    counts = rows.groupBy(*keys, col(measure).cast("double").alias("value"))
    counts = counts.agg(count("*").alias("frequency"))
    non_null_count = when(value.isNotNull(), col("frequency")).otherwise(0)
    return with_running_total(counts, keys, ["value"], non_null_count)


def value_at(position: Column) -> Column:
    """Aggregate a `value_distribution` to the value at a 1-based position."""
    return F.min(when(col("running_total") >= position, col("value")))


def quantile(percent: int) -> Column:
    """Aggregate a `value_distribution` to the value at position ceiling(n * percent / 100)."""
    return value_at(integer_divide(col("group_total") * percent + 99, 100))


def _with_row_number_by_bucket(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], stretch: Column
) -> DataFrame:
    bucketed = rows.withColumn("stretch", struct(*keys, stretch))
    counts = bucketed.groupBy(*keys, "stretch").count()
    totals = with_running_total(counts, [], ["stretch"], col("count"))

    # Each bucket's start offset determines both its block and its first row number.
    start_offset = col("running_total") - col("count")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_block = greatest(col("group_total") / num_partitions, lit(_MIN_BLOCK_ROWS))
    bucket_offsets = totals.select(
        "stretch",
        (start_offset / rows_per_block).cast("int").alias("block"),
        (start_offset - F.min(start_offset).over(Window.partitionBy(*keys))).alias(
            "rows_before"
        ),
    )
    metrics = ObservedMetrics(last_block=F.max("block"))
    joined = bucketed.join(materialize_lookup(metrics.watch(bucket_offsets)), "stretch")
    blocks = joined.repartitionById(metrics["last_block"] + 1, "block")
    bucket_window = Window.partitionBy(*keys, "block", "rows_before").orderBy(*order_by)
    row_number = col("rows_before") + F.row_number().over(bucket_window)
    return blocks.select(*rows.columns, row_number.alias("row_number"))


def _compute_cross_block_weights(
    rows: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    subtotals = rows.groupBy(*_BLOCK_GROUP_KEYS).agg(
        *(F.sum(value).alias(name) for name, value in weights.items())
    )
    group_window = Window.partitionBy("group")
    windows = {
        "in_earlier_blocks": group_window.orderBy("block"),
        "in_other_blocks": group_window,
    }
    offsets = [
        (F.sum(name).over(window) - zeroifnull(name)).alias(f"{name}_{suffix}")
        for name in weights
        for suffix, window in windows.items()
    ]
    spans_blocks = (count("*").over(group_window) > 1).alias("spans_blocks")
    return (
        subtotals.select(*_BLOCK_GROUP_KEYS, *offsets, spans_blocks)
        .filter("spans_blocks")
        .drop("spans_blocks")
    )
