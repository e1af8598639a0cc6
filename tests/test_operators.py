"""Tests that compare the operators for large groups with their single-task equivalents."""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    nullifzero,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from faremill.operators.copies import deduplicate_by_key
from faremill.operators.ordering import (
    quantile,
    value_distribution,
    with_row_number,
    with_running_total,
)
from faremill.sources.scratch import materialize
from faremill.sources.tally import ObservedMetrics
from tests.compare import assert_same_rows, sorted_rows
from tests.tables import NAN


@pytest.fixture
def many_blocks(configure):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_continue_across_partitions(spark, many_blocks):
    df = spark.range(-500, 500).withColumn("key", nullifzero(col("id") % 3))
    weight = signum("id").cast("long") * (col("id") % 7 - 1)
    key_window = Window.partitionBy("key")
    totals = (
        F.sum(weight).over(window) for window in (key_window.orderBy("id"), key_window)
    )
    expected_df = df.select("*", *totals)
    assert_same_rows(with_running_total(df, ["key"], ["id"], weight), expected_df)


def test_single_group_of_nearly_equal_values_is_partitioned_evenly(spark, many_blocks):
    df = spark.range(20_000).select(
        lit(1).alias("key"), (10 + col("id") / 1e9).alias("fare")
    )
    by_partition = value_distribution(df, ["key"], "fare").groupBy(spark_partition_id())
    row_fractions = by_partition.agg(count("running_total") / 20_000).collect()
    assert max(fraction for _, fraction in row_fractions) < 0.2


def test_bucketed_row_numbering_balances_hot_key_across_partitions(spark):
    key = when(col("id") % 5 == 0, col("id") % 3).alias("key")
    df = spark.range(-100_000, 100_000).select("id", key)
    numbered_df = with_row_number(df, ["key"], ["id"], stretch=floor(col("id") / 1000))
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("id"))
    assert df.select("*", expected_row_number).exceptAll(numbered_df).isEmpty()
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 200_000 and max(partition_sizes) <= 200_000 / 8 + 1000
    )


def test_quantiles_are_exact(spark, many_blocks):
    rng = random.Random(2)
    values = [round(rng.gauss(0, 50), rng.choice([0, 6])) for _ in range(2000)]
    df = spark.createDataFrame(pa.table({"value": [*values, None]})).withColumn(
        "key", lit(1)
    )
    percentiles = (1, 25, 50, 99, 100)
    result = (
        value_distribution(df, ["key"], "value")
        .agg(*map(quantile, percentiles))
        .first()
    )
    assert list(result) == [
        sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percentiles
    ]


def test_deduplicates_null_nan_and_signed_zero_keys(spark):
    keys = [1.0, 2.0, 2.0, None, None, NAN, -NAN, 0.0, -0.0]
    df = spark.createDataFrame(pa.table({"id": range(9), "key": keys}))
    deduplicated_df = deduplicate_by_key(df, ["key"], col("id"), rows=count("*"))
    assert sorted_rows(deduplicated_df.drop("key")) == [
        (0, 1),
        (2, 2),
        (4, 2),
        (6, 2),
        (8, 2),
    ]


def test_observed_metrics_are_zero_for_empty_input(spark):
    metrics = ObservedMetrics(rows=count("*"), total=F.sum("id"))
    empty_df = (
        spark.range(9)
        .groupBy("id")
        .count()
        .filter("count > 1")
        .join(spark.range(9), "id")
    )
    materialize(metrics.watch(empty_df))
    assert (metrics["rows"], metrics["total"]) == (0, 0)
