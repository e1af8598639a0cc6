"""Exactly-once appends from ``foreachBatch``, where Spark's built-in file sink can't be used."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from faremill.sources.storage import exists, new_folder


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Atomically append a batch to a Parquet folder as one partition, unless it already exists."""
    spark = df.sparkSession
    partition_path = posixpath.join(folder, f"batch_id={batch_id}")
    if exists(spark, partition_path):
        # A replayed batch must still be evaluated, or its state would not be committed.
        df.write.format("noop").mode("append").save()
        return
    with new_folder(spark, partition_path) as staging_dir:
        df.write.parquet(staging_dir)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches written to ``folder`` by `append_batch`."""
    return spark.read.parquet(folder).drop("batch_id")
