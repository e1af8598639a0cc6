"""Helper for measuring how many input bytes a job reads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes a local Spark session reads from files while ``job`` runs."""

    def get_total_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    bytes_before = get_total_bytes_read()
    job()
    return get_total_bytes_read() - bytes_before
