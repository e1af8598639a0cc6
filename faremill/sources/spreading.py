"""Parsing parallelism for text input with too few or skewed partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession

PARSING_TASKS_KEY = "spark.faremill.parsingTasks"


def get_parsing_tasks(spark: SparkSession) -> int | None:
    """Return the configured number of parsing tasks, or None to parse without repartitioning.

    Parsing costs several times as much as shuffling, so repartitioning is worthwhile when the input
    has fewer splits than there are cores, such as a few gzipped files.
    """
    return int(spark.conf.get(PARSING_TASKS_KEY, "0")) or None
