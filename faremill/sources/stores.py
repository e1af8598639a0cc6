"""Readers for the Parquet tables of trips and anomalies."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faremill.schemas import STORED_SCHEMA, ZONE_NAME_COLUMNS


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of trips using ``STORED_SCHEMA``.

    For a streaming sink, only committed batches are read. An empty folder returns no rows,
    and columns missing from the files, such as zone names, are read as null.
    """
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*STORED_SCHEMA.names)


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of anomalies, which are stored without zone names."""
    return read_trips(spark, path).drop(*ZONE_NAME_COLUMNS)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of trips with its inferred schema, falling back to ``STORED_SCHEMA``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_trips(spark, path)
