"""The zone dimension: one row per location ID, with its borough, zone name and service zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faremill.functions.text import empty_to_null
from faremill.schemas import ZONE_SCHEMA, ZONE_TABLE_SCHEMA
from faremill.sources.csv_reports import STANDARD_QUOTING
from faremill.sources.scratch import broadcast_if_small

# Column names must match the header of the zone CSV file.
ZONE_CSV_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the zone CSV file as the dimension table for enrichment joins.

    A header that does not match the schema is an error, since zones would be mislabeled.
    """
    reader = spark.read.schema(ZONE_CSV_SCHEMA)
    zones = reader.csv(
        path, header=True, enforceSchema=False, multiLine=True, **STANDARD_QUOTING
    )
    return _prepare_zone_dimension(zones, path)


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the zone dimension table from a Parquet copy of the zone file."""
    return _prepare_zone_dimension(
        spark.read.schema(ZONE_TABLE_SCHEMA).parquet(path), path
    )


def _prepare_zone_dimension(zones: DataFrame, path: str) -> DataFrame:
    id_column, *string_columns = ZONE_SCHEMA.names
    cleaned_zones = zones.toDF(*ZONE_SCHEMA.names).select(
        col(id_column), *(empty_to_null(name).alias(name) for name in string_columns)
    )
    return broadcast_if_small(cleaned_zones, path)
