"""DataFrame fixtures for the corpus operators, with extra columns to expose name collisions."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faremill.sources.scratch import BROADCAST_LIMIT_KEY
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def table(spark):
    def create_df(rows, schema_ddl):
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        extra_columns = {
            name: lit(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        }
        return spark.createDataFrame(arrow_table).withColumns(extra_columns).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    return lambda rows: table(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def pages(table):
    return lambda rows: table(rows, "page_id long, url string, html string")


@pytest.fixture(scope="session")
def labels(table):
    return lambda rows: table(rows, "doc_id long, label int")


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling broadcasts and AQE partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_KEY: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )
