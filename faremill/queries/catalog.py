"""Registry of the named queries that the CLI can list and run."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from faremill.queries import (
    anomalies,
    audits,
    ingest,
    maintenance,
    models,
    reports,
    streams,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    topic,
    streams,
    reports,
    anomalies,
    audits,
    maintenance,
    models,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
