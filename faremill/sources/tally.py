"""Collect row metrics during a write, avoiding a separate pass over the data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Named aggregate metrics collected with ``DataFrame.observe``.

    Attach the observation after the job's last shuffle. Spark counts each task in that stage
    once, even if it is retried after an executor is lost.
    """

    def __init__(self, **aggregates: Column) -> None:
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. Its first action populates the metrics."""
        return df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        """Return a metric's value, or 0 if it is null. Blocks until the action has finished."""
        value = self._observation.get[name]
        return 0 if value is None else value
