"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct, xxhash64


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], rank: Column, /, **aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``rank`` for each key, and append per-key ``aggregates``.

    This is a plain aggregation, so duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    # Spark uses a sort-based aggregate for structs, which is fast if the first key is selective.
    aggregated = rows.groupBy(xxhash64(*keys), *keys).agg(
        max_by(struct(*value_columns), rank).alias("winner"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return aggregated.select(*keys, *aggregates, "winner.*").select(
        *rows.columns, *aggregates
    )
