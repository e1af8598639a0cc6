"""Skew-tolerant operations on duplicate groups, where one group may hold a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from faremill.sources.scratch import materialize_lookup, materialize

_NUM_SALTS = 4096


class SaltedGroups:
    """Aggregate rows by group and join the results back with a salted join.

    Rows are partially aggregated before the shuffle, and joined back on their keys plus a salt
    hashed from ``member_id``. A summary is replicated only for the salts present in its group, so
    a large group is distributed over thousands of tasks with no overhead for small groups. Keys
    must not be null.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], member_id: str) -> None:
        self._rows = rows.withColumn("salt", pmod(F.hash(member_id), lit(_NUM_SALTS)))
        self._keys = list(keys)

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with its keys, aggregates and the ``salts`` used by `spread`."""
        agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._rows.groupBy(*self._keys).agg(
            *agg_columns, collect_set("salt").alias("salts")
        )

    def spread(self, summaries: DataFrame) -> DataFrame:
        """Join each row to its group's summary."""
        salted_summaries = summaries.withColumn("salt", explode("salts")).drop("salts")
        return self._rows.join(salted_summaries, [*self._keys, "salt"]).drop("salt")


def keep_representatives(
    docs: DataFrame, members: DataFrame, representative: str
) -> DataFrame:
    """Filter ``docs`` to the rows that are their own representative in ``members``.

    At most one row is kept per doc_id, and all rows with a null doc_id are kept. The joins use
    only dropped or repeated ids, which avoids shuffling the corpus if they can be broadcast.
    """
    is_representative = bool_or(col("doc_id") == col(representative)).alias("stays")
    id_stats = members.groupBy("doc_id").agg(
        is_representative, count("*").alias("rows")
    )
    flagged_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    unique_docs = keyed_docs.join(
        materialize_lookup(flagged_ids.select("doc_id")), "doc_id", "anti"
    )
    repeated_docs = keyed_docs.join(
        materialize_lookup(flagged_ids.filter("stays").select("doc_id")),
        "doc_id",
        "semi",
    )
    min_hash_doc = min_by("document", xxhash64("document.text")).alias("document")
    return unique_docs.union(repeated_docs.groupBy("doc_id").agg(min_hash_doc)).select(
        "document.*"
    )
