"""Language model n-gram counts, stored as a Spark table and joined to the texts that need them.

Each row is (level, key, counts), where ``level`` is an index into `LEVELS` and ``counts``
concatenates the counts of all views. A task only loads the entries its chunk of texts needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from faremill.llm.batches import coalesce_batches, split_text_batches
from faremill.llm.bloom import build_bloom_filter
from faremill.llm.kneser_ney import LEVELS, Counts, level_keys, tokenize
from faremill.sources.scratch import materialize

_CHUNK_BYTES = 16 * 2**20
_KEYS_PER_CHUNK = 2**21
_FILTER_BITS_PER_KEY = 12
_MAX_FILTER_BYTES = 64 * 2**20


def counts_by_level(entries: pa.Table, num_views: int) -> dict[str, Counts]:
    """Convert count table rows to one in-memory `Counts` lookup per level."""
    levels = {}
    for level, (name, width) in enumerate(LEVELS.items()):
        rows = entries.filter(pc.equal(entries["level"], level))
        counts = (
            pc.list_flatten(rows["counts"]).to_numpy().reshape(-1, num_views, width)
        )
        levels[name] = Counts(rows["key"].to_numpy(), counts)
    return levels


def map_with_entries(
    texts: DataFrame,
    entries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call ``func`` on each chunk of rows with a UTF-8 ``text`` column and the entries it needs."""

    def add_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        bytes_read = 0
        for batch in split_text_batches(batches):
            yield batch.append_column(
                "chunk", pa.repeat(base_id + bytes_read // _CHUNK_BYTES, len(batch))
            )
            bytes_read += batch.nbytes

    # Chunk ids depend on how the rows are read, so materialize them before they are reused.
    chunked_schema = StructType([*texts.schema, StructField("chunk", LongType())])
    chunks = materialize(texts.mapInArrow(add_chunk_ids, chunked_schema))
    matched_entries = _get_lookup_keys(chunks, entries).join(entries, ["level", "key"])

    # Use as many partitions as chunks: the cost is in func, which AQE cannot account for.
    num_partitions = max(1, chunks.select("chunk").distinct().count())
    left, right = (
        df.repartition(num_partitions, "chunk").groupBy("chunk")
        for df in (chunks, matched_entries)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _get_lookup_keys(chunks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the (level, key) join keys that each chunk needs.

    Most bigrams have no entry, so a Bloom filter drops them before the join.
    """
    bloom_filter = build_bloom_filter(
        entries.select("key"), _FILTER_BITS_PER_KEY, _MAX_FILTER_BYTES
    )

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = tokenize(batch["text"].to_pylist())
            token_chunk_ids = batch["chunk"].to_numpy()[tokens.text]
            for chunk_id in pd.unique(token_chunk_ids):
                for level, keys in enumerate(level_keys(tokens)):
                    keys = pd.unique(keys[token_chunk_ids == chunk_id])
                    keys = keys[bloom_filter.might_contain(keys)]
                    id_columns = [
                        np.full(len(keys), chunk_id),
                        np.full(len(keys), level, np.int32),
                    ]
                    yield pa.record_batch(
                        [*id_columns, keys], ["chunk", "level", "key"]
                    )

    def extract_distinct_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys in coalesce_batches(extract_keys(batches), _KEYS_PER_CHUNK):
            groups = keys.group_by(keys.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return chunks.select("chunk", "text").mapInArrow(
        extract_distinct_keys, "chunk long, level int, key long"
    )
