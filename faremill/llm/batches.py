"""Utilities for processing Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import from_arrow_type

_SLICE_BYTES = 2**20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return coalesce(text, lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices that exceed ``limit`` by at most the size of their last row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about 1 MiB of ``text``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(pc.binary_length(batch["text"]).to_numpy())
        )


def map_texts(
    func: Callable[[list[bytes]], Sequence],
    text: Column | str,
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to about 1 MiB of texts at a time, producing one value per text."""

    @arrow_udf(from_arrow_type(return_type))
    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy())
        values = [
            pa.array(func(texts[rows].to_pylist()), return_type) for rows in slices
        ]
        return pa.chunked_array(values, return_type).combine_chunks()

    return apply(to_utf8_bytes(text))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table once they reach ``min_rows``. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(lists), dtype=np.float64).reshape(len(lists), -1)
