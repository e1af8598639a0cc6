"""A blocked Bloom filter, which stores all the bits for a key in one cache line.

Based on Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007). A
key's hash selects a block of eight 64-bit words, and one bit in each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as a matrix with one row of eight words per block."""

    blocks: np.ndarray

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        block_ids, masks = _locate_bits(hashes, len(self.blocks))
        return (self.blocks[block_ids] & masks).all(axis=1)


def build_bloom_filter(
    hashes: DataFrame, bits_per_key: float, max_bytes: int
) -> BlockedBloomFilter:
    """Build a filter from a single column of 64-bit hashes, merging blocks on the executors.

    The size is capped at ``max_bytes``; beyond that, more keys only raise the false positive rate.
    """
    target_bytes = math.ceil(hashes.count() * bits_per_key / 8)
    blocks = np.zeros(
        (max(1, min(target_bytes, max_bytes) // _BLOCK_BYTES), len(_WORD_COLUMNS)),
        np.int64,
    )
    num_blocks = len(blocks)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, masks = _locate_bits(batch.column(0).to_numpy(), num_blocks)
            yield pa.record_batch(
                [block_ids, *masks.T], names=["block", *_WORD_COLUMNS]
            )

    masks_df = hashes.mapInArrow(
        compute_masks, ", ".join(f"{name} long" for name in ["block", *_WORD_COLUMNS])
    )
    merged = (
        masks_df.groupBy("block")
        .agg(*(bit_or(word) for word in _WORD_COLUMNS))
        .toArrow()
    )
    block_ids, *words = (column.to_numpy() for column in merged.columns)
    blocks[block_ids] = np.stack(words, axis=1)
    return BlockedBloomFilter(blocks)


def _locate_bits(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = (hashes.view(np.uint64) * _HASH_MULTIPLIER).view(np.int64)
    positions = mixed_hashes[:, None] >> (58 - 6 * np.arange(len(_WORD_COLUMNS))) & 63
    return hashes % num_blocks, 1 << positions
