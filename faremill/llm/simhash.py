"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): two
fingerprints within the Hamming radius match under at least one mask, so no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    lower,
    lpad,
    when,
    xxhash64,
)

from faremill.llm.batches import coalesce_batches, map_texts
from faremill.llm.components import (
    LINK_SCHEMA,
    connected_components,
    to_link_batch,
    to_star_edges,
)
from faremill.llm.groups import SaltedGroups, keep_representatives
from faremill.sources.scratch import materialize_lookup, materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_ROWS_AT_ONCE = 2**17
_BUCKET_KEYS = ["mask", "key"]


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 512,
) -> DataFrame:
    """Cluster rows (doc_id, text) by linking fingerprints within Hamming distance ``max_distance``.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest id in the row's
    connected component. Buckets with more than ``bucket_size`` distinct fingerprints are split by
    additional masks, which does not affect the result.

    Null and blank texts have fingerprint zero, which is matched like any other. Texts are not
    truncated. Duplicate rows are preserved, and rows that share an id may share its edges. A row
    with a null id adds no edges: it takes the component of an identical fingerprint, or null if
    there is none. Empty input produces empty output.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    groups = SaltedGroups(materialize(fingerprints), ["fingerprint"], "doc_id")
    nodes = materialize(groups.summarise(node=F.min("doc_id").cast("long")))
    valid_nodes = nodes.select("node", "fingerprint").dropna()
    components = connected_components(
        link_fingerprints(valid_nodes, max_distance, bucket_size)
    )
    return groups.spread(nodes.join(components, "node", "left")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        coalesce("root", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, preserving all columns.

    See `find_near_copies` and `keep_representatives` for edge cases.
    """
    clusters = find_near_copies(docs, shingle_words, max_distance)
    return keep_representatives(docs, clusters, "component_id")


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Words are
    split on ASCII whitespace, and only A-Z is lowercased. A text with too few words is one shingle.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[int]:
        return [
            _compute_fingerprint(text.lower().split(), shingle_words) for text in texts
        ]

    return map_texts(compute_fingerprints, text, pa.int64())


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return masks containing ``fixed_mask``; any ``radius`` other bits are all unset in some mask.

    Each free bit is assigned a non-zero vector of radius + 1 bits, and belongs to mask v if its dot
    product with v is odd. Any ``radius`` vectors are all orthogonal to some non-zero v.
    """
    num_masks = 2 ** (radius + 1) - 1
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    vectors = {bit: index % num_masks + 1 for index, bit in enumerate(free_bits)}
    masks = (
        sum(1 << bit for bit, vector in vectors.items() if (vector & v).bit_count() % 2)
        for v in range(1, num_masks + 1)
    )
    return sorted({fixed_mask | int(np.uint64(mask).view(np.int64)) for mask in masks})


def link_fingerprints(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Return edges with the same connected components as linking all pairs within ``radius``.

    ``nodes`` has the columns (node, fingerprint). Two fingerprints in one bucket differ only in
    bits outside its mask, so an oversized bucket is split by a second set of covering masks over
    those bits. At radius 3 that leaves at most 16 unmasked bits, so no bucket can hold more than
    65,536 distinct fingerprints.
    """

    def apply_masks(masks: Column, df: DataFrame) -> DataFrame:
        exploded = df.select("node", "fingerprint", explode(masks).alias("mask"))
        return exploded.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))

    masks = covering_masks(radius)
    refined_masks = create_map(
        *chain.from_iterable(
            (lit(mask), lit(covering_masks(radius, mask))) for mask in masks
        )
    )
    hash_tables = apply_masks(lit(masks).cast("array<long>"), nodes)
    oversized_buckets = (
        hash_tables.groupBy(*_BUCKET_KEYS).count().filter(col("count") > bucket_size)
    )
    flagged = hash_tables.join(
        materialize_lookup(oversized_buckets), _BUCKET_KEYS, "left"
    )
    final_masks = when(col("count").isNull(), array("mask")).otherwise(
        refined_masks[col("mask")]
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _iter_complete_buckets(batches):
            yield to_link_batch(_link_within_buckets(*rows, radius))

    # Hash collisions are harmless: the colliding buckets are searched together.
    buckets = apply_masks(final_masks, flagged).select(
        xxhash64(*_BUCKET_KEYS).alias("bucket"), "fingerprint", "node"
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(find_edges, LINK_SCHEMA)


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    shingle_count = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        shingle_count += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted rows as (bucket, fingerprint, node) arrays without splitting any bucket."""
    pending = np.empty((3, 0), np.int64)
    for chunk in coalesce_batches(batches, _ROWS_AT_ONCE):
        rows = np.hstack(
            [pending, np.stack([column.to_numpy() for column in chunk.columns])]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _link_within_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, nodes: np.ndarray, radius: int
) -> np.ndarray:
    """Link pairs within ``radius`` in each bucket by comparing rows at increasing offsets."""
    bits = fingerprints.view(np.uint64)
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    indices, offset = np.arange(len(nodes)), 1
    edges = [np.empty((2, 0), np.int64)]
    unmerged_count = 0
    while len(indices := indices[indices + offset < bucket_ends[indices]]):
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
        ]
        edges.append(np.stack([nodes[matches], nodes[matches + offset]]))
        unmerged_count = unmerged_count + len(matches)
        offset = offset + 1
        if unmerged_count > _ROWS_AT_ONCE:
            edges = [to_star_edges(*np.hstack(edges))]
            unmerged_count = 0
    return to_star_edges(*np.hstack(edges))
