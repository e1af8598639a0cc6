"""Partition vectors into overlapping clusters that each fit in one task.

Oversized cells are split recursively with k-means, assigning each vector to its nearest few
centroids. A cell that no longer shrinks enough is dense: it is hash-partitioned into shards, which
are compared pairwise. Its vectors within half the threshold angle of its centroid form a clique
(the ``crowd`` column). By the triangle inequality every pair in a clique is linked, so shards of
the same clique do not need to be compared with each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from faremill.llm.batches import to_matrix
from faremill.llm.pruned_graph import top_k_columns, normalize_vectors
from faremill.sources.scratch import materialize_lookup, materialize

NO_CLIQUE = ""

_ROWS_PER_BLOCK = 8192
_K_MEANS_ITERATIONS = 8
_HASH_BUCKETS = 2**40
_ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class ShardSettings:
    """Sharding parameters.

    Each split fits at most ``max_centres`` centroids, sampling about ``sample_per_centre`` vectors
    per centroid.
    """

    shard_size: int = 2048
    overlap: int = 2
    max_centres: int = 512
    sample_per_centre: int = 32


@dataclass(frozen=True)
class Shards:
    """Node-to-shard assignments (``seats``) and (host, guest) shard pairs to compare (``visits``).

    ``seats`` has one row per (node, shard), with the shard's ``cell``, all of the node's ``cells``,
    the node's clique (``crowd``), and whether the shard holds only a single clique (``crowded``).
    """

    seats: DataFrame
    visits: DataFrame


def build_cluster_shards(
    nodes: DataFrame, threshold: float, settings: ShardSettings
) -> Shards:
    """Shard (node, vector, cell) rows to search for pairs with cosine >= ``threshold``."""
    members = _partition_cells(nodes, math.acos(threshold), settings)
    cell_sizes = members.groupBy("cell").count()
    dense_cells = materialize_lookup(
        cell_sizes.filter(col("count") > settings.shard_size)
    )
    members = members.join(dense_cells, "cell", "left").withColumn(
        "dense", col("count").isNotNull()
    )
    clique = F.min(when(col("dense") & col("central"), col("cell")))
    node_cells = members.groupBy("node").agg(
        collect_list(struct("cell", "dense")).alias("homes"),
        coalesce(clique, lit(NO_CLIQUE)).alias("crowd"),
    )
    assignments = node_cells.select(
        "node", "crowd", col("homes.cell").alias("cells"), inline("homes")
    )
    part = when(col("dense"), col("crowd")).otherwise(NO_CLIQUE)
    assignments = materialize(assignments.withColumn("part", part))

    num_buckets = ceil(count("*") / settings.shard_size).alias("pieces")
    bucket_counts = materialize_lookup(
        assignments.filter("dense").groupBy("cell", "part").agg(num_buckets)
    )
    bucket = pmod(xxhash64("node", "cell"), coalesce("pieces", lit(1)))
    assignments = assignments.join(bucket_counts, ["cell", "part"], "left").select(
        "node",
        _shard_key(col("part"), bucket).alias("shard"),
        "cell",
        "cells",
        "crowd",
        (col("part") != NO_CLIQUE).alias("crowded"),
    )
    return Shards(assignments, _build_shard_pairs(bucket_counts))


def _shard_key(part: Column, bucket: Column) -> Column:
    return to_json(array("cell", part, bucket.cast("string")))


def _build_shard_pairs(bucket_counts: DataFrame) -> DataFrame:
    """Return each unordered pair of shards in a dense cell, except pairs within one clique."""
    guest_counts = bucket_counts.toDF("cell", "guest_part", "guest_pieces")
    part = col("part")
    guest_part = col("guest_part")
    pairs = bucket_counts.join(guest_counts, "cell").filter(
        (guest_part < part) | (guest_part == NO_CLIQUE)
    )
    pairs = pairs.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
    pairs = pairs.withColumn(
        "guest", explode(sequence(lit(0), col("guest_pieces") - 1))
    )
    return pairs.filter((guest_part < part) | (col("guest") < col("piece"))).select(
        _shard_key(part, col("piece")).alias("host"),
        _shard_key(guest_part, col("guest")).alias("guest"),
    )


def _partition_cells(
    nodes: DataFrame, max_angle: float, settings: ShardSettings
) -> DataFrame:
    """Recursively split oversized cells and return (node, cell, central) rows.

    A cell is only split again if it is at most half the size of its parent.
    """
    members = nodes.select("node", "vector", "cell")
    members = members.withColumns({"central": lit(False), "parent_size": lit(math.inf)})
    size, leaf_dfs = col("count"), []
    while True:
        cell_sizes = members.groupBy("cell", "parent_size").count()
        large_cells = cell_sizes.filter(
            (size > settings.shard_size) & (2 * size <= col("parent_size"))
        )
        large_cells = materialize_lookup(large_cells.select("cell", "count"))
        if large_cells.isEmpty():
            return reduce(DataFrame.union, leaf_dfs, members).select(
                "node", "cell", "central"
            )
        leaf_dfs.append(
            members.join(large_cells, "cell", "anti").select(*members.columns)
        )
        members = materialize(
            _split_large_cells(members, large_cells, max_angle, settings)
        )


def _split_large_cells(
    members: DataFrame,
    large_cells: DataFrame,
    max_angle: float,
    settings: ShardSettings,
) -> DataFrame:
    """Reassign the members of ``large_cells`` to child cells of about half a shard each."""
    target_centroids = ceil(2 * settings.overlap * col("count") / settings.shard_size)
    large_members = members.join(large_cells, "cell").withColumns(
        {
            "centres": least(target_centroids, lit(settings.max_centres)),
            "blocks": ceil(col("count") / _ROWS_PER_BLOCK),
            "lot": pmod(xxhash64("cell", "node"), lit(_HASH_BUCKETS)),
        }
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = normalize_vectors(to_matrix(sample.sort_by("lot")["vector"]))
        centroids = _fit_spherical_k_means(
            vectors, sample["centres"][0].as_py(), max_angle
        )
        return sample.select(["cell"])[:1].append_column(
            "fitted", pa.array([centroids.tobytes()])
        )

    def assign_block(block: pa.Table, centroids: pa.Table) -> pa.Table:
        return _assign_to_centroids(
            block, centroids["fitted"][0].as_py(), max_angle, settings.overlap
        )

    sample_fraction = settings.sample_per_centre * col("centres") / col("count")
    samples = large_members.filter(
        col("lot") < sample_fraction * _HASH_BUCKETS
    ).groupBy("cell")
    centroids_df = samples.applyInArrow(fit_centroids, "cell string, fitted binary")
    rows = large_members.select(
        *members.columns, "count", (col("lot") % col("blocks")).alias("block")
    )
    centroids_df = materialize(
        rows.select("cell", "block").distinct().join(centroids_df, "cell", "left")
    )
    blocks = rows.groupBy("cell", "block").cogroup(
        centroids_df.groupBy("cell", "block")
    )
    return blocks.applyInArrow(assign_block, members.schema)


def _fit_spherical_k_means(vectors: np.ndarray, k: int, max_angle: float) -> np.ndarray:
    """Fit spherical k-means, merging centroids within ``max_angle`` to avoid splitting cliques."""
    centroids = vectors[:k]
    for _ in range(_K_MEANS_ITERATIONS):
        distinct_ids = []
        for i, cosines in enumerate(centroids @ centroids.T):
            if (cosines[distinct_ids] < math.cos(max_angle)).all():
                distinct_ids.append(i)
        sums = np.zeros((len(distinct_ids), vectors.shape[1]))
        np.add.at(sums, (vectors @ centroids[distinct_ids].T).argmax(axis=1), vectors)
        centroids = normalize_vectors(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids[distinct_ids])
        )
    return centroids


def _assign_to_centroids(
    block: pa.Table, centroid_bytes: bytes | None, max_angle: float, overlap: int
) -> pa.Table:
    vectors = normalize_vectors(to_matrix(block["vector"]))
    dim = vectors.shape[1]
    # If the cell's sample was empty, use a single placeholder centroid so the cell is not split.
    centroids = (
        np.frombuffer(centroid_bytes).reshape(-1, dim)
        if centroid_bytes
        else np.eye(1, dim)
    )
    nearest, cosines = top_k_columns(vectors @ centroids.T, overlap)
    angles = np.arccos(np.clip(cosines, -1, 1))
    # Skip centroids more than 2 * max_angle farther away than the nearest one: they cannot be the
    # nearest centroid of any linked vector either.
    rows, ranks = np.nonzero(angles <= angles[:, :1] + 2 * max_angle)
    child_cells = pa.array(
        [f"{i}.{block['cell'][0].as_py()}" for i in range(len(centroids))]
    )
    return pa.table(
        {
            "node": block["node"].take(rows),
            "vector": block["vector"].take(rows),
            "cell": child_cells.take(nearest[rows, ranks]),
            "central": angles[rows, ranks] < max_angle / 2 - _ANGLE_MARGIN,
            "parent_size": block["count"].take(rows).cast(pa.float64()),
        }
    )
