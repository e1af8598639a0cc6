"""Distributed connected components, without collecting the graph on any one machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Two steps alternate:
each task contracts its partition's edges into stars, then pointer jumping redirects every edge to
its grandparent. The number of iterations is logarithmic in the length of the longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from faremill.llm.batches import coalesce_batches
from faremill.sources.scratch import materialize_lookup, materialize

LINK_SCHEMA = "node long, parent long"
_LINKS_AT_ONCE = 2**19


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` is an edge list with two non-null id columns. Direction is ignored and duplicates are
    allowed. The result is materialized with `materialize_lookup`.
    """
    links = materialize(links)
    # There are far fewer edges than source rows, and contraction works best on full partitions.
    links = links.coalesce(1 + links.count() // _LINKS_AT_ONCE)
    while not _is_star_forest(links := materialize(_contract_partitions(links))):
        parents = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        redirected = links.join(materialize_lookup(parents), "parent", "left")
        redirected = redirected.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        # Contract before the shuffle to limit skew: a high-degree node keeps one edge per task.
        # Sort so that a retried task emits exactly the same edges.
        links = _contract_partitions(
            redirected.sortWithinPartitions("parent", "node")
        ).repartition("node")
    return materialize_lookup(links.toDF("node", "root"))


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = root != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[root[is_leaf]]])


def to_link_batch(links: np.ndarray) -> pa.RecordBatch:
    """Convert the (2, n) edge array from `to_star_edges` to a record batch with `LINK_SCHEMA`."""
    return pa.record_batch(list(links), names=["node", "parent"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("has_parent", "id")
    )
    is_inner = (F.max("has_parent") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )


def _contract_partitions(links: DataFrame) -> DataFrame:
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, _LINKS_AT_ONCE):
            endpoints = (np.asarray(column, dtype=np.int64) for column in table.columns)
            yield to_link_batch(to_star_edges(*endpoints))

    return links.mapInArrow(contract, LINK_SCHEMA)
