"""Find near-duplicate pairs among sharded vectors using a merged proximity graph.

Each shard builds its own graph, and each node's edges are unioned across its shards. Every shard
member is then queried against that shard's subgraph of the merged graph, extended with adjacent
near duplicates from outside the shard. Matches are verified in double precision. Instead of all
pairs, a task emits per-node link counts and a small set of edges that preserves connectivity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    col,
    collect_list,
    explode,
    flatten,
    lit,
)

from faremill.llm.batches import to_list_array, to_matrix
from faremill.llm.cluster_shards import NO_CLIQUE, Shards
from faremill.llm.components import to_star_edges
from faremill.llm.groups import SaltedGroups
from faremill.llm.pruned_graph import (
    GraphSettings,
    ProximityGraph,
    build_edges,
    paired_dot_products,
    normalize_vectors,
)
from faremill.sources.scratch import materialize_lookup, materialize

# Searches run in single precision, so they use a slightly looser threshold than verification.
_COSINE_TOLERANCE = 1e-4
_MEMBER, _OUTSIDER, _GUEST = range(3)


def find_links(
    nodes: DataFrame, shards: Shards, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return link records (node, other, links) for the input rows (node, vector, weight).

    Summing ``links`` per node gives the total weight of its matches. Rows with a non-null
    ``other`` are edges that form the same connected components as the full set of pairs.
    """
    shard_rows = shards.seats.join(nodes.select("node", "vector", "weight"), "node")
    shard_rows = materialize(
        shard_rows.join(_build_merged_graph(shard_rows, threshold, settings), "node")
    )

    def run_search_task(task: pa.Table) -> pa.Table:
        task = task.sort_by([("role", "ascending"), ("node", "ascending")])
        return _count_pair_links(
            task, *_find_verified_pairs(task, threshold, settings.beam)
        )

    tasks = _build_search_tasks(shard_rows, shards.visits).groupBy("host", "guest")
    links = materialize(
        tasks.applyInArrow(run_search_task, "node long, other long, links long")
    )
    is_count = col("other").isNull()
    return (
        links.filter(is_count)
        .union(links.filter(~is_count).distinct())
        .union(_find_clique_links(shard_rows))
    )


def _build_merged_graph(
    shard_rows: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return each node's ``neighbours`` across shards, and the ``close`` subset within threshold."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        ids = shard["node"].to_numpy()
        vectors = normalize_vectors(to_matrix(shard["vector"])).astype(np.float32)
        edges = np.stack(build_edges(vectors, threshold - _COSINE_TOLERANCE, settings))
        sources, targets = edges[:, np.argsort(edges[0], kind="stable")]
        is_close = (
            paired_dot_products(vectors, sources, vectors, targets)
            >= threshold - _COSINE_TOLERANCE
        )
        adjacency_lists = [
            to_list_array(
                ids[targets[selector]],
                np.bincount(sources[selector], minlength=len(ids)),
            )
            for selector in (slice(None), is_close)
        ]
        return pa.table([ids, *adjacency_lists], names=["node", "neighbours", "close"])

    shards = shard_rows.select("shard", "node", "vector").groupBy("shard")
    adjacency = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>, close array<long>"
    )
    return adjacency.groupBy("node").agg(
        *(
            array_distinct(flatten(collect_list(name))).alias(name)
            for name in adjacency.columns[1:]
        )
    )


def _build_search_tasks(shard_rows: DataFrame, shard_pairs: DataFrame) -> DataFrame:
    """Build the input rows for within-shard searches and cross-shard searches.

    In a cross-shard search, members of the ``guest`` shard query the ``host`` shard's graph.
    """

    def with_role(role: int, df: DataFrame) -> DataFrame:
        columns = ["cell", "node", "vector", "weight", "cells", "crowd", "neighbours"]
        return df.select("host", "guest", lit(role).alias("role"), *columns)

    shard = col("shard")
    shard_pairs = materialize_lookup(shard_pairs)
    local_members = shard_rows.filter(~col("crowded")).withColumns(
        {"host": shard, "guest": shard}
    )
    close_nodes = local_members.select(
        "host", "guest", "cell", explode("close").alias("node")
    ).distinct()
    nodes = shard_rows.filter(col("cell") == array_min("cells")).drop("cell")
    external_nodes = close_nodes.join(nodes, "node").filter(
        ~array_contains("cells", col("cell"))
    )
    return (
        with_role(_MEMBER, local_members)
        .union(with_role(_OUTSIDER, external_nodes))
        .union(with_role(_MEMBER, shard_rows.join(shard_pairs, shard == col("host"))))
        .union(with_role(_GUEST, shard_rows.join(shard_pairs, shard == col("guest"))))
    )


def _find_clique_links(shard_rows: DataFrame) -> DataFrame:
    """Return the link records within each clique (``crowd``), whose members all match each other."""
    members = shard_rows.filter(col("cell") == col("crowd")).select(
        "node", "weight", "crowd"
    )
    cliques = SaltedGroups(members, ["crowd"], "node")
    members = cliques.spread(
        cliques.summarise(other=F.min("node"), total=F.sum("weight"))
    )
    return members.select(
        "node", "other", (col("total") - col("weight")).alias("links")
    )


def _find_verified_pairs(
    task: pa.Table, threshold: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the task's searches and return the row indices of each distinct verified pair."""
    exact_vectors = normalize_vectors(to_matrix(task["vector"]))
    vectors = exact_vectors.astype(np.float32)
    roles = task["role"].to_numpy()
    host_rows = task[: int((roles != _GUEST).sum())]
    adjacency = host_rows["neighbours"].combine_chunks()
    sources = pc.list_parent_indices(adjacency).to_numpy()
    targets = (
        pc.index_in(adjacency.flatten(), host_rows["node"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    graph = ProximityGraph(
        vectors[: len(host_rows)], sources[targets >= 0], targets[targets >= 0]
    )

    query_indices = np.flatnonzero(
        roles == (_GUEST if len(host_rows) < len(task) else _MEMBER)
    )
    result_batches = graph.search(
        vectors[query_indices], threshold - _COSINE_TOLERANCE, beam
    )
    matches = np.vstack(
        [cosines >= threshold - _COSINE_TOLERANCE for _, cosines in result_batches]
    )
    if len(host_rows) == len(task):
        member_matches = matches[:, : len(query_indices)]
        member_matches[:] = np.triu(member_matches | member_matches.T, 1)
    left, right = np.nonzero(matches)
    is_verified = (
        paired_dot_products(exact_vectors, query_indices[left], exact_vectors, right)
        >= threshold
    )
    return query_indices[left[is_verified]], right[is_verified]


def _count_pair_links(task: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Count each pair only in its first shared cell, or emit it as an edge if it shares no cell."""
    ids = task["node"].to_numpy()
    weights = task["weight"].to_numpy()
    clique_codes = np.unique(
        [NO_CLIQUE, *task["crowd"].to_pylist()], return_inverse=True
    )[1][1:]
    no_shared_clique = (clique_codes[left] != clique_codes[right]) | (
        clique_codes[left] == 0
    )
    pairs = np.stack([left[no_shared_clique], right[no_shared_clique]])
    is_first_cell, no_shared_cell = _check_first_shared_cell(task, *pairs)

    node, other = np.hstack([pairs[:, is_first_cell], pairs[::-1, is_first_cell]])
    counts = np.bincount(node, weights[other], len(ids)).astype(np.int64)
    leaves, roots = to_star_edges(*pairs[:, is_first_cell])
    node, other = np.hstack([pairs[:, no_shared_cell], pairs[::-1, no_shared_cell]])
    parts = [
        [
            ids[counts > 0],
            pa.nulls(np.count_nonzero(counts), pa.int64()),
            counts[counts > 0],
        ],
        [ids[leaves], ids[roots], np.zeros(len(leaves), np.int64)],
        [ids[node], ids[other], weights[other]],
    ]
    return pa.concat_tables(
        pa.table(part, names=["node", "other", "links"]) for part in parts
    )


def _check_first_shared_cell(
    task: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: pairs whose first shared cell is the task's, and pairs that share none."""
    cell_lists = task["cells"].combine_chunks()
    cell_ids, codes = np.unique(
        cell_lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True
    )
    lengths = cell_lists.value_lengths().to_numpy()
    sentinel = len(cell_ids)
    cells = np.full((len(task), lengths.max()), sentinel, np.int32)
    cells[np.arange(cells.shape[1]) < lengths[:, None]] = codes
    first_shared = np.full(len(left), sentinel, np.int32)
    for left_column in cells.T:
        left_cells = left_column[left]
        for right_column in cells.T:
            np.minimum(
                first_shared,
                left_cells,
                out=first_shared,
                where=left_cells == right_column[right],
            )
    return (
        first_shared == np.searchsorted(cell_ids, task["cell"][0].as_py()),
        first_shared == sentinel,
    )
