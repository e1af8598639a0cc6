"""A flat proximity graph for range search over the unit vectors of one shard.

The graph is built as in Subramanya et al., "DiskANN" (2019): start from random edges, search for
every node from the medoid, and robust-prune the visited nodes. Searches treat edges as undirected
and are vectorized over batches of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_QUERY_BATCH_SIZE = 64
_MAX_BATCH_ELEMENTS = 2**17
_UNVISITED = -np.inf


@dataclass(frozen=True)
class GraphSettings:
    """The maximum out-degree, pruning factor and beam width (out-of-range nodes a search keeps)."""

    degree: int = 16
    alpha: float = 1.2
    beam: int = 16


class ProximityGraph:
    """A graph over unit vectors, with edges given as ``sources`` and ``targets`` row indices."""

    def __init__(
        self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        self.vectors = vectors
        self.medoid = int((vectors @ vectors.sum(axis=0)).argmax())
        num_nodes = len(vectors)
        edges = np.unique(
            np.concatenate(
                [sources * num_nodes + targets, targets * num_nodes + sources]
            )
        )
        self._neighbours = edges % num_nodes
        self._starts = np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes)

    def search(
        self, queries: np.ndarray, radius: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query indices and their cosines to each node, with -inf if unvisited.

        A search starts at the medoid and expands its best ``beam`` nodes until none is unexpanded.
        Nodes with a cosine of at least ``radius`` are also expanded but do not count towards the
        beam width, so there is no limit on the number of matches.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            indices = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            yield indices, self._walk(
                queries[indices], radius, min(beam, len(self.vectors))
            )

    def _walk(self, queries: np.ndarray, radius: float, beam: int) -> np.ndarray:
        cosines = np.full((len(queries), len(self.vectors)), _UNVISITED, np.float32)
        cosines[:, self.medoid] = queries @ self.vectors[self.medoid]
        expanded = np.zeros(cosines.shape, bool)
        while True:
            visited = cosines > _UNVISITED
            out_of_range = np.where(cosines < radius, cosines, _UNVISITED)
            beam_cutoff = np.partition(out_of_range, -beam, axis=1)[:, -beam, None]
            query, node = _nonzero_indices(
                visited & (cosines >= beam_cutoff) & ~expanded
            )
            if not len(node):
                return cosines
            expanded[query, node] = True
            degrees = self._starts[node + 1] - self._starts[node]
            edge_offsets = np.repeat(
                self._starts[node + 1] - np.cumsum(degrees), degrees
            )
            reached = np.zeros(cosines.shape, bool)
            reached[
                np.repeat(query, degrees),
                self._neighbours[edge_offsets + np.arange(len(edge_offsets))],
            ] = 1
            query, node = _nonzero_indices(reached & ~visited)
            cosines[query, node] = paired_dot_products(
                queries, query, self.vectors, node
            )


def build_edges(
    vectors: np.ndarray, radius: float, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build at most ``degree`` outgoing edges per unit vector and return (sources, targets)."""
    sources = np.repeat(np.arange(len(vectors)), settings.degree)
    targets = np.random.default_rng(len(vectors)).integers(
        len(vectors), size=len(sources)
    )
    for alpha in (1.0, settings.alpha):
        batches = ProximityGraph(vectors, sources, targets).search(
            vectors, radius, settings.beam
        )
        pruned = [
            _prune_candidates(vectors, *batch, radius, settings.degree, alpha)
            for batch in batches
        ]
        sources, targets = np.hstack(pruned)
    return sources, targets


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given pair of rows."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_rows[batch]], right[right_rows[batch]]
        )
    return products


def top_k_columns(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k`` entries, in descending order."""
    k = min(k, values.shape[1])
    columns = np.argpartition(-values, k - 1, axis=1)[:, :k]
    order = np.argsort(
        -np.take_along_axis(values, columns, axis=1), axis=1, kind="stable"
    )
    columns = np.take_along_axis(columns, order, axis=1)
    return columns, np.take_along_axis(values, columns, axis=1)


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _prune_candidates(
    vectors: np.ndarray,
    nodes: np.ndarray,
    cosines: np.ndarray,
    radius: float,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's outgoing edges by robust pruning.

    Repeatedly link the node to its nearest candidate, then drop the candidates that are at least
    ``alpha`` times closer to that neighbour than to the node. Near duplicates may use only half of
    a node's edges, so that a dense cluster stays connected to the rest of the graph.
    """
    rows = np.arange(len(nodes))
    cosines[rows, nodes] = _UNVISITED
    in_range = top_k_columns(
        np.where(cosines >= radius, cosines, _UNVISITED), (degree + 1) // 2
    )
    out_of_range = top_k_columns(
        np.where(cosines < radius, cosines, _UNVISITED), 3 * degree
    )
    candidates, candidate_cosines = (
        np.hstack(parts) for parts in zip(in_range, out_of_range)
    )
    pairwise_cosines = vectors[candidates] @ vectors[candidates].transpose(0, 2, 1)
    remaining = candidate_cosines > _UNVISITED
    edges = []
    for _ in range(degree):
        nearest = remaining.argmax(axis=1)
        edges.append(
            np.stack([nodes, candidates[rows, nearest]])[:, remaining[rows, nearest]]
        )
        # For unit vectors, the squared distance is 2 * (1 - cosine).
        remaining &= (
            alpha**2 * (1 - pairwise_cosines[rows, nearest]) > 1 - candidate_cosines
        )
        remaining[rows, nearest] = False
    return np.hstack(edges)
