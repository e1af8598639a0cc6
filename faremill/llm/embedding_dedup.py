"""Near-duplicate detection for embeddings, using a robust-pruned graph and a recall audit."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from faremill.llm.batches import to_matrix
from faremill.llm.cluster_shards import ShardSettings, build_cluster_shards
from faremill.llm.components import connected_components
from faremill.llm.graph_links import find_links
from faremill.llm.groups import SaltedGroups
from faremill.llm.pruned_graph import GraphSettings, normalize_vectors
from faremill.llm.samples import bounded_sample
from faremill.sources.scratch import materialize

_ROWS_AT_ONCE = 1024


@dataclass(frozen=True)
class RecallAuditSettings:
    """Settings for estimating recall by brute-force search on ``queries`` sampled vectors."""

    queries: int = 2048
    min_recall: float = 0.95
    attempts: int = 4


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    sharding: ShardSettings = ShardSettings(),
    graph: GraphSettings = GraphSettings(),
    audit: RecallAuditSettings = RecallAuditSettings(),
) -> DataFrame:
    """Link (vec_id, embedding, label) rows with the same label and cosine >= ``threshold``.

    Returns one row per vector with vec_id, n_links, component_id (the smallest id in its connected
    component), kept and audited_recall. There are no false positives. If the audited recall is too
    low, the search is retried with more overlap and a wider beam, and RuntimeError is raised once
    all attempts fail. Identical vectors are deduplicated before the search and are always linked.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or has
    a null or non-finite component. Vectors of different dimensions are never linked. Rows with the
    same id are deduplicated to the greatest (label, embedding). Empty input gives empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = materialize(_with_cells(embeddings))
    vector_groups = SaltedGroups(
        rows.filter(col("cell").isNotNull()), ["cell", "vector"], "vec_id"
    )
    nodes = materialize(
        vector_groups.summarise(node=F.min("vec_id"), weight=count("*"))
    )
    ground_truth = _count_true_links(nodes, threshold, audit.queries)

    for _ in range(audit.attempts):
        links = find_links(
            nodes, build_cluster_shards(nodes, threshold, sharding), threshold, graph
        )
        link_counts = materialize(
            links.groupBy("node").agg(F.sum("links").alias("links"))
        )
        if (recall := _estimate_recall(ground_truth, link_counts)) >= audit.min_recall:
            break
        sharding = replace(sharding, overlap=sharding.overlap + 1)
        graph = replace(graph, beam=2 * graph.beam)
    else:
        raise RuntimeError(f"recall stayed at {recall:.3f}, below {audit.min_recall}")

    roots = connected_components(links.select("node", "other").dropna())
    result = vector_groups.spread(
        nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    )
    result = result.unionByName(
        rows.filter(col("cell").isNull()), allowMissingColumns=True
    )
    component_id = coalesce("root", "node", "vec_id")
    return result.select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )


def _with_cells(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector, cell) rows, where ``cell`` is a blocking key (null never links)."""
    vec_id = col("vec_id").cast("long")
    vector = col("embedding")
    rows = embeddings.select(vec_id, struct("label", vector).alias("row"))
    deduplicated = (
        rows.filter(vec_id.isNotNull()).groupBy("vec_id").agg(F.max("row").alias("row"))
    )
    rows = deduplicated.union(rows.filter(vec_id.isNull())).select("vec_id", "row.*")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = vec_id.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    cell = concat(lit("/"), size(vector), lit("/"), col("label").cast("string"))
    return rows.select(
        "vec_id", vector.alias("vector"), when(is_valid, cell).alias("cell")
    )


def _count_true_links(
    nodes: DataFrame, threshold: float, num_queries: int
) -> DataFrame:
    """Compute ``true_links`` for a deterministic sample of nodes by blockwise exact search."""
    nodes = nodes.select("node", "cell", "vector", "weight")
    sample = bounded_sample(nodes, num_queries, "node").toArrow()
    queries_by_cell = {
        cell: (rows["node"].to_numpy(), normalize_vectors(to_matrix(rows["vector"])))
        for cell, rows in _group_by_cell(sample)
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {
            cell: np.zeros(len(ids), np.int64)
            for cell, (ids, _) in queries_by_cell.items()
        }
        query_cells = pa.array(list(queries_by_cell), pa.string())
        for batch in batches:
            for cell, rows in _group_by_cell(
                pa.table(batch.filter(pc.is_in(batch["cell"], query_cells)))
            ):
                ids, vectors = queries_by_cell[cell]
                for block in rows.to_batches(_ROWS_AT_ONCE):
                    is_match = (
                        vectors @ normalize_vectors(to_matrix(block["vector"])).T
                        >= threshold
                    )
                    is_match &= ids[:, None] != block["node"].to_numpy()
                    totals[cell] += is_match @ block["weight"].to_numpy()
        for cell, counts in totals.items():
            yield pa.record_batch(
                {"node": queries_by_cell[cell][0], "links": counts}
            ).filter(counts > 0)

    partial_counts = nodes.mapInArrow(count_matches, "node long, links long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))
    )


def _group_by_cell(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    table, start = table.sort_by("cell"), 0
    for group in pc.value_counts(table["cell"]).to_pylist():
        yield group["values"], table.slice(start, group["counts"])
        start += group["counts"]


def _estimate_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float:
    """Return the lower of micro-averaged (per link) and macro-averaged (per vector) recall."""
    found_links = zeroifnull("links")
    true_links = col("true_links")
    recall = least(
        F.sum(found_links) / F.sum(true_links), avg(found_links / true_links), lit(1.0)
    )
    return ground_truth.join(link_counts, "node", "left").agg(recall).first()[0]
