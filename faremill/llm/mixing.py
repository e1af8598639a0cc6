"""Mix sources to target weights so that every output shard is an unbiased sample of the mix.

Each source's documents are concatenated in a seeded order, repeated up to the source's target word
count, and split into blocks. A binary tree over the shards then divides the sources' block quotas:
at each node, the left child gets a multivariate hypergeometric sample. This gives each shard the
composition that a global shuffle of blocks would, while keeping all quotas exact. Each shard takes
its own range of each source's permuted blocks, and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from faremill.functions.numbers import integer_divide
from faremill.llm.batches import map_texts
from faremill.operators.ordering import with_running_total
from faremill.sources.scratch import materialize_lookup, materialize

_LEVELS_PER_PASS = 8

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_STRIDE = 2_654_435_761


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` of all words, using a document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    shard_words: int = 2**24
    min_shards: int = 64
    blocks_per_shard: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The documents sampled for a mix and their shard assignments.

    ``documents`` has a unique ``row`` id for each input row, with its doc_id, size, source_size and
    its source's target. ``placements`` has row, doc_id, content, shard and position for each copy.
    """

    documents: DataFrame
    placements: DataFrame
    shards: int


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, source, text) using word-count ``weights`` (source, weight).

    If a source reaches its epoch limit, the shortfall is redistributed to the others by weight. A
    source misses its target by at most half a document plus one word. The result is deterministic
    for a given seed.

    Null is treated as a regular source. Multiple weights for a source are summed, and sources
    without a positive weight are excluded. Null and blank texts have no words and are never
    sampled; long texts are never truncated. Duplicate rows and rows with a null id count as
    documents. Empty input produces an empty mix.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("origin")
    word_count = map_texts(
        lambda texts: [len(text.split()) for text in texts], "text", pa.int64()
    )
    doc_sizes = materialize(
        docs.select("doc_id", source_key, word_count.alias("size"), _content_hash())
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = sources.join(weights, "origin", "left")
    sources = _with_target_words(
        sources.withColumn("weight", greatest("weight", lit(0))), settings
    )

    total_words = sources.agg(F.sum(ceil("target"))).first()[0] or 1
    num_shards = max(settings.min_shards, math.ceil(total_words / settings.shard_words))
    block_words = math.ceil(total_words / (num_shards * settings.blocks_per_shard))

    ranked = doc_sizes.withColumn("rank", xxhash64("content", lit(settings.seed)))
    ordered_docs = with_running_total(
        ranked, ["origin"], ["rank", "doc_id"], col("size")
    )
    ordered_docs = ordered_docs.join(materialize_lookup(sources), "origin")
    ordered_docs = materialize(
        ordered_docs.withColumn("row", monotonically_increasing_id())
    )

    quotas = sources.select("origin", ceil(ceil("target") / block_words).alias("quota"))
    blocks = assign_blocks_to_shards(quotas, num_shards, settings.seed)
    copies = _explode_epochs(ordered_docs, block_words).join(
        blocks, ["origin", "block"]
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64("rank", "epoch"), "doc_id"
    )
    position = (F.row_number().over(shuffle_window) - 1).alias("position")
    return MixPlan(
        documents=ordered_docs.select("row", "doc_id", "size", "source_size", "target"),
        placements=materialize(
            copies.select("row", "doc_id", "content", "shard", position)
        ),
        shards=num_shards,
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return doc_id, size, source_size, target and sampled words (``taken``) per input row."""
    copy_counts = plan.placements.groupBy("row").agg(count("*").alias("copies"))
    sampled_words = (col("size") * zeroifnull("copies")).alias("taken")
    return plan.documents.join(copy_counts, "row", "left").select(
        "doc_id", "size", "source_size", "target", sampled_words
    )


def materialize_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Apply a plan to the ``docs`` it was built for, keeping all columns, one partition per shard."""
    keyed_docs = docs.select(
        struct("doc_id", _content_hash()).alias("key"), struct("*").alias("document")
    )
    placements = plan.placements.select(
        struct("doc_id", "content").alias("key"), "shard", "position"
    )
    sharded_docs = keyed_docs.join(
        materialize_lookup(placements), "key"
    ).repartitionById(plan.shards, "shard")
    # Duplicate rows share a join key and fan out in the join, so keep one row per position.
    row_number = F.row_number().over(
        Window.partitionBy("shard", "position").orderBy("key")
    )
    sharded_docs = sharded_docs.withColumn("claim", row_number).filter(
        col("claim") == 1
    )
    return sharded_docs.sortWithinPartitions("shard", "position").select("document.*")


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign each ``block`` from 0 to quota - 1 of the rows (origin, quota) to one ``shard``.

    Block counts per shard differ by at most one. The tree is expanded eight levels per pass, with
    each subtree in a separate task that holds one row per source.
    """
    nodes = quotas.filter(col("quota") > 0).select(
        "origin",
        "quota",
        lit(0).cast("long").alias("shard"),
        lit(num_shards).cast("long").alias("width"),
        lit(0).cast("long").alias("start"),
        col("quota").alias("count"),
    )

    def expand_subtree(node: pa.Table) -> pa.Table:
        return pa.concat_tables(
            _split_node(node.sort_by("origin"), _LEVELS_PER_PASS, seed)
        )

    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_PASS):
        nodes = nodes.groupBy("shard").applyInArrow(expand_subtree, nodes.schema)
    last_draw = col("start") + col("count") - 1
    draws = nodes.withColumn("draw", explode(sequence("start", last_draw)))
    block = pmod(col("draw") * _STRIDE + F.hash("origin", lit(seed)), col("quota"))
    return draws.select("origin", block.alias("block"), col("shard").cast("int"))


def _content_hash() -> Column:
    return xxhash64("doc_id", "source", "text").alias("content")


def _with_target_words(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    sources = materialize(sources)
    max_words = col("source_size") * settings.max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_words = F.sum("source_size") * settings.share - F.sum(
            max_words * is_capped.cast("long")
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, words_per_weight * weight)
            )
        words_per_weight = next_estimate


def _explode_epochs(ordered_docs: DataFrame, block_words: int) -> DataFrame:
    """Emit a row for each epoch in which a document's midpoint falls before its source's target."""
    midpoint = col("running_total") - col("size") + integer_divide(col("size"), 2)
    remaining_words = ceil("target") - 1 - midpoint
    epochs = sequence(lit(0), integer_divide(remaining_words, col("source_size")))
    copies = ordered_docs.filter((col("size") > 0) & (remaining_words >= 0)).withColumn(
        "epoch", explode(epochs)
    )
    word_offset = midpoint + col("epoch") * col("source_size")
    return copies.withColumn("block", integer_divide(word_offset, block_words))


def _split_node(node: pa.Table, levels: int, seed: int) -> Iterator[pa.Table]:
    """Recursively split a tree node and yield its descendants up to ``levels`` levels down.

    A node assigns each source's draws in [start, start + count) to a contiguous range of shards.
    """
    shard = node["shard"][0].as_py()
    width = node["width"][0].as_py()
    if width == 1 or levels == 0:
        yield node
        return
    starts = node["start"].to_numpy()
    counts = node["count"].to_numpy()
    half = width // 2
    rng = np.random.default_rng([seed, shard, width])
    left = rng.multivariate_hypergeometric(counts, counts.sum() * half // width)
    right = counts - left
    for child in (shard, half, starts, left), (
        shard + half,
        width - half,
        starts + left,
        right,
    ):
        columns = [node["origin"], node["quota"], *np.broadcast_arrays(*child)]
        if (
            child_node := pa.table(columns, schema=node.schema).filter(child[-1] > 0)
        ).num_rows:
            yield from _split_node(child_node, levels - 1, seed)
