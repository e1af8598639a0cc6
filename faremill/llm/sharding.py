"""Split an ordered corpus into shards, minimising the size of the largest shard.

Identical texts form a group that must stay in one shard. The executors sort the groups and compute
their cumulative sizes. A binary search then finds the smallest capacity at which greedy packing
fits all groups. It collects only the group boundaries near its split points.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Collection
from itertools import chain, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from faremill.functions.numbers import integer_divide
from faremill.llm.batches import to_utf8_bytes
from faremill.llm.groups import SaltedGroups
from faremill.operators.ordering import with_running_totals
from faremill.sources.scratch import materialize


def assign_shards(docs: DataFrame, shards: int, fan_out: int = 1024) -> DataFrame:
    """Assign each row (doc_id, text) a ``shard`` and a consecutive ``slot`` in it, both zero-based.

    The result also has doc_id, ``size`` (UTF-8 bytes plus one for a separator) and ``text_crc32``.
    Groups are ordered by their smallest id. If a very large group determines the capacity and
    leaves shards unused, they are used to split the largest remaining shards in two; a shard stays
    empty only if there are too few groups. ``fan_out`` is the number of boundaries fetched at a
    time around a split point, and does not affect the result.

    Null text is treated as empty, and texts are never split. Duplicate rows each get a slot, and
    null ids sort first. Empty input produces empty output.
    """
    if shards < 1 or fan_out < 2:
        raise ValueError("shards must be at least 1, and fan_out at least 2")
    ranked = materialize(_with_rank_and_offset(docs))
    boundaries = _BoundaryIndex(ranked, fan_out)
    first_ranks = np.array([boundaries.rank_at(cut) for cut in boundaries.cuts(shards)])

    @arrow_udf("shard int, slot long")
    def get_shard_and_slot(ranks: pa.Array) -> pa.Array:
        shard = np.searchsorted(first_ranks, ranks, side="right") - 1
        fields = [shard.astype(np.int32), ranks.to_numpy() - first_ranks[shard]]
        return pa.StructArray.from_arrays(fields, names=["shard", "slot"])

    assigned = ranked.withColumn("place", get_shard_and_slot("rank"))
    return assigned.select("doc_id", "size", "text_crc32", "place.*")


def _with_rank_and_offset(docs: DataFrame) -> DataFrame:
    """Add the global ``rank``, the byte offset ``start`` and the first-in-group flag ``leads``."""
    text = to_utf8_bytes("text")
    rows = docs.select(
        "doc_id",
        monotonically_increasing_id().alias("row"),
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    groups = SaltedGroups(materialize(rows), ["digest"], "row")
    row_key = struct("doc_id", "row")
    rows = groups.spread(groups.summarise(leader=F.min(row_key)))
    leader = col("leader")
    rows = rows.withColumns({"first_id": leader["doc_id"], "leads": leader == row_key})
    order_by = ["first_id", "digest", "doc_id", "row"]
    cumulative = with_running_totals(
        rows.drop("leader"), [], order_by, bytes=col("size"), rows=lit(1)
    )
    return cumulative.select(
        "doc_id",
        "size",
        "text_crc32",
        "leads",
        (col("running_rows") - 1).alias("rank"),
        (col("running_bytes") - col("size")).alias("start"),
    )


class _BoundaryBlock(NamedTuple):
    """The first and last group boundaries in a block of ``stride`` consecutive rows."""

    low: int
    high: int
    low_rank: int
    high_rank: int
    stride: int


class _BoundaryIndex:
    """A sparse index of the byte offsets that are valid split points, refined on demand."""

    def __init__(self, line: DataFrame, fan_out: int) -> None:
        self._leaders = line.filter("leads")
        self._fan_out = fan_out
        row_count, self._total = line.agg(count("*"), zeroifnull(F.sum("size"))).first()
        stride = fan_out
        while stride < row_count:
            stride *= fan_out
        sentinel = _BoundaryBlock(self._total, self._total, row_count, row_count, 1)
        self._cells = sorted([*self._fetch(stride, [0]), sentinel])

    def cuts(self, shards: int) -> list[int]:
        """Return the start offset of each shard, followed by the end offset of the last."""
        ranges = set(pairwise(self._minimax(0, self._total, shards)))
        unsplittable = set()
        while len(ranges) < shards and (splittable := ranges - unsplittable):
            largest = max(
                splittable, key=lambda bounds: (bounds[1] - bounds[0], bounds)
            )
            halves = set(pairwise(self._minimax(*largest, 2)))
            unsplittable |= halves & {largest}
            ranges = ranges - {largest} | halves
        return sorted({0, *chain.from_iterable(ranges)})

    def rank_at(self, cut: int) -> int:
        """Return the number of rows before an offset returned by `cuts`."""
        block = self._cell_at(cut)
        return block.low_rank if cut == block.low else block.high_rank

    def _minimax(self, start: int, end: int, shards: int) -> list[int]:
        infeasible = (end - start - 1) // shards
        feasible = end - start
        while feasible - infeasible > 1:
            capacity = (infeasible + feasible) // 2
            pessimistic_cuts, _ = self._fill(
                start, end, shards, capacity, hopeful=False
            )
            if pessimistic_cuts[-1] == end or self._fill_exactly(
                start, end, shards, capacity
            ):
                feasible = capacity
            else:
                infeasible = capacity
        return self._fill_exactly(start, end, shards, feasible)

    def _fill_exactly(
        self, start: int, end: int, shards: int, capacity: int
    ) -> list[int] | None:
        """Return the exact greedy split points, or None if they do not reach ``end``."""
        while True:
            cuts, unresolved_blocks = self._fill(
                start, end, shards, capacity, hopeful=True
            )
            if cuts[-1] < end:
                return None
            if not unresolved_blocks:
                return cuts
            self._open(unresolved_blocks)

    def _fill(
        self, start: int, end: int, shards: int, capacity: int, hopeful: bool
    ) -> tuple[list[int], set[_BoundaryBlock]]:
        """Return greedy split points and the blocks in which a split point had to be estimated.

        The optimistic estimate (``hopeful=True``) assumes a boundary exactly at the capacity limit;
        the pessimistic one uses the block's first boundary. The exact split points lie in between.
        """
        cuts, unresolved_blocks = [start], set()
        while cuts[-1] < end and len(cuts) <= shards:
            limit = min(cuts[-1] + capacity, end)
            block = self._cell_at(limit)
            if block.high <= limit:
                cuts.append(block.high)
            else:
                unresolved_blocks.add(block)
                cuts.append(limit if hopeful else block.low)
        return cuts, unresolved_blocks

    def _cell_at(self, offset: int) -> _BoundaryBlock:
        return self._cells[bisect_right(self._cells, offset, key=attrgetter("low")) - 1]

    def _open(self, blocks: set[_BoundaryBlock]) -> None:
        updated_blocks = [block for block in self._cells if block not in blocks]
        for stride in {block.stride for block in blocks}:
            block_ids = [
                block.low_rank // stride for block in blocks if block.stride == stride
            ]
            updated_blocks += self._fetch(stride, block_ids)
        self._cells = sorted(updated_blocks)

    def _fetch(self, stride: int, block_ids: Collection[int]) -> list[_BoundaryBlock]:
        """Collect up to ``fan_out`` child blocks for each given block of ``stride`` rows."""
        child_stride = stride // self._fan_out
        rank = col("rank")
        boundaries = self._leaders.filter(integer_divide(rank, stride).isin(block_ids))
        child_blocks = boundaries.groupBy(integer_divide(rank, child_stride)).agg(
            F.min("start"), F.max("start"), F.min(rank), F.max(rank)
        )
        return [
            _BoundaryBlock(*bounds, child_stride)
            for _, *bounds in child_blocks.collect()
        ]
