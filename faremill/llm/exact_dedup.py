"""Exact deduplication using a distributed exchange of Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013):

1. Each partition sends its short fingerprints, sorted and compressed, to their range owners.
2. Each owner replies with a bitmap of the fingerprints it also received from another partition.
3. Only the candidate duplicates are shuffled and compared byte by byte.

Each partition deduplicates its fingerprints before sending them, which avoids skew at the owners.
The bitmaps and candidate ids are broadcast if they are small enough; otherwise, the candidates'
texts are fetched with a shuffle join on uniformly distributed id hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    flatten,
    get,
    getbit,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    size,
    substring,
    xxhash64,
)

from faremill.llm.batches import coalesce_batches, to_list_array
from faremill.llm.golomb import decode_sorted, encode_sorted
from faremill.llm.groups import SaltedGroups, keep_representatives
from faremill.sources.scratch import materialize_lookup, materialize

_ROWS_PER_SENDER = 2**20
_FINGERPRINTS_PER_OWNER = 2**22
_ROUTING_KEYS = ["sender", "owner"]

# Matches runs of ASCII whitespace, except for a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 1 / 256
) -> DataFrame:
    """Group (doc_id, text) rows whose texts are equal after collapsing whitespace.

    Returns one row per input row with doc_id, keep_id (the smallest id in its group), group_size,
    kept and text_sha256. About ``false_positive_rate`` of the unique texts are compared
    unnecessarily. Halving the rate costs one bit per fingerprint and does not affect the result.

    Null text is treated as the empty string, and there is no limit on text length. Repeated rows
    are each counted and returned. A row with a null id counts towards its group's size but is never
    kept. Empty input gives empty output.
    """
    normalized_text = regexp_replace(
        coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    digests = materialize(
        docs.select("doc_id", sha2(normalized_text, 256).alias("text_sha256"))
    )
    candidates = materialize_lookup(
        find_candidate_id_hashes(digests, false_positive_rate)
    )
    is_candidate = _id_hash() == col("ticket")

    candidate_docs = docs.select("doc_id", "text").join(
        candidates, is_candidate, "semi"
    )
    unique_docs = digests.join(candidates, is_candidate, "anti")
    unique_docs = unique_docs.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    result = _verify_candidates(
        materialize(candidate_docs.withColumn("text", normalized_text))
    ).unionByName(unique_docs)
    is_kept = coalesce(col("doc_id") == col("keep_id"), lit(False))
    return result.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping all columns of each group's row with the smallest id.

    See `find_exact_duplicates` and `keep_representatives` for edge cases.
    """
    return keep_representatives(docs, find_exact_duplicates(docs), "keep_id")


def find_candidate_id_hashes(
    digests: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Exchange fingerprints and return the id hash (``ticket``) of each candidate duplicate."""
    messages = materialize(build_fingerprint_messages(digests, false_positive_rate))
    messages_by_owner = messages.select(*_ROUTING_KEYS, "code").groupBy("owner")
    bitmaps = messages_by_owner.applyInArrow(
        _build_collision_bitmaps, "sender long, owner long, bitmap array<tinyint>"
    )

    def has_collision(id_hashes: Column, index: Column) -> Column:
        has_remote_match = getbit(get("bitmap", shiftright(index, 3)), index % 8) == 1
        return has_remote_match | (size(id_hashes) > 1)

    joined = messages.join(materialize_lookup(bitmaps), _ROUTING_KEYS)
    return joined.select(
        explode(flatten(F.filter("tickets", has_collision))).alias("ticket")
    )


def build_fingerprint_messages(
    digests: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Build one message of Golomb-coded fingerprints (``code``) per (sender, owner) pair.

    ``tickets`` lists the id hashes of the rows with each fingerprint and is not sent to the owner.
    """
    num_rows = max(1, digests.count())
    shuffle_partitions = int(
        digests.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_owners = max(shuffle_partitions, math.ceil(num_rows / _FINGERPRINTS_PER_OWNER))
    range_size = math.ceil(num_rows / false_positive_rate / num_owners)
    fingerprint = conv(substring("text_sha256", 1, 15), 16, 10).cast("long") % (
        num_owners * range_size
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, table in enumerate(coalesce_batches(batches, _ROWS_PER_SENDER)):
            yield _encode_messages(
                table, TaskContext.get().partitionId() << 32 | i, range_size
            )

    return digests.select(
        _id_hash().alias("ticket"), fingerprint.alias("fingerprint")
    ).mapInArrow(
        encode_partition,
        "sender long, owner long, code binary, tickets array<array<long>>",
    )


def _id_hash() -> Column:
    """Hash ``doc_id`` into a null-safe join key. A collision only adds an extra candidate."""
    return xxhash64("doc_id")


def _encode_messages(table: pa.Table, sender: int, range_size: int) -> pa.RecordBatch:
    table = table.sort_by("fingerprint")
    fingerprints, counts = np.unique(table["fingerprint"], return_counts=True)
    owners, sizes = np.unique(fingerprints // range_size, return_counts=True)
    bounds = pairwise([0, *np.cumsum(sizes)])
    return pa.record_batch(
        {
            "sender": np.full(len(owners), sender),
            "owner": owners,
            "code": [
                encode_sorted(fingerprints[start:stop] % range_size)
                for start, stop in bounds
            ],
            "tickets": to_list_array(
                to_list_array(table["ticket"].to_numpy(), counts), sizes
            ),
        }
    )


def _build_collision_bitmaps(inbox: pa.Table) -> pa.Table:
    sender_fingerprints = [
        decode_sorted(encoded) for encoded in inbox["code"].to_pylist()
    ]
    merged = np.sort(np.concatenate(sender_fingerprints))
    # Append a sentinel greater than every fingerprint so that searchsorted stays in bounds.
    duplicates = np.append(
        merged[1:][merged[1:] == merged[:-1]], np.iinfo(np.int64).max
    )
    masks = (
        duplicates[np.searchsorted(duplicates, values)] == values
        for values in sender_fingerprints
    )
    bitmaps = [np.packbits(mask, bitorder="little").view(np.int8) for mask in masks]
    return inbox.select(_ROUTING_KEYS).append_column("bitmap", pa.array(bitmaps))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    # The digest is the first grouping key because it sorts quickly; the text determines equality.
    candidates = candidates.withColumn("text_sha256", sha2("text", 256))
    groups = SaltedGroups(candidates, ["text_sha256", "text"], "doc_id")
    summaries = groups.summarise(keep_id=F.min("doc_id"), group_size=count("*"))
    return groups.spread(summaries).drop("text")
