"""Encode documents as token ids and decode them, in a single pass without a shuffle.

All rows are preserved, including duplicates and null ids, and empty input produces empty output.
Null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and texts are not truncated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from faremill.llm.batches import (
    to_list_array,
    slice_by_size,
    split_text_batches,
    to_utf8_bytes,
)
from faremill.llm.byte_bpe import ByteBpe

Batches = Iterator[pa.RecordBatch]


def encode_documents(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode rows (doc_id, text) as (doc_id, ids). Special tokens in a text map to their own ids."""
    return _select_texts(docs).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary),
        "doc_id long, ids array<int>",
    )


def decode_documents(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode rows (doc_id, ids) to (doc_id, text), skipping null and unknown token ids."""

    def decode(batches: Batches) -> Batches:
        return (
            batch.drop_columns("ids") for batch in _decode_batches(batches, vocabulary)
        )

    rows = encoded.select(col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(decode, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode and decode in one Python worker, returning doc_id, ids and the decoded text."""
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            _encode_batches(batches, vocabulary), vocabulary
        ),
        "doc_id long, ids array<int>, text string",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))


def _encode_batches(batches: Batches, vocabulary: ByteBpe) -> Batches:
    encode = vocabulary.encoder()
    for batch in split_text_batches(batches):
        packed_ids = [
            encode(text.decode(errors="replace")) for text in batch["text"].to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        id_lists = to_list_array(ids, [len(row) // ids.itemsize for row in packed_ids])
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})


def _decode_batches(batches: Batches, vocabulary: ByteBpe) -> Batches:
    unknown_id = len(vocabulary.tokens)
    tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(lengths):
            ids = batch["ids"][row_slice].flatten().fill_null(unknown_id).to_numpy()
            token_bytes = tokens.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            text_bytes = pc.binary_join(
                to_list_array(token_bytes, lengths[row_slice]), b""
            )
            texts = [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            yield batch[row_slice].append_column("text", pa.array(texts, pa.string()))
