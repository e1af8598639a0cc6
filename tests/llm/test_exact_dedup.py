"""Test exact deduplication against a reference that groups directly by text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2

from faremill.llm.exact_dedup import (
    find_exact_duplicates,
    build_fingerprint_messages,
    find_candidate_id_hashes,
)
from faremill.llm.golomb import decode_sorted, encode_sorted
from faremill.llm.queries import exact_dedup
from faremill.llm.statements import EXACT_DEDUP_SQL
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_statement,
    to_multiset,
    generate_text,
)


def brute_force_dedup(rows):
    texts = [re.sub(r"[ \t-\r]+", " ", row[1] or "") for row in rows]
    for (doc_id, *_), text in zip(rows, texts):
        group_ids = [
            row[0] for row, other_text in zip(rows, texts) if other_text == text
        ]
        min_id = min(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        is_kept = doc_id is not None and doc_id == min_id
        yield doc_id, min_id, len(group_ids), is_kept, hashlib.sha256(
            text.encode()
        ).hexdigest()


def make_digest_df(spark, text_col):
    return spark.range(20_000, numPartitions=4).select(
        col("id").alias("doc_id"),
        sha2(text_col.cast("string"), 256).alias("text_sha256"),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60)))
def test_golomb_encoding_round_trips(values):
    sorted_values = np.array(sorted(values), np.int64)
    assert list(decode_sorted(encode_sorted(sorted_values))) == list(sorted_values)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        exact_dedup(spark, sample_dir), sample_dir, EXACT_DEDUP_SQL
    )


@pytest.mark.parametrize("false_alarm_rate", [1 / 256, 100])
def test_fingerprint_collisions_do_not_affect_result(
    documents, as_if_large, false_alarm_rate
):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n if n % 3 else 0, 5)) for n in range(300)
    ]
    assert to_multiset(
        find_exact_duplicates(documents(rows), false_alarm_rate)
    ) == to_multiset(brute_force_dedup(rows))


def test_unique_texts_encode_to_about_ten_bits_with_few_false_positives(spark):
    unique_df = make_digest_df(spark, col("id"))
    (encoded_bytes,) = (
        build_fingerprint_messages(unique_df, 1 / 256)
        .agg(F.sum(length("code")))
        .first()
    )
    assert 8 * encoded_bytes / 20_000 < 10 + np.log2(unique_df.rdd.getNumPartitions())
    assert find_candidate_id_hashes(unique_df, 1 / 256).count() < 200


def test_duplicate_fingerprint_is_sent_once_per_partition(spark):
    messages = (
        build_fingerprint_messages(make_digest_df(spark, lit(0)), 1 / 256)
        .select("code")
        .collect()
    )
    assert [len(decode_sorted(row.code)) for row in messages] == [1] * 4


def test_empty_input_returns_no_rows(documents):
    assert find_exact_duplicates(documents([])).collect() == []
