"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline
from faremill.llm.queries import read_table
from faremill.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset


def run_and_collect_stages(spark, docs, data_dir, stages=corpus_pipeline.STAGES):
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs.collect()


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_injected_documents_are_dropped_at_expected_stage(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    high_quality_df = docs.join(
        read_table(spark, tiny_dir, "labels").filter("quality = 1"), "doc_id"
    )
    text = "\n".join(
        row.text for row in high_quality_df.orderBy("doc_id").limit(30).collect()
    )
    injected = {9001: text, 9002: "BUY!! NOW!! " * 90, 9003: text.replace(" ", "  ", 1)}
    injected[9004] = text + " more"
    injected_df = spark.createDataFrame(
        [(*row, "en", "src0", 0) for row in injected.items()], docs.schema
    )
    *filter_outputs, mixed, encoded = run_and_collect_stages(
        spark, docs.union(injected_df), tiny_dir
    )
    retained_ids = [
        sorted(count_doc_ids(rows).keys() & injected.keys()) for rows in filter_outputs
    ]
    assert retained_ids == [[9001, 9003, 9004], [9001, 9004], [9001]]
    assert (
        len(count_doc_ids(high_quality_df.collect()) - count_doc_ids(filter_outputs[0]))
        <= 1
    )
    assert (
        set(mixed) < set(filter_outputs[-1])
        and 1 < max(count_doc_ids(mixed).values()) <= 3
    )
    digests = (
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert to_multiset(
        (row.doc_id, row.decoded_sha256) for row in encoded
    ) == to_multiset(digests)


def test_stages_preserve_columns_of_edge_case_rows(spark, documents, tiny_dir):
    docs = documents(EDGE_CASE_DOCUMENTS)
    exact_deduped, near_deduped, mixed, encoded = run_and_collect_stages(
        spark, docs, tiny_dir, corpus_pipeline.STAGES[1:]
    )
    min_id, max_id = -(2**63), 2**63 - 1
    assert count_doc_ids(exact_deduped) == Counter(
        [min_id, 1, 3, 6, 7, 8, 9, 10, 11, 12, None, None, max_id]
    )
    assert count_doc_ids(near_deduped) == Counter(
        [min_id, 1, 6, 9, 10, 12, None, None, max_id]
    )
    assert (
        set()
        < set(mixed)
        <= set(near_deduped)
        <= set(exact_deduped)
        <= set(docs.collect())
    )
    assert count_doc_ids(encoded) == count_doc_ids(mixed)


def test_empty_corpus_returns_no_tokens(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
