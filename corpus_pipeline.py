"""Training data pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, regardless of their names. Null text is treated as
empty, text is never truncated, and empty input produces empty output. Exact deduplication also
removes repeated rows; rows without an id cannot be identified as duplicates and pass through
both deduplication stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faremill.llm.exact_dedup import drop_exact_duplicates
from faremill.llm.mixing import materialize_mix, plan_mix
from faremill.llm.quality import filter_high_quality_documents
from faremill.llm.queries import (
    assign_cyclic_weights,
    build_quality_model,
    read_table,
    tokenize_with_digests,
)
from faremill.llm.simhash import drop_near_duplicates
from faremill.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    return filter_high_quality_documents(docs, build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of 3 or less."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights."""
    return materialize_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix and compute digests of the token ids and the decoded text."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
