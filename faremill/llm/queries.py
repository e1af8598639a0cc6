"""Named queries that each run one operator over a whole table with production settings.

The data directory holds the Parquet tables ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label). If an operator produces texts, ids or files, its query returns their digests.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, length, lit, sha2, size, when

from faremill.llm.additive_model import AdditiveModel
from faremill.llm.byte_bpe import ByteBpe, load_byte_bpe
from faremill.llm.embedding_dedup import find_near_duplicates
from faremill.llm.exact_dedup import find_exact_duplicates
from faremill.llm.labelled import is_held_out
from faremill.llm.mixing import plan_mix, count_sampled_words
from faremill.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from faremill.llm.sharding import assign_shards
from faremill.llm.simhash import find_near_copies
from faremill.llm.tokens import encode_and_decode
from faremill.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_documents,
    train_toxicity_model,
)
from faremill.llm.url_filter import ALLOW, BLOCK, classify_urls
from faremill.llm.warc import read_records, resolve_revisits, write_archives
from faremill.llm.warc_format import REVISIT
from faremill.operators.ordering import with_row_number
from faremill.sources.scratch import materialize, scratch_path

# The crawl's URL allow and block rules, as (host, path, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
VOCABULARY_FILE = "byte_bpe_50k.json"


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (same label, cosine >= 0.93) and its near-duplicate group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allows or blocks each page's URL, and the matching rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return count_sampled_words(plan_mix(docs, assign_cyclic_weights(docs)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(
        score_documents(docs, model), col("score"), TOXICITY_THRESHOLD
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group at Hamming distance <= 3."""
    return find_near_copies(read_table(spark, data_dir, "documents"), 3, max_distance=3)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each record."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    records = resolve_revisits(
        read_records(spark, path),
        page_id=col("page_id"),
        payload_bytes=length("payload").cast("long"),
        payload_digest=col("payload_digest"),
    )
    return records.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == REVISIT, col("original.page_id")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    score = quality_score(build_quality_model(spark, data_dir))
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, QUALITY_THRESHOLD
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def build_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train a quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    sources = materialize(
        docs.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = with_row_number(sources, [], ["unnamed", "source"])
    return numbered.select("source", ((col("row_number") - 1) % 3 + 1).alias("weight"))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_byte_bpe(os.path.join(vocab_dir, VOCABULARY_FILE))


def tokenize_with_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return doc_id, n_tokens, ids_sha256, decoded_sha256 and ids, using `load_standard_vocabulary`."""
    return encode_and_decode(docs, load_standard_vocabulary(tokenizer_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
