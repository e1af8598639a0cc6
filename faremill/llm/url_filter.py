"""Classify URLs against a rule list of any size, using a Bloom filter before the exact lookup.

A rule's canonical URL is a host followed by a path, and also matches subdomains and longer paths.
Each page URL is therefore looked up by its host suffixes and path prefixes. The Bloom filter drops
nearly all of these keys before the shuffle; a hash join with the rules resolves the rest.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    left,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from faremill.llm.batches import to_list_array, slice_by_size
from faremill.llm.bloom import BlockedBloomFilter, build_bloom_filter
from faremill.operators.columns import with_computed_columns
from faremill.sources.scratch import materialize_lookup, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PROBE_BATCH_SIZE = 2**16


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: float = 16,
    max_filter_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Classify pages (page_id, url) against rules (host, path, verdict).

    Returns page_id, host, path, rule and verdict for each page. A rule matches its host and all
    subdomains if its path is a prefix of the page's path. The longest matching rule wins, with ties
    going to the longer host. If no rule matches, rule is null and the verdict is ``default``. The
    Bloom filter size does not affect the result.

    A null URL, or one without ``://``, has an empty host and path. Ports and user names are part
    of the host. Duplicate pages and pages with null ids are preserved. A rule with a null path
    matches its whole host, a rule without a host or verdict is ignored, and block takes precedence
    when duplicate rules conflict. Either input may be empty.
    """
    canonical_rules = materialize(_canonicalize_rules(rules))
    bloom = build_bloom_filter(
        canonical_rules.select(xxhash64("rule")), bits_per_rule, max_filter_bytes
    )
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    prefiltered = _prefilter_keys(
        with_computed_columns(urls, keys=_lookup_keys(canonical_rules)), bloom
    )
    prefiltered = materialize(
        prefiltered.withColumn("row", monotonically_increasing_id())
    )

    candidates = prefiltered.select("row", *urls.columns, explode("keys").alias("rule"))
    joined = candidates.join(
        materialize_lookup(canonical_rules).hint("shuffle_hash"), "rule", "left"
    )
    priority = struct(F.length("rule"), "labels", "rule", "verdict")
    best_match = F.max(when(col("verdict").isNotNull(), priority)).alias("best")
    resolved = joined.groupBy("row", *urls.columns).agg(best_match).drop("row")
    unmatched = prefiltered.filter(size("keys") == 0).select(*urls.columns)
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    classified = resolved.unionByName(unmatched, allowMissingColumns=True)
    return classified.select(*urls.columns, "best.rule", verdict)


def _ascii_lower(host: Column | str) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _label_count(host: Column) -> Column:
    return size(split(host, r"\."))


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    verdict = col("verdict")
    valid_rules = rules.filter((host != "") & verdict.isNotNull())
    return valid_rules.groupBy(
        concat(host, path).alias("rule"),
        _label_count(host).alias("labels"),
        F.length(path).alias("path_length"),
    ).agg(max_by(verdict, struct(verdict == BLOCK, verdict)).alias("verdict"))


def _lookup_keys(canonical_rules: DataFrame) -> Column:
    """Build a page's candidate join keys from its host suffixes and path prefixes.

    Only label counts and path lengths that occur in the rules are used, so the number of keys is
    bounded by the length of the longest rule, not by the number of rules.
    """
    label_counts, path_lengths = canonical_rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    host, path = col("host"), col("path")

    def filter_at_most(limit: Column, values: list[int]) -> Column:
        return F.filter(lit(values).cast("array<int>"), lambda value: value <= limit)

    def build_domain_keys(label_count: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -label_count)
        prefix_lengths = filter_at_most(F.length(path), path_lengths)
        return transform(
            prefix_lengths, lambda length: concat(domain, left(path, length))
        )

    return flatten(
        transform(filter_at_most(_label_count(host), label_counts), build_domain_keys)
    )


def _prefilter_keys(urls: DataFrame, bloom: BlockedBloomFilter) -> DataFrame:
    """Filter each row's ``keys`` to those the Bloom filter might contain."""

    @arrow_udf("array<boolean>")
    def probe(key_hashes: pa.Array) -> pa.Array:
        lengths = key_hashes.value_lengths().to_numpy()
        hit_masks = [
            to_list_array(
                bloom.might_contain(key_hashes[row_slice].flatten().to_numpy()),
                lengths[row_slice],
            )
            for row_slice in slice_by_size(lengths, _PROBE_BATCH_SIZE)
        ]
        return pa.chunked_array(hit_masks, pa.list_(pa.bool_())).combine_chunks()

    probed = urls.withColumn(
        "passes", probe(transform("keys", lambda key: xxhash64(key)))
    )
    hits = F.filter("keys", lambda _, index: get("passes", index))
    return probed.withColumn("keys", hits).drop("passes")
