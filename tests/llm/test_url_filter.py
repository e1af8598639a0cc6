"""Test URL classification against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import xxhash64

from faremill.llm.bloom import build_bloom_filter
from faremill.llm.queries import URL_RULES, url_verdicts
from faremill.llm.statements import URL_VERDICTS_SQL
from faremill.llm.url_filter import classify_urls
from tests.llm.corpora import assert_matches_statement, to_multiset

RULES_SCHEMA = "host string, path string, verdict string"


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        url_verdicts(spark, sample_dir), sample_dir, URL_VERDICTS_SQL
    )


def test_edge_case_urls_and_rules(pages, table):
    long_host = "a." * 5000 + "org"
    long_path = "/é" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "HTTP://É.Example.ORG/es/#a",
            "É.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        (
            "://example.org/en/19\n?://com/",
            "example.org",
            "/en/19\n",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "org/", "allow"),
        ("http://www.both.test", "www.both.test", "", "both.test", "block"),
        ("http://a.test/bc", "a.test", "/bc", "a.test/", "allow"),
    ]
    conflicting_rules = [("Both.test", None, "allow"), ("both.test", "", "block")]
    tied_rules = [("a.test", "/", "allow"), ("test", "/bc", "block")]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/de/x", None)]
    rows = [*enumerate(cases), (None, cases[5]), (None, cases[5])]
    result_df = classify_urls(
        pages((page_id, case[0]) for page_id, case in rows),
        table(URL_RULES + conflicting_rules + tied_rules + invalid_rules, RULES_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, *case[1:]) for page_id, case in rows
    )


def test_join_removes_false_positives_from_saturated_bloom_filter(
    pages, table, as_if_large
):
    rules_df = table(
        [(f"s{n % 7}.test", f"/{n}/", "block") for n in range(0, 6000, 2)], RULES_SCHEMA
    )
    pages_df = pages((n, f"https://www.s{n % 7}.test/{n}/index") for n in range(400))
    verdicts_df = classify_urls(pages_df, rules_df, max_filter_bytes=64).select(
        "page_id", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (n, "allow" if n % 2 else "block") for n in range(400)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(40_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = build_bloom_filter(
        hashes_df.filter("id < 10000").select("hash"), 16, 2**20
    )
    hits = bloom_filter.might_contain(
        np.array([row.hash for row in hashes_df.collect()])
    )
    assert hits[:10_000].all() and hits[10_000:].mean() < 0.003


def test_handles_empty_pages_or_rules(pages, table):
    assert classify_urls(pages([]), table(URL_RULES, RULES_SCHEMA)).collect() == []
    unmatched_df = classify_urls(
        pages([(1, "http://a.test/b")]), table([], RULES_SCHEMA), default="block"
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [(1, "a.test", "/b", None, "block")]
    )
