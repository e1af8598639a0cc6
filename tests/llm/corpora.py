"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows

_SYLLABLES = ["ba", "ne", "ti", "lo", "ru", "ché", "sa"]
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "block",
        "cell",
        "content",
        "count",
        "digest",
        "document",
        "fingerprint",
        "fold",
        "group",
    ),
    *(
        "host",
        "keep_id",
        "kept",
        "key",
        "keys",
        "node",
        "origin",
        "path",
        "position",
        "rank",
    ),
    *(
        "row",
        "rule",
        "salt",
        "score",
        "shard",
        "size",
        "ticket",
        "vector",
        "verdict",
        "weight",
    ),
]


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    words = random.Random(seed).choices(_WORDS, k=num_words)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


LONG_TEXT = generate_text(0, 70_000)

# Rows (doc_id, text, source) covering nulls, blanks, ties, duplicates, and long texts that
# differ only in their last word.
EDGE_CASE_DOCUMENTS = [
    (-(2**63), "one two", "b"),
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, " ", ""),
    (5, "one \x0b\x0c two", "a"),
    (6, "one\u00a0two", None),
    (7, "ONE TWO", "é"),
    (8, " one two", "b"),
    (9, "Été 夏 🌞 \0 <|endoftext|>", "b"),
    (10, LONG_TEXT + " first", "a"),
    (11, LONG_TEXT + " second", "b"),
    (12, generate_text(1), "a"),
    (12, generate_text(1), "a"),
    (None, generate_text(1), "b"),
    (None, generate_text(2), None),
    (2**63 - 1, generate_text(3), "é"),
]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_statement(result: DataFrame, data_dir: str, statement: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        actual = result.toArrow()
        expected = connection.sql(statement).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
