"""Test token IDs and Kneser-Ney probabilities. All texts, valid or not, and counts are synthetic."""

from __future__ import annotations

import re
import sys
from unittest.mock import patch

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from faremill.llm.kneser_ney import (
    LEVELS,
    WORD_BITS,
    ClassModels,
    Counts,
    Discounts,
    Tokens,
    level_keys,
    tokenize,
)
from tests.llm.corpora import generate_text

EDGE_CASE_TEXTS = [
    *(b"", b" \t\r\n", b".", b"a.b. .c", b" Snake_case 4X4\0it's\x1fOK ", b""),
    *(text.encode() for text in ("ΟΔΟΣ ΑΣ.Α Σ", "İstanbul ẞ", "été 夏—🌞²", "…")),
    *(b"bad\xffbyte", b"cut \xe2\x82", b"\xac off", b"\xed\xa0\x80"),
]


def reference_token_ids(text):
    words = [*re.findall(r"\w+", text.decode(errors="replace").lower()), ""]
    return [
        xxh32_intdigest(word[:4].encode()) << WORD_BITS | xxh32_intdigest(word.encode())
        for word in words
    ]


def assert_tokens_match_reference(texts):
    tokens = tokenize(texts)
    expected = [
        (i, token_id)
        for i, text in enumerate(texts)
        for token_id in reference_token_ids(text)
    ]
    assert (
        list(zip(tokens.text.tolist(), tokens.word.view(np.uint64).tolist()))
        == expected
    )
    assert np.array_equal(tokens.previous, np.roll(tokens.word, 1))


@pytest.fixture
def models():
    rng = np.random.default_rng(0)
    counts_by_level = {}
    for (level, width), keys in zip(
        LEVELS.items(), level_keys(tokenize([generate_text(1).encode()]))
    ):
        counts_by_level[level] = Counts(
            keys, rng.integers(0, 40, (len(keys), 3, width))
        )
    totals = {
        name: rng.integers(1, 5000, (3, width)).astype(np.float32)
        for name, width in [
            ("continuations", 3),
            ("passed_by_words", 3),
            ("passed_by_stems", 2),
        ]
    }
    return ClassModels(Discounts(), **counts_by_level, **totals)


def test_tokenizer_matches_python_regex_on_edge_cases():
    for texts in [EDGE_CASE_TEXTS, *([text] for text in EDGE_CASE_TEXTS)]:
        assert_tokens_match_reference(texts)


def test_word_boundaries_match_python_regex_for_all_code_points():
    text = " ".join(f"A{chr(code_point)}b" for code_point in range(sys.maxunicode + 1))
    assert_tokens_match_reference([text.encode(errors="surrogatepass")])


def test_repeated_word_is_looked_up_once(models):
    tokens = tokenize([b"ba ne ti " * 1000, b"Ti, BA!"])
    with patch.object(models.words, "of", wraps=models.words.of) as lookup_spy:
        models.probabilities(tokens, np.full(len(tokens.word), -1))
    assert [len(call.args[0]) for call in lookup_spy.call_args_list] == [4]


def test_batched_probabilities_match_per_token_results_across_views(models):
    tokens = tokenize(
        [generate_text(seed).encode() for seed in (1, 1, 2, 1)] + EDGE_CASE_TEXTS
    )
    views = tokens.text % 3
    per_token_probabilities = [
        models.probabilities(Tokens(*(column[[i]] for column in tokens)), views[[i]])
        for i in range(len(views))
    ]
    assert np.array_equal(
        models.probabilities(tokens, views), np.vstack(per_token_probabilities)
    )


def test_missing_key_has_zero_count_in_every_view():
    counts = Counts(np.array([7]), np.array([[[1, 2], [3, 4]]]))
    result = counts.of(np.array([7, 7, 8, 8]), np.array([0, -1, 0, -1]))
    assert result.tolist() == [[1, 2], [3, 4], [0, 0], [0, 0]]
