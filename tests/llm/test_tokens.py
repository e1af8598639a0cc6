"""Test byte-level BPE against the Hugging Face tokenizers library."""

from __future__ import annotations

import hashlib
import os
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from faremill.llm.byte_bpe import load_byte_bpe
from faremill.llm.queries import (
    VOCABULARY_FILE,
    bpe_round_trip,
    read_table,
    load_standard_vocabulary,
)
from faremill.llm.tokens import decode_documents, encode_documents
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset

EDGE_CASE_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "'s",
    "'S",
    "1",
    "é",
    "𝔸",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_match_reference_for_arbitrary_text(vocabulary, library):
    encode = vocabulary.encoder()

    @settings(deadline=None, database=None, max_examples=400)
    @given(st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
    @example("a" * 50_001)
    def assert_ids_match(text):
        assert list(np.frombuffer(encode(text), np.int32)) == reference_token_ids(
            library, text
        )

    assert_ids_match()


def test_pre_tokenization_matches_reference_for_all_unicode(vocabulary, library):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [match.span() for match in vocabulary.any_pieces.finditer(text)] == spans


def test_query_digests_match_reference(spark, tiny_dir, library):
    expected = []
    for row in read_table(spark, tiny_dir, "documents").collect():
        ids = reference_token_ids(library, row.text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(bpe_round_trip(spark, tiny_dir)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_encode_decode_round_trip(documents, vocabulary, rows):
    decoded_df = decode_documents(
        encode_documents(documents(rows), vocabulary), vocabulary
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text, _ in rows
    )


def test_decoding_invalid_ids_matches_reference(table, vocabulary, library):
    truncated_ids = reference_token_ids(library, "a🌞")[:-1]
    rows = [(1, truncated_ids), (2, [64, 99_999, -1, None, 65]), (3, None), (4, [])]
    decoded_df = decode_documents(
        table(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert to_multiset(decoded_df) == to_multiset(
        [(1, library.decode(truncated_ids)), (2, "ab"), (3, ""), (4, "")]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_bpe(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
