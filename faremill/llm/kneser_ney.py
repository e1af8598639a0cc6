"""Interpolated Kneser-Ney bigram models for two text classes, with a shared final backoff level.

Each class backs off from bigrams to word continuation counts, then to stem continuation counts,
and finally to continuation counts pooled over both classes. The discounts are large, so an n-gram
that is rare in a class passes all its mass to the shared level, where it favours neither class.
Entries that are discounted to zero need not be stored.

Count arrays have the axes (entry, view, class). A view is a subset of the training rows, which
lets one object also hold the cross-validation models.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ORDINARY, TOXIC, POOLED = range(3)

# The levels of `ClassModels`, mapped to the number of counts per entry and view.
LEVELS = {"pairs": 2, "contexts": 4, "words": 3, "stems": 4}

# A word id holds the word's hash in this many low bits, and its stem's hash in the high bits.
WORD_BITS = 32
_STEM_LENGTH = 4
_UNIFORM_PROB = 2.0**-20

# A word is a run of characters matching Python's \w. All other characters become spaces.
_ASCII_SEPARATORS = b"".join(re.findall(rb"\W", bytes(range(128))))
_ASCII_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")

# End-of-text token. It never occurs inside a word, and its id is that of the empty string.
_TEXT_BOUNDARY = b"."

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


class Discounts(NamedTuple):
    """The absolute discount subtracted from each count at a level and passed to the next."""

    pair: float = 20
    word: float = 2
    stem: float = 4


class Tokens(NamedTuple):
    """The tokens of a batch of texts, with a boundary token at the end of each text."""

    text: np.ndarray
    previous: np.ndarray
    word: np.ndarray


class Counts:
    """A lookup table of counts by 64-bit key that returns zeros for missing keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, first_indices = np.unique(keys, return_index=True)
        self._keys = pd.Index(keys)
        self._counts = np.pad(
            counts[first_indices].astype(np.float32), [(0, 1), (0, 0), (0, 0)]
        )

    def of(self, keys: np.ndarray, views: np.ndarray | int) -> np.ndarray:
        """Look up the row of counts for each key in its corresponding view."""
        _, view_count, width = self._counts.shape
        row_indices = self._keys.get_indexer(keys) * view_count + views % view_count
        # Rows are short, so arithmetic is faster in column-major order.
        return np.asfortranarray(
            self._counts.reshape(-1, width).take(row_indices, axis=0)
        )


@dataclass(frozen=True)
class ClassModels:
    """The count tables of both class models.

    Along the last axis, ``pairs`` holds a count per class, and ``words`` also a pooled count.
    ``contexts`` holds each class's total, then each class's backoff mass. ``stems`` holds a count
    per class, then the pooled discounted count of the stem's words and the number of those words.
    The three totals have the axes (view, class): the total continuation count, the word-level
    backoff mass, and the stem-level backoff mass.
    """

    discounts: Discounts
    pairs: Counts
    contexts: Counts
    words: Counts
    stems: Counts
    continuations: np.ndarray
    passed_by_words: np.ndarray
    passed_by_stems: np.ndarray

    def probabilities(self, tokens: Tokens, views: np.ndarray) -> np.ndarray:
        """Return each token's probability given the previous token, under each class."""
        probs = np.empty((POOLED, len(views)), np.float32)
        for view in pd.unique(views):
            mask = views == view
            view_probs = self._pair_probabilities(
                tokens.previous[mask], tokens.word[mask], view
            )
            probs[ORDINARY][mask], probs[TOXIC][mask] = view_probs.T
        return probs.T

    def _pair_probabilities(
        self, previous: np.ndarray, word: np.ndarray, view: int
    ) -> np.ndarray:
        # Lower-order levels don't depend on the previous word, so compute them once per word.
        codes, unique_words = pd.factorize(word)
        lower_order_prob, pooled_prob, is_known = (
            values.T.take(codes, axis=1).T
            for values in self._word_probabilities(unique_words, view)
        )
        discounted = (
            self.pairs.of(pair_keys(previous, word), view) - self.discounts.pair
        )
        bigram_prob = _interpolate(
            discounted,
            *np.hsplit(self.contexts.of(previous, view), 2),
            lower_order_prob,
        )

        # The smaller class has more backoff mass, so every unknown word would otherwise favour it.
        return np.where(is_known, bigram_prob, pooled_prob)

    def _word_probabilities(self, ids: np.ndarray, view: int) -> tuple[np.ndarray, ...]:
        """Return each word's per-class and pooled probabilities, and whether any class knows it."""
        classes, discounts = slice(POOLED), self.discounts
        word_counts = self.words.of(ids, view)
        stem_counts = self.stems.of(ids >> WORD_BITS, view)
        total = self.continuations[view]
        backoff_mass = self.passed_by_words[view]

        def interpolate_pooled(
            discounted: np.ndarray, num_words: np.ndarray | int
        ) -> np.ndarray:
            return _interpolate(
                discounted,
                total[POOLED],
                backoff_mass[POOLED],
                num_words * _UNIFORM_PROB,
            )[:, None]

        pooled_word_prob = interpolate_pooled(
            word_counts[:, POOLED] - discounts.word, 1
        )
        pooled_stem_prob = interpolate_pooled(
            stem_counts[:, -2], stem_counts[:, -1] + 1
        )
        discounted = stem_counts[:, classes] - discounts.stem
        stem_prob = _interpolate(
            discounted,
            backoff_mass[classes],
            self.passed_by_stems[view],
            pooled_stem_prob,
        )
        discounted, lower_order_prob = (
            word_counts[:, classes] - discounts.word,
            stem_prob * pooled_word_prob / pooled_stem_prob,
        )
        word_prob = _interpolate(
            discounted, total[classes], backoff_mass[classes], lower_order_prob
        )
        is_known = (word_counts[:, classes] > discounts.word) | (
            stem_counts[:, classes] > discounts.stem
        )
        return word_prob, pooled_word_prob, is_known.any(axis=1, keepdims=True)


def tokenize(texts: list[bytes]) -> Tokens:
    """Tokenize UTF-8 texts into the ids of their lower-cased words."""
    word_lists = pc.ascii_split_whitespace(
        pa.array([*map(_normalize_text, texts)], pa.large_string())
    )
    encoded = word_lists.flatten().dictionary_encode()
    vocab_ids = _word_ids(pc.ascii_rtrim(encoded.dictionary, _TEXT_BOUNDARY))
    token_ids = vocab_ids[encoded.indices.to_numpy()]
    return Tokens(
        pc.list_parent_indices(word_lists).to_numpy(), np.roll(token_ids, 1), token_ids
    )


def pair_keys(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash each pair of word ids into a bigram key."""
    return previous * _HASH_MULTIPLIER + word


def level_keys(tokens: Tokens) -> list[np.ndarray]:
    """Return each token's lookup key for each of the `LEVELS`."""
    previous, word = tokens.previous, tokens.word
    return [pair_keys(previous, word), previous, word, word >> WORD_BITS]


def _normalize_text(text: bytes) -> bytes:
    """Lower-case a text, replace separators with spaces and append the boundary token."""
    # Arrow's Unicode rules differ from Python's, for example when lower-casing a final sigma.
    if not text.isascii():
        text = _NON_ASCII_SEPARATOR.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return (
        text.lower().translate(_ASCII_SEPARATORS_TO_SPACES) + b" " + _TEXT_BOUNDARY
    ).lstrip()


def _word_ids(words: pa.Array) -> np.ndarray:
    stems = pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH).dictionary_encode()
    stem_hashes = _hash_words(stems.dictionary)[stems.indices.to_numpy()]
    return (stem_hashes << WORD_BITS | _hash_words(words)).view(np.int64)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.uint64, len(encoded))


def _interpolate(
    discounted: np.ndarray,
    total: np.ndarray,
    backoff_mass: np.ndarray,
    lower_order_prob: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probability, weighted by backoff mass."""
    mass = np.maximum(discounted, 0) + backoff_mass * lower_order_prob
    return np.where(total > 0, mass / np.maximum(total, 1e-9), lower_order_prob)
