"""Language-independent text features that distinguish prose from lists, spam and noise."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np

_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_PUNCTUATION = ".,;:'\"()-"
_EMPHASIS = "!?"
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "emphasis_share": _EMPHASIS.encode(),
    "symbol_share": bytes(
        ord(c) for c in string.punctuation if c not in _PUNCTUATION + _EMPHASIS
    ),
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [
        np.bincount(list(byte_class), minlength=256)
        for byte_class in _BYTE_CLASSES.values()
    ]
)

FEATURE_NAMES = (
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "sentence_line_share",
    *_BYTE_CLASSES,
)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` values per full UTF-8 text; all zeros for an empty text."""
    return np.array([_extract_features(text) for text in texts]).reshape(
        -1, len(FEATURE_NAMES)
    )


def _extract_features(text: bytes) -> list[float]:
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    frequencies = Counter(words)
    word_count = max(1, len(words))
    line_count = max(1, len(lines))
    repeated_trigrams = max(0, len(words) - 2) - len(
        set(zip(words, words[1:], words[2:]))
    )
    byte_class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        math.log1p(len(words)),
        len(text) / word_count,
        len(words) / line_count,
        len(frequencies) / word_count,
        max(frequencies.values(), default=0) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        repeated_trigrams / word_count,
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / line_count,
        *(byte_class_counts / max(1, len(text))),
    ]
