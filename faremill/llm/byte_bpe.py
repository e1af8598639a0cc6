"""Byte-level BPE encoding of individual texts, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

# The byte-level pre-tokenization pattern. It splits text into pieces that merges cannot cross.
# L, N and S are placeholders for the Unicode letter, number and whitespace classes.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# All Unicode letters, numbers and whitespace are in the first four planes.
_MAX_LETTER_CODE_POINT = 0x3FFFF

_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_LENGTH = 32
_NO_SYMBOL = -1


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary and its merge rules.

    ``ranks[a][b]`` is the 1-based rank of merging token ids a and b, and indexes ``merged_ids``.
    The last entry of ``ranks`` is an empty sentinel, so lookups for ``_NO_SYMBOL`` find no merge.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    added_ids: dict[str, int]
    any_pieces: re.Pattern
    basic_plane_pieces: re.Pattern

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as packed 32-bit token ids, caching pieces."""
        encode_piece = _PieceCache(self).__getitem__
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode(text: str) -> bytes:
            # Character classes are several times faster without the ranges above U+FFFF.
            is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
            pretokenize = (
                self.basic_plane_pieces if is_bmp_only else self.any_pieces
            ).findall
            return b"".join(
                (
                    _pack_ids([self.added_ids[part]])
                    if i % 2
                    else b"".join(map(encode_piece, pretokenize(part)))
                )
                for i, part in enumerate(added_pattern.split(text))
            )

        return encode

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merge rules to a piece and return its token ids, in O(n log n) time.

        Symbols are stored in a doubly linked list, and candidate merges in a heap ordered by rank
        and position. Stale heap entries, whose symbols changed after being pushed, are skipped.
        """
        ranks = self.ranks
        merged_ids = self.merged_ids
        byte_ids = self.byte_ids
        # One sentinel terminates both ends of the list, since index -1 wraps around to it.
        symbols = [byte_ids[byte] for byte in piece] + [_NO_SYMBOL]
        size = len(piece)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        heap = [
            rank * size + left
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left] = merged = merged_ids[rank]
            symbols[right] = _NO_SYMBOL
            previous = prev_index[left]
            following = next_index[right]
            next_index[left], prev_index[following] = following, left
            if rank := ranks[symbols[previous]].get(merged):
                heappush(heap, rank * size + previous)
            if rank := ranks[merged].get(symbols[following]):
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def load_byte_bpe(path: str) -> ByteBpe:
    """Load a local ``tokenizer.json``, ignoring its truncation and padding settings.

    Raises ValueError if the tokenizer is not plain byte-level BPE.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)
    }

    vocab = config["model"]["vocab"]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    tokens = {
        vocab[token]: bytes(map(char_to_byte.get, token))
        for token in vocab
        if token not in added_ids
    }
    tokens |= {token_id: token.encode() for token, token_id in added_ids.items()}
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    ranks = [{} for _ in range(max(tokens) + 2)]
    merged_ids = [_NO_SYMBOL]
    for first, second in merges:
        ranks[vocab[first]][vocab[second]] = len(merged_ids)
        merged_ids.append(vocab[first + second])
    return ByteBpe(
        tokens=[tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        byte_ids=[vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
        ranks=ranks,
        merged_ids=merged_ids,
        added_ids=added_ids,
        any_pieces=_compile_piece_pattern(_MAX_LETTER_CODE_POINT),
        basic_plane_pieces=_compile_piece_pattern(0xFFFF),
    )


class _PieceCache(dict):
    """Cache of packed token ids per piece, computed on a miss and cleared when full."""

    def __init__(self, bpe: ByteBpe) -> None:
        self._merge = bpe.merge

    def __missing__(self, piece: str) -> bytes:
        ids = _pack_ids(self._merge(piece.encode()))
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_model_options))
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


@cache
def _compile_piece_pattern(max_code_point: int) -> re.Pattern:
    """Compile the pre-tokenization pattern with the character classes that ``tokenizers`` uses.

    The classes come from the library because its Unicode version may differ from Python's.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, max_code_point + 1)))
    )

    def build_ranges(char_class: str) -> str:
        matching_chars = Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            all_chars
        )
        code_points = np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return re.compile(
        _PRETOKENIZE_TEMPLATE.format(
            **{
                key: build_ranges(char_class)
                for key, char_class in _CHAR_CLASSES.items()
            }
        )
    )
