"""Golomb-Rice coding (power-of-two divisor) of the deltas between sorted integers.

The encoding is a header, then all remainders in binary, then all quotients in unary. Storing them
separately takes no extra bits and allows both encoding and decoding to be vectorized.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# Header fields: the number of values and the bit width of each remainder.
_HEADER_FORMAT = "<IB"


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode sorted non-negative integers, using about log2(mean delta) + 1.5 bits per value."""
    deltas = np.diff(values, prepend=0)
    bit_width = (
        round(math.log2(max(1, deltas.mean() * math.log(2)))) if len(deltas) else 0
    )
    remainders = np.empty((len(deltas), bit_width), np.uint8)
    for bit in range(bit_width):
        remainders[:, bit] = deltas >> bit & 1
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[np.cumsum(unary_lengths) - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(bits).tobytes()
    )


def decode_sorted(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode_sorted` back to the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width)
    deltas = (
        np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    ) << bit_width
    for bit in range(bit_width):
        deltas |= remainders[:, bit].astype(np.int64) << bit
    return np.cumsum(deltas)
