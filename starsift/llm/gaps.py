"""Compress integer lists with delta, zigzag and varint encoding.

Ids and positions in a posting list are close together, so most deltas take one or two bytes instead of eight. Zigzag
encoding moves the sign to the lowest bit; each varint byte then holds seven payload bits and a continuation bit.
"""

import numpy as np
import pyarrow as pa

from starsift.llm import batches

_CONTINUATION_BIT = 0x80
_PAYLOAD_MASK = 0x7F
# The smallest values that need two bytes, three bytes, and so on.
_VARINT_LENGTH_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of 64-bit ``values``, delimited by ``offsets``, as one binary. Lists must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    byte_offsets = batches.lengths_to_offsets(
        np.searchsorted(_VARINT_LENGTH_THRESHOLDS, zigzag, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(zigzag):
        data[positions] = zigzag.astype(np.uint8) | _CONTINUATION_BIT
        pending = np.flatnonzero(zigzag > _PAYLOAD_MASK)
        positions = positions[pending] + 1
        zigzag = zigzag[pending] >> 7
    data[byte_offsets[1:] - 1] &= _PAYLOAD_MASK
    return batches.to_binary_array(data, byte_offsets[offsets])


def decode(encoded: pa.Array) -> np.ndarray:
    """Decode the lists into one flat array of values."""
    data, byte_offsets = batches.to_byte_buffer(encoded)
    ends = np.flatnonzero(data < _CONTINUATION_BIT)
    zigzag = data[ends].astype(np.uint64)
    lengths = np.diff(ends, prepend=-1)
    for bytes_from_end in range(1, lengths.max(initial=1)):
        pending = np.flatnonzero(lengths > bytes_from_end)
        zigzag[pending] = (
            zigzag[pending] << 7 | data[ends[pending] - bytes_from_end] & _PAYLOAD_MASK
        )
    prefix_sums = batches.lengths_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    offsets = np.searchsorted(ends, byte_offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
