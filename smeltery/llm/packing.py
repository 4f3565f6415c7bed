"""Varint encoding of integer lists (seven bits per byte) to reduce shuffle size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import sizes_to_offsets, segment_sums
from smeltery.llm.words import from_bytes, get_bytes_and_offsets


def pack(values: np.ndarray, offsets: np.ndarray, ascending: bool = False) -> pa.Array:
    """Varint-encode each segment as one binary value, using delta encoding if `ascending`."""
    values = values.astype(np.uint64)
    if ascending:
        segment_starts = offsets[:-1][np.diff(offsets) > 0]
        base_values = values[segment_starts]
        values[1:] = np.diff(values)
        values[segment_starts] = base_values
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    positions = sizes_to_offsets(sizes)
    data = np.empty(positions[-1], np.uint8)
    positions = positions[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return from_bytes(data, sizes_to_offsets(segment_sums(sizes, offsets)), pa.binary())


def unpack(
    packed: pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a flat uint64 array and its segment offsets."""
    data, byte_offsets = get_bytes_and_offsets(packed)
    ends = np.flatnonzero(data <= 0x7F)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.uint64)
    pending = np.flatnonzero(sizes > 1)
    for lookback in range(1, int(sizes.max(initial=0))):
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - lookback] & 0x7F
        )
        pending = pending[sizes[pending] > lookback + 1]
    offsets = np.searchsorted(ends, byte_offsets)
    if ascending:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=prefix_sums[1:])
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return values, offsets
