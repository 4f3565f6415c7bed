"""Lossless Zstandard compression of texts and integer lists, trading CPU time for disk space."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from smeltery.llm.arrays import sizes_to_offsets

# Arrow needs the uncompressed size to decompress, so it is stored in a header.
_SIZE_HEADER_BYTES = 4


def compress_texts(texts: pa.Array) -> pa.Array:
    """Compress each text to a binary value, preserving nulls."""
    values = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([text and _compress(text) for text in values], pa.binary())


def decompress_texts(values: pa.ChunkedArray) -> pa.Array:
    """Decompress the output of `compress_texts`."""
    return pa.array(
        [data and _decompress(data) for data in values.to_pylist()], pa.string()
    )


def pack(values: np.ndarray, offsets: np.ndarray, ascending: bool = False) -> pa.Array:
    """Pack like `packing.pack`, grouping bytes by significance so that leading zeros compress."""
    values, packed = values.astype("<u8"), []
    for start, end in pairwise(offsets):
        segment = (
            np.diff(values[start:end], prepend=np.uint64(0))
            if ascending
            else values[start:end]
        )
        planes = [
            plane.tobytes() for plane in segment.view(np.uint8).reshape(-1, 8).T.copy()
        ]
        # The low bytes of deltas are random; sharing a frame would hurt high-byte compression.
        packed.append(_compress(*planes) if ascending else _compress(b"".join(planes)))
    return pa.array(packed, pa.binary())


def unpack(
    packed: pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a flat uint64 array and its segment offsets."""
    segments = []
    for data in packed.to_pylist():
        segment = (
            np.frombuffer(_decompress(data), np.uint8)
            .reshape(8, -1)
            .T.flatten()
            .view("<u8")
        )
        segments.append(np.cumsum(segment) if ascending else segment)
    return np.concatenate([np.zeros(0, np.uint64), *segments]), sizes_to_offsets(
        [*map(len, segments)]
    )


def _compress(*chunks: bytes) -> bytes:
    frames = (pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks)
    return sum(map(len, chunks)).to_bytes(_SIZE_HEADER_BYTES) + b"".join(frames)


def _decompress(data: bytes) -> bytes:
    size = int.from_bytes(data[:_SIZE_HEADER_BYTES])
    return pa.decompress(data[_SIZE_HEADER_BYTES:], size, "zstd", asbytes=True)
