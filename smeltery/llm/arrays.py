"""NumPy helpers for ragged arrays, stored as flat arrays of contiguous variable-length segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each segment; start 0 gives local indices."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return their starts and ends. `starts` must be ascending."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = np.diff(starts) >= length
    return starts[is_boundary[:-1]], starts[is_boundary[1:]] + length


def find_first_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of segments totalling at most `limit` elements, or one oversized segment."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def build_list_array(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by their row indices, which must be ascending."""
    offsets = sizes_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
