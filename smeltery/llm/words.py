"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    batch_slices,
    segment_ranges,
    segment_ids,
)

#: Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes of text that a task processes at once, sized so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Odd multipliers for two independent polynomial hashes.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

TextArray = pa.Array | pa.ChunkedArray


def get_bytes_and_offsets(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array; the inverse of `get_bytes_and_offsets`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `max_bytes` of `text` each. A longer text gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in batch_slices(sizes, max_bytes))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_codepoint_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all the bytes in each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64(chunks + remaining_bytes.astype(np.uint64) * _HASH_BASES[0])

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], extra_chunks) + 8 * segment_ranges(
        1, extra_chunks
    )
    chunk_hashes = hash_chunks(
        positions, np.repeat(ends[long_spans], extra_chunks) - positions
    )
    hashes[long_spans] = splitmix64(
        hashes[long_spans]
        + np.add.reduceat(chunk_hashes, sizes_to_offsets(extra_chunks)[:-1])
    )
    return hashes


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Per word, `starts` and `ends` are byte offsets into `data`, `rows` is the text index, and
    `hashes` is the hash of its bytes. Per text, `counts` and `offsets` give its range of words.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray):
        self.data, self.text_offsets = data, text_offsets
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.rows = segment_ids(self.counts)
        self.hashes = hash_spans(data, self.starts, self.ends)

    @classmethod
    def of(cls, texts: TextArray) -> TokenizedTexts:
        return cls(*get_bytes_and_offsets(texts))

    def __len__(self) -> int:
        return len(self.starts)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every `size`-word window that fits within a single text."""
        return segment_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to zero-based positions within their texts."""
        return word_indices - self.offsets[self.rows[word_indices]]

    def window_hashes(
        self, starts: np.ndarray, size: np.ndarray | int, variant: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of `size` words from each start. `variant` is 0 or 1."""
        base = _HASH_BASES[variant]
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        inv_powers = self._powers(pow(base, -1, 1 << 64))
        return splitmix64(
            (prefix_sums[starts + size] - prefix_sums[starts]) * inv_powers[starts]
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(self)))
