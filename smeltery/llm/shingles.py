"""Word shingle sets and vectorized computation of their exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    sizes_to_offsets,
    segment_ranges,
    run_offsets,
    segment_ids,
)
from smeltery.llm.words import TextArray, TokenizedTexts

# Number of shingles (incidence matrix columns) per matrix multiplication.
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text as 64-bit hashes, contiguous and ascending per set."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, size: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `size` words. A shorter text yields one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        lengths = np.minimum(words.counts, size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        tokens = words.window_hashes(
            segment_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:end].sort()
        distinct_indices = run_offsets(segment_ids(counts), tokens)[:-1]
        return cls(tokens[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> ShingleSets:
        """Return the sets from `start` (inclusive) to `stop` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return ShingleSets(self.tokens[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digest(self, row: int) -> bytes:
        """Return a 128-bit fingerprint of the set at `row`. Equal sets have equal fingerprints."""
        return blake2b(self.between(row, row + 1).tokens, digest_size=16).digest()

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the tokens that each `left` set shares with every other set in `right`."""
        return intersection_sizes(self.tokens, self.sizes, left, right)


def intersection_sizes(
    members: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise set intersection sizes by multiplying incidence matrices.

    Members that occur in only one set are skipped, so self-intersection counts are not valid.
    """
    order = np.argsort(members)
    frequencies = np.diff(run_offsets(members[order]))
    set_ids = segment_ids(sizes)[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]
    offsets = sizes_to_offsets(frequencies)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(frequencies), _COLUMNS_PER_BATCH):
        batch = frequencies[start : start + _COLUMNS_PER_BATCH]
        incidence = np.zeros((len(sizes), len(batch)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch)]], segment_ids(batch)
        ] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return counts
