"""Prefix-filter signatures built from token combinations, for an exact Jaccard join.

See Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are sorted
by ascending frequency and bucketed into frequency classes. Class 1 is indexed by single tokens and
class k by combinations of k tokens, which are far more selective than a single frequent token. To
limit the number of combinations, each class is hash-partitioned into groups and tokens are only
combined within a group.

A set that shares no combination with n tokens of a group is missing at least n - k + 1 of them. A
prefix is extended until the sum of these bounds exceeds the number of tokens a similar set can be
missing. This guarantees that two similar sets share a signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from smeltery.llm.arrays import (
    sizes_to_offsets,
    segment_ranges,
    run_offsets,
    segment_ids,
    segment_sums,
)


class Signatures(NamedTuple):
    """Each signature's set index, value, and whether it is in the set's shorter indexing prefix.

    For any two similar sets, the smaller one has an indexed signature that the other also has.
    """

    sets: np.ndarray
    values: np.ndarray
    indexed: np.ndarray


@dataclass(frozen=True)
class CombinationPrefixScheme:
    """A signature scheme. A token whose frequency exceeds k of `class_limits` is in class k + 1."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def may_lack(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many of each set's tokens can be missing from a similar set."""
        return _floor_fraction(sizes, 1 - self.threshold)

    def larger_may_lack(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many tokens can be missing from a similar set of equal or greater size."""
        return _floor_fraction(sizes, (1 - self.threshold) / (1 + self.threshold))

    def sign(
        self, tokens: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray
    ) -> Signatures:
        """Compute signatures for non-empty sets. Tokens must be grouped by set and ascending."""
        order = np.lexsort((frequencies, segment_ids(sizes)))
        tokens = tokens[order]
        frequencies = frequencies[order]

        # The group count depends on the size of a pair's smaller set, rounded down to a power of
        # two. Each set gets one view per size level that it or a smaller similar set can have.
        min_level = _floor_log2(sizes - self.may_lack(sizes))
        max_level = _floor_log2(sizes)
        set_ids = segment_ids(max_level - min_level + 1)
        levels = segment_ranges(min_level, max_level - min_level + 1)
        token_indices = segment_ranges(sizes_to_offsets(sizes)[set_ids], sizes[set_ids])
        views = _FrequencyOrderedSets(
            tokens=tokens[token_indices],
            shared=frequencies[token_indices] > 1,
            sizes=sizes[set_ids],
            groups=np.maximum(self.may_lack(1 << levels), 1),
            probed=self.may_lack(sizes[set_ids]),
            indexed=np.where(
                levels == max_level[set_ids], self.larger_may_lack(sizes[set_ids]), -1
            ),
        )
        classes = 1 + np.searchsorted(self.class_limits, frequencies[token_indices])
        combined, too_short = views.signatures(classes)

        # Fall back to single-token signatures to match sets that are too short for a full prefix.
        short_views = views.only(too_short)
        fallback, _ = short_views.signatures(np.ones(len(short_views.tokens), np.int64))
        return Signatures(
            np.concatenate([set_ids[combined.sets], set_ids[too_short][fallback.sets]]),
            np.concatenate([combined.values, fallback.values]),
            np.concatenate([combined.indexed, fallback.indexed]),
        )


@dataclass(frozen=True)
class _FrequencyOrderedSets:
    """Sets of tokens sorted by ascending frequency, with limits on how many a match can miss."""

    tokens: np.ndarray
    shared: np.ndarray
    sizes: np.ndarray
    groups: np.ndarray
    probed: np.ndarray
    indexed: np.ndarray

    def only(self, view_mask: np.ndarray) -> _FrequencyOrderedSets:
        token_mask = np.repeat(view_mask, self.sizes)
        per_view = (self.sizes, self.groups, self.probed, self.indexed)
        return _FrequencyOrderedSets(
            self.tokens[token_mask],
            self.shared[token_mask],
            *(values[view_mask] for values in per_view),
        )

    def signatures(self, classes: np.ndarray) -> tuple[Signatures, np.ndarray]:
        """Return each view's prefix combinations and a mask of views too short for a prefix."""
        view_ids = segment_ids(self.sizes)
        offsets = sizes_to_offsets(self.sizes)
        group_ids = (self.tokens >> 1).astype(np.int64) % self.groups[view_ids]
        buckets = (sizes_to_offsets(self.groups)[view_ids] + group_ids) * (
            classes.max(initial=0) + 1
        ) + classes
        bucket_order = np.argsort(buckets, kind="stable")
        ranks = np.empty_like(bucket_order)
        positions = np.empty_like(bucket_order)
        ranks[bucket_order] = segment_ranges(
            0, np.diff(run_offsets(buckets[bucket_order]))
        )
        positions[bucket_order] = np.arange(len(bucket_order))

        # From the k-th token of a group onward, each forms combinations with the preceding tokens.
        ends_combination = ranks >= classes - 1
        running_count = sizes_to_offsets(ends_combination)
        n_preceding = running_count[:-1] - running_count[offsets[view_ids]]
        last_idx = np.flatnonzero(
            ends_combination & self.shared & (n_preceding <= self.probed[view_ids])
        )
        values = self.tokens[last_idx]
        first_idx = last_idx
        for size in range(2, classes.max(initial=0) + 1):
            to_extend = classes[last_idx] >= size
            n_choices = ranks[first_idx[to_extend]]
            added_idx = bucket_order[
                segment_ranges(positions[first_idx[to_extend]] - n_choices, n_choices)
            ]
            extended = np.repeat(values[to_extend], n_choices) + self.tokens[added_idx]
            values = np.concatenate([values[~to_extend], extended])
            first_idx = np.concatenate([first_idx[~to_extend], added_idx])
            last_idx = np.concatenate(
                [last_idx[~to_extend], np.repeat(last_idx[to_extend], n_choices)]
            )
        result = Signatures(
            view_ids[last_idx],
            values,
            n_preceding[last_idx] <= self.indexed[view_ids[last_idx]],
        )
        return result, segment_sums(ends_combination, offsets) <= self.probed


def _floor_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return sizes * fraction.numerator // fraction.denominator


def _floor_log2(sizes: np.ndarray) -> np.ndarray:
    """Return floor(log2(size)) for each size."""
    return np.frexp(sizes)[1].astype(np.int64) - 1
