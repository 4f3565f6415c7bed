"""Approximate substring search by word edit distance, using CGK embedding and bit-sampling LSH.

The embedding of Chakraborty, Goldenberg and Koucký (STOC 2016) is a random walk over a sequence.
Each step emits the current word and advances if a random bit for that step and word is set. Two
walks misaligned by an edit soon realign, so a small edit distance becomes a small Hamming distance.
As in Zhang and Zhang's EmbedJoin (KDD 2017), a few sampled steps form a hash key, and walks are
added until the target recall is reached.

A burst of deletions or insertions shifts two walks too far apart to realign. Each item is therefore
indexed by one long window and several short ones, some of which fall outside the bursts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import find_first_indices, sizes_to_offsets, segment_ranges
from smeltery.llm.words import TokenizedTexts

#: Items share a window size if their length is less than this multiple of it.
SIZE_RATIO = 1.25

#: Number of hash keys per walk, and number of randomly edited items per recall estimate.
KEYS_PER_WALK = 16
NUM_TRIALS = 400

#: Number of short windows per item, evenly spaced from its first word to its last.
SHORT_WINDOWS = 4

_MAX_WALKS = 1000
_WORDS_PER_BATCH = 1 << 17

# Pads windows that extend past a text boundary. Must be nonzero, because a walk stops at 0.
_PADDING_HASH = np.uint64(0x9E3779B97F4A7C15)

#: The maximum number of contiguous edit runs, and the edit types to choose from for each run.
EditPattern = tuple[float, tuple[int, ...]]

_EDIT_TYPES = _DELETE, _REPLACE, _INSERT = 0, 1, 2
_SCATTERED_EDITS = [(math.inf, _EDIT_TYPES)]
_BURST_EDITS = [(runs, (op,)) for runs in (1, 2, 3, math.inf) for op in _EDIT_TYPES]


@dataclass(frozen=True)
class MatchTolerance:
    """Edit distance threshold and recall target for approximate matching.

    An item of n words matches within floor(`edit_rate` * n) edits. Recall at that distance is at
    least `target_recall` for both scattered and burst edits, and is higher for closer matches.
    Exact matches and matches whose edits form a single run are always found. More `samples` per
    key give fewer false positive candidates but require more walks.
    """

    edit_rate: float = 0.2
    target_recall: float = 0.95
    samples: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.4
            and 0 < self.target_recall < 1
            and self.samples > 0
        ):
            raise ValueError(
                "edit_rate is in [0, 0.4], target_recall in (0, 1), samples from 1"
            )

    def edits(self, n_words: int) -> int:
        return math.floor(self.edit_rate * n_words + 1e-9)


@dataclass(frozen=True)
class RandomWalk:
    """A CGK embedding: a random hash multiplier per step, and the steps sampled for each key."""

    coins: np.ndarray
    sampled: np.ndarray
    multipliers: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, size: int, samples: int) -> RandomWalk:
        """Sample a walk averaging two steps per word. Keys use stratified samples of the steps."""
        steps, shape = 2 * size, (KEYS_PER_WALK, samples)
        sampled = ((np.arange(samples) + rng.random(shape)) * steps / samples).astype(
            np.int64
        )
        sampled[:, 0] = np.minimum(sampled[:, 0], size - 1)
        return cls(
            _random_odd_integers(rng, steps), sampled, _random_odd_integers(rng, shape)
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the word hash emitted at each step for each window, or 0 past the window's end."""
        count, size = windows.shape
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.arange(count) * (size + 1)
        embedding = np.empty((len(self.coins), count), np.uint64)
        for step, multiplier in enumerate(self.coins):
            embedding[step] = padded[positions]
            positions += (embedding[step] * multiplier).view(np.int64) < 0
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return hash keys of shape `(KEYS_PER_WALK, len(windows))`."""
        return (self.embed(windows)[self.sampled] * self.multipliers[:, :, None]).sum(
            axis=1
        )


class WindowTable:
    """LSH tables that index `count` windows of `size` words per item.

    A query window is paired with an item only if at most `edits` of its words are not in the item.
    """

    def __init__(
        self,
        items: dict[int, np.ndarray],
        tolerance: MatchTolerance,
        patterns: Sequence[EditPattern],
        size: int,
        count: int,
        max_edits: int,
    ):
        self.size = size
        self.count = count
        self.edits = max_edits
        self.walks = _sample_walks_for_recall(
            list(items.values()), self, tolerance, patterns
        )
        windows = np.concatenate([self.windows(words) for words in items.values()])
        keys = np.stack([walk.keys(windows) for walk in self.walks]).reshape(
            len(self.walks), -1
        )
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1)
        self._items = np.array(list(items), np.int32).repeat(count)[
            order % len(windows)
        ]
        self._words = np.unique(
            np.concatenate([words + item for item, words in items.items()])
        )

    @classmethod
    def long_and_short(
        cls, items: dict[int, np.ndarray], tolerance: MatchTolerance
    ) -> Iterator[WindowTable]:
        """Yield long-window and, if edits are allowed, short-window tables for a length bucket."""
        lengths = set(map(len, items.values()))
        max_edits = tolerance.edits(max(lengths))
        yield cls(items, tolerance, _SCATTERED_EDITS, min(lengths), 1, max_edits)
        if max_edits:
            # The first or last short window has at most half the edits, or none for a single run.
            size = min(length - tolerance.edits(length) + 1 for length in lengths) // 2
            yield cls(
                items, tolerance, _BURST_EDITS, size, SHORT_WINDOWS, max_edits // 2
            )

    def starts(self, n_words: int) -> np.ndarray:
        """Return the window start offsets for an item of `n_words` words."""
        return np.arange(self.count) * (n_words - self.size) // max(self.count - 1, 1)

    def windows(self, words: np.ndarray) -> np.ndarray:
        return words[self.starts(len(words))[:, None] + np.arange(self.size)]

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window, item) pairs that share a hash key and enough words."""
        pairs = []
        for walk, keys, items in zip(self.walks, self._keys, self._items):
            probes = walk.keys(windows).ravel()
            bucket_starts = find_first_indices(probes, keys)
            hits = np.flatnonzero(bucket_starts >= 0)
            bucket_sizes = (
                np.searchsorted(keys, probes[hits], "right") - bucket_starts[hits]
            )
            item_ids = items[segment_ranges(bucket_starts[hits], bucket_sizes)]
            pairs.append(np.repeat(hits % len(windows), bucket_sizes) << 32 | item_ids)
        unique_pairs = np.unique(np.concatenate(pairs))
        hits = unique_pairs >> 32
        item_ids = unique_pairs & 0xFFFFFFFF
        word_keys = windows[hits] + item_ids.astype(np.uint64)[:, None]
        is_oov = (find_first_indices(word_keys.ravel(), self._words) < 0).reshape(
            word_keys.shape
        )
        is_candidate = is_oov.sum(axis=1) <= self.edits
        return hits[is_candidate], item_ids[is_candidate]


class ItemIndex:
    """An approximate substring search index over items, which are texts numbered from 0."""

    def __init__(self, items: TokenizedTexts, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._items = np.split(items.hashes, items.offsets[1:-1])
        self._vocabulary = np.unique(items.hashes)
        self._tables: list[tuple[WindowTable, np.ndarray]] = []
        pending = items.counts > 0
        while pending.any():
            in_bucket = pending & (
                items.counts < SIZE_RATIO * items.counts[pending].min()
            )
            bucket_items = {
                int(item): self._items[item] for item in np.flatnonzero(in_bucket)
            }
            vocab_mask = np.isin(self._vocabulary, items.hashes[in_bucket[items.rows]])
            for table in WindowTable.long_and_short(bucket_items, tolerance):
                self._tables.append((table, np.append(vocab_mask, False)))
            pending &= ~in_bucket

    def matches(self, words: TokenizedTexts) -> list[tuple[int, int, int, int, int]]:
        """Return each item's best match per text as (row, item, item length, edits, end offset)."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, item, block in set(self._candidates(words)):
            item_words = self._items[item]
            text = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            start = max(block - 2, 0) * len(item_words)
            search_region = text[start : (block + 3) * len(item_words)]
            edits, end = find_best_alignment(
                item_words.tolist(), search_region.tolist()
            )
            if edits <= self._tolerance.edits(len(item_words)):
                best[row, item] = min(
                    (edits, start + end), best.get((row, item), (math.inf,))
                )
        return [
            (row, item, len(self._items[item]), *match)
            for (row, item), match in best.items()
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (row, item, block index) per hit, with the text divided into item-length blocks."""
        vocab_indices = find_first_indices(words.hashes, self._vocabulary)
        for table, vocab_mask in self._tables:
            # Each out-of-vocabulary (OOV) word costs an edit, so most windows can be pruned early.
            oov_cumsum = sizes_to_offsets(~vocab_mask[vocab_indices])
            rows, starts = _find_candidate_windows(words, oov_cumsum, table)
            batch_size = max(1, _WORDS_PER_BATCH // table.size)
            for batch_start in range(0, len(starts), batch_size):
                batch_slice = slice(batch_start, batch_start + batch_size)
                yield from self._probe(
                    words, rows[batch_slice], starts[batch_slice], table
                )

    def _probe(
        self,
        words: TokenizedTexts,
        rows: np.ndarray,
        starts: np.ndarray,
        table: WindowTable,
    ) -> Iterator[tuple[int, int, int]]:
        indices = starts[:, None] + np.arange(table.size)
        in_bounds = (indices >= words.offsets[rows, None]) & (
            indices < words.offsets[rows + 1, None]
        )
        windows = np.where(
            in_bounds, words.hashes.take(indices, mode="clip"), _PADDING_HASH
        )
        # Deduplicate windows by hash so that repeats, as in repetitive text, are embedded once.
        hashes = windows @ table.walks[0].coins[: table.size]
        order = np.argsort(hashes)
        _, run_starts, counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        hits, items = table.candidates(windows[order[run_starts]])
        matched = order[segment_ranges(run_starts[hits], counts[hits])]
        positions = np.maximum(starts[matched] - words.offsets[rows[matched]], 0)
        columns = (rows[matched], np.repeat(items, counts[hits]), positions)
        for row, item, position in zip(*(values.tolist() for values in columns)):
            yield row, item, position // len(self._items[item])


def find_best_alignment(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `item` to a substring of `text`, and its earliest end.

    Uses the bit-parallel algorithm of Myers (JACM 1999) with arbitrary-precision integers.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(item):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    high_bit = 1 << (len(item) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _find_candidate_windows(
    words: TokenizedTexts, oov_cumsum: np.ndarray, table: WindowTable
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start of each window with at most `table.edits` OOV or padding words."""
    starts = np.flatnonzero(
        oov_cumsum[table.size :] - oov_cumsum[: -table.size] <= table.edits
    )
    full_starts = starts[starts + table.size <= words.offsets[words.rows[starts] + 1]]
    rows = np.flatnonzero(words.counts >= table.size - table.edits)
    text_starts = words.offsets[rows, None]
    text_ends = words.offsets[rows + 1, None]
    pad_widths = np.arange(1, table.edits + 1)
    padded_starts = np.hstack(
        [text_starts - pad_widths, text_ends - table.size + pad_widths]
    )
    lo = np.maximum(padded_starts, text_starts)
    hi = np.minimum(padded_starts + table.size, text_ends)
    is_candidate = (
        oov_cumsum[hi] - oov_cumsum[lo] + table.size - (hi - lo) <= table.edits
    )
    rows = np.concatenate(
        [words.rows[full_starts], rows.repeat(is_candidate.sum(axis=1))]
    )
    return rows, np.concatenate([full_starts, padded_starts[is_candidate]])


def _sample_walks_for_recall(
    items: list[np.ndarray],
    table: WindowTable,
    tolerance: MatchTolerance,
    patterns: Sequence[EditPattern],
) -> list[RandomWalk]:
    """Sample walks until each edit pattern meets the target recall at the maximum edit distance."""
    rng = np.random.default_rng([tolerance.seed, table.size])
    # Leave a margin of two standard errors, since recall is estimated from a sample.
    miss_rate = 1 - tolerance.target_recall
    max_misses = max(
        0,
        NUM_TRIALS * miss_rate
        - 2 * math.sqrt(NUM_TRIALS * miss_rate * (1 - miss_rate)),
    )
    walks: list[RandomWalk] = []
    for pattern in patterns:
        trials = [items[index] for index in rng.integers(len(items), size=NUM_TRIALS)]
        originals = np.concatenate([table.windows(item) for item in trials])
        edited = np.concatenate(
            [
                _apply_random_edits(
                    item, tolerance.edits(len(item)), pattern, table, rng
                )
                for item in trials
            ]
        )
        is_new_word = edited == 0
        edited[is_new_word] = _random_odd_integers(rng, is_new_word.sum())
        pending = np.flatnonzero(is_new_word.sum(axis=1) <= table.edits)
        missed, n_walks = np.ones(NUM_TRIALS, bool), 0
        while missed.sum() > max_misses:
            if n_walks == _MAX_WALKS:
                raise ValueError(
                    f"{tolerance} is out of reach at {table.size} words; take fewer samples"
                )
            if n_walks == len(walks):
                walks.append(RandomWalk.draw(rng, table.size, tolerance.samples))
            hits = walks[n_walks].keys(originals[pending]) == walks[n_walks].keys(
                edited[pending]
            )
            missed[pending[hits.any(axis=0)] // table.count] = False
            pending = pending[missed[pending // table.count]]
            n_walks = n_walks + 1
    return walks


def _apply_random_edits(
    words: np.ndarray,
    n_edits: int,
    pattern: EditPattern,
    table: WindowTable,
    rng: np.random.Generator,
) -> np.ndarray:
    """Randomly edit an item and return its windows, with 0 for new words and trailing context."""
    max_runs, allowed_ops = pattern
    n_runs = min(max_runs, n_edits)
    run_ids = np.arange(n_edits) * n_runs // max(n_edits, 1)
    positions = np.sort(rng.integers(len(words) - n_edits + 1, size=n_runs))[
        run_ids
    ] + np.arange(n_edits)
    ops = rng.choice(allowed_ops, n_runs)[run_ids]
    insert_positions = positions[np.searchsorted(run_ids, run_ids)][ops == _INSERT]
    output_counts = 1 + np.bincount(insert_positions, minlength=len(words))
    output_counts[positions[ops == _DELETE]] = 0
    new_positions = np.cumsum(output_counts) - (output_counts > 0)
    edited = np.zeros(len(words) + n_edits, np.uint64)
    edited[new_positions[output_counts > 0]] = words[output_counts > 0]
    edited[new_positions[positions[ops == _REPLACE]]] = 0
    return edited[
        new_positions[table.starts(len(words))][:, None] + np.arange(table.size)
    ]


def _random_odd_integers(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
