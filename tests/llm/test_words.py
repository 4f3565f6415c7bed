"""Tests for tokenization, hashing and packing against pure Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import merge_spans, sizes_to_offsets, batch_slices
from smeltery.llm.packing import pack, unpack
from smeltery.llm.words import TokenizedTexts
from tests.llm.texts import split

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS_STRATEGY = st.lists(st.none() | st.text("ab \n\té\x00 ", max_size=60), max_size=6)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_window_hashes_match_iff_words_match(texts, size):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [split(text) for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected_words]
    windows = [
        tuple(words[i : i + size])
        for words in expected_words
        for i in range(len(words) - size + 1)
    ]
    hashes = tokenized.window_hashes(tokenized.window_starts(size), size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes)) == 40


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=8), max_size=5), st.booleans()
)
def test_pack_unpack_round_trip(lists, ascending):
    values = [
        value for part in lists for value in (sorted(part) if ascending else part)
    ]
    offsets = sizes_to_offsets(np.array([len(part) for part in lists]))
    packed = pa.chunked_array([pack(np.array(values, np.uint64), offsets, ascending)])
    assert [part.tolist() for part in unpack(packed, ascending)] == [
        values,
        offsets.tolist(),
    ]


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = merge_spans(np.array([0, 2, 5, 20]), 3)
    assert (starts.tolist(), ends.tolist()) == ([0, 5, 20], [5, 8, 23])


def test_oversized_segment_gets_its_own_batch():
    assert list(batch_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
