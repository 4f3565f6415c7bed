"""Tests for the Jaccard join and its signatures against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import jaccard
from smeltery.llm.combinations import CombinationPrefixScheme
from smeltery.llm.jaccard import JaccardJoin, drop_near_duplicates
from smeltery.llm.shingles import ShingleSets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split,
)
from tests.support import assert_rows


def shingles(text: str | None, size: int) -> frozenset:
    words = split(text and text.encode().lower().decode())
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], float]:
    similarities = {
        (i, j): Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j]) or 1)
        for i, j in combinations(range(len(sets)), 2)
        if not sets[i].isdisjoint(sets[j])
    }
    return {
        pair: float(value) for pair, value in similarities.items() if value >= threshold
    }


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate shuffled texts with duplicates, edit chains, a large cluster and a shared footer."""
    rng = random.Random(seed)
    footer, texts = generate_words(rng, 40), []
    for length, n_variants in [
        (2, 4),
        (9, 9),
        (20, 12),
        (34, 20),
        (66, 90),
        (130, 25),
        (1000, 6),
    ]:
        cluster = [generate_words(rng, length)]
        for _ in range(n_variants):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randrange(2 + length // 50)
                )
            )
        texts += cluster
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(30)]
    joined = [" ".join(words) for words in texts]
    joined += [joined[40].upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return rng.sample(joined, len(joined))


@pytest.mark.parametrize("threshold", ["3/10", "3/5", "4/5", "17/20", "1"])
@pytest.mark.parametrize("limits", [(), (1, 1), (2, 6, 20), (8, 256)])
def test_similar_sets_always_share_an_indexed_signature(threshold, limits):
    texts = [text for text in generate_near_duplicates(len(limits)) if split(text)]
    sets = ShingleSets.of(pa.array(texts), 2)
    _, inverse, counts = np.unique(sets.tokens, return_inverse=True, return_counts=True)
    scheme = CombinationPrefixScheme(Fraction(threshold), limits)
    signatures = scheme.sign(sets.tokens, counts[inverse], sets.sizes)
    probed = [
        set(signatures.values[signatures.sets == row]) for row in range(len(texts))
    ]
    indexed = [
        set(signatures.values[(signatures.sets == row) & signatures.indexed])
        for row in range(len(texts))
    ]
    pairs = brute_force_similar_pairs(
        [shingles(text, 2) for text in texts], Fraction(threshold)
    )
    by_size = (sorted(pair, key=sets.sizes.__getitem__) for pair in pairs)
    assert pairs and all(
        indexed[smaller] & probed[larger] for smaller, larger in by_size
    )


def test_indexes_frequent_tokens_in_pairs_and_rare_tokens_individually():
    tokens = np.array([2, 4, 8, 16, 32, 64, 128], np.uint64)
    frequencies = np.array([9, 9, 9, 9, 9, 9, 2])
    signatures = CombinationPrefixScheme(Fraction(7, 10), (4,)).sign(
        tokens, frequencies, np.array([7])
    )
    assert sorted(signatures.values.tolist()) == [2 + 4, 2 + 8, 4 + 8, 128]


@pytest.mark.parametrize(
    ("size", "threshold", "block"), [(4, "0.85", 1024), (2, "0.7", 16)]
)
def test_groups_members_and_pairs_match_brute_force(
    spark, monkeypatch, size, threshold, block
):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)
    texts = generate_near_duplicates(size)
    sets = [shingles(text, size) for text in texts]
    edges = brute_force_similar_pairs(sets, Fraction(threshold))
    roots = list(range(len(sets)))
    for pair in edges:
        low, high = sorted(roots[node] for node in pair)
        roots = [low if root == high else root for root in roots]
    degrees = Counter(node for pair in edges for node in pair)
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else row
        for row, shingle_set in enumerate(sets)
    ]

    docs = documents(spark, enumerate(texts), "shard digest n_shingles")
    join = JaccardJoin(
        docs, shingle_words=size, threshold=float(threshold), class_limits=(3, 20)
    )
    rows = list(enumerate(map(len, sets)))
    assert_rows(join.groups(), [(row, n, roots[row], degrees[row]) for row, n in rows])
    assert_rows(
        join.members(),
        [
            (r, n, canonical_ids[r], canonical_ids.count(canonical_ids[r]))
            for r, n in rows
        ],
    )
    assert_rows(
        join.pairs(),
        [(*pair, edges[pair]) for pair in edges if set(pair) <= set(canonical_ids)],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    join = JaccardJoin(documents(spark, rows), shingle_words=1, threshold=0.85)
    assert_rows(join.pairs(), [(1, 2, 0.85)])


def test_handles_null_ids_and_duplicate_rows(spark):
    text = " ".join(generate_words(random.Random(0), 30_000))
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text + " more"),
        (7, None),
        (8, None),
    ]
    groups = JaccardJoin(documents(spark, rows)).groups().drop("n_shingles")
    assert_rows(
        groups, [(None, None, 0), (5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 7, 0), (8, 8, 0)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
