"""Tests for benchmark contamination against a full edit-distance table. All items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm.cgk import ItemIndex, MatchTolerance, RandomWalk, find_best_alignment
from smeltery.llm.contamination import (
    drop_contaminated,
    find_contamination,
    tokenize_normalized,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_rows, make_df

QUESTION = "Which of the nine moons of Orvane, if any, rises twice in a single night?"


def reference_alignment(item: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return min(row), row.index(min(row))


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def test_alignment_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        item = rng.choices(range(4), k=rng.randrange(1, 80))
        text = rng.choices(range(5), k=rng.randrange(120))
        assert find_best_alignment(item, text) == reference_alignment(item, text)


def test_embedding_maps_single_deletion_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 1 << 64, 201, np.uint64)
    windows = np.stack([words[:-1], np.delete(words, 3)])
    embeddings = [RandomWalk.draw(rng, 200, 4).embed(windows) for _ in range(100)]
    assert np.median([(pair[:, 0] != pair[:, 1]).sum() for pair in embeddings]) < 20


@pytest.mark.parametrize("share_of_edits", [0, 0.5, 1])
def test_recall_meets_target_without_false_positives(share_of_edits):
    rng = random.Random(1)
    tolerance = MatchTolerance()
    items = [generate_words(rng, rng.randrange(8, 70)) for _ in range(300)]
    texts = [
        generate_words(rng, rng.choice([0, 60]))
        + apply_random_edits(
            rng, item, int(share_of_edits * tolerance.edits(len(item)))
        )
        + generate_words(rng, rng.choice([0, 60]))
        for item in items
    ] + [generate_words(rng, 500) for _ in range(100)]
    index = ItemIndex(tokenize_normalized(pa.array(map(" ".join, items))), tolerance)
    matches = index.matches(tokenize_normalized(pa.array(map(" ".join, texts))))
    assert len(matches) >= len(items) * (
        tolerance.target_recall if share_of_edits else 1
    )
    for row, item, _, edits, end in matches:
        assert row == item and (edits, end) == reference_alignment(
            items[item], texts[row]
        )


def apply_edit_runs(
    rng: random.Random, words: list[str], n_edits: int, n_runs: int, kind: str
) -> list:
    """Return a copy of `words` with `n_edits` edits of one kind, in up to `n_runs` contiguous runs."""
    words, n_runs = list(words), min(n_runs, n_edits)
    for run in range(n_runs):
        length = (n_edits + run) // n_runs
        inserted = [
            f"new{rng.randrange(10**9)}" for _ in range(length * (kind != "delete"))
        ]
        n_deleted = length * (kind != "insert")
        start = rng.randrange(len(words) - n_deleted + 1)
        words[start : start + n_deleted] = inserted
    return words


@pytest.mark.parametrize("runs", [1, 2, 4])
@pytest.mark.parametrize("kind", ["delete", "insert", "replace"])
def test_edit_runs_meet_target_recall_and_single_run_has_full_recall(kind, runs):
    rng = random.Random(2)
    tolerance = MatchTolerance()
    items = [generate_words(rng, rng.randrange(15, 120)) for _ in range(200)]
    texts = [
        generate_words(rng, rng.choice([0, 150]))
        + apply_edit_runs(rng, item, tolerance.edits(len(item)), runs, kind)
        + generate_words(rng, rng.choice([0, 30]))
        for item in items
    ]
    index = ItemIndex(tokenize_normalized(pa.array(map(" ".join, items))), tolerance)
    matches = index.matches(tokenize_normalized(pa.array(map(" ".join, texts))))
    assert len(matches) >= len(items) * (tolerance.target_recall if runs > 1 else 1)
    for row, item, _, edits, end in matches:
        assert row == item and (edits, end) == find_best_alignment(
            items[item], texts[row]
        )


def test_finds_item_truncated_at_either_end_of_text():
    item = [f"w{i}" for i in range(100)]
    texts = [item[20:], item[:80], [], item[21:], item[:79], item[79:]]
    index = ItemIndex(tokenize_normalized(pa.array([" ".join(item)])), MatchTolerance())
    matches = index.matches(tokenize_normalized(pa.array(map(" ".join, texts))))
    assert sorted(matches) == [(0, 0, 100, 20, 80), (1, 0, 100, 20, 80)]


def test_indexes_items_of_any_length_and_rejects_unreachable_recall():
    items = [" ".join(f"w{size}x{i}" for i in range(size)) for size in range(1, 13)]
    words = tokenize_normalized(pa.array(items))
    matches = ItemIndex(words, MatchTolerance()).matches(words)
    assert sorted(match[:2] for match in matches) == [(row, row) for row in range(12)]
    with pytest.raises(ValueError, match="out of reach"):
        ItemIndex(words, MatchTolerance(samples=20))


@pytest.mark.parametrize("block_items", [1000, 2])
def test_matching_tolerates_case_punctuation_and_small_edits(spark, block_items):
    long_text = " ".join(generate_words(random.Random(0), 300_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"“{QUESTION.upper()}”"),
        (11, f"{long_text} {QUESTION.replace('nine', 'ten').replace(' if any,', '')}"),
        (12, QUESTION.replace("the nine moons of", "all these by")),
        (13, QUESTION[:40]),
        (14, QUESTION[40:]),
        *[(None, "it is Blue whale")] * 2,
    ]
    items = make_items_df(
        spark, [(1, QUESTION), (None, "blue whale"), (3, None), (4, "?")] * 2
    )
    matches = find_contamination(
        documents(spark, rows, "item_id"), items, block_items=block_items
    )
    null_id_matches = [(None, None, 2, 0, 4, 1.0)] * 2
    assert_rows(
        matches,
        [(10, 1, 15, 0, 15, 1.0), (11, 1, 15, 3, 300_013, 0.8), *null_id_matches],
    )


def test_drop_contaminated_does_not_require_unique_ids(spark):
    rows = [
        (None, QUESTION),
        (None, "clean"),
        (1, QUESTION),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows, "row"), make_items_df(spark, [(1, QUESTION)])
    )
    assert_rows(clean_df, [(*row, "mine") for row in rows if row[1] != QUESTION])


def test_empty_input_returns_no_matches(spark):
    assert find_contamination(
        documents(spark, [(1, QUESTION)]), make_items_df(spark, [])
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), make_items_df(spark, [(1, QUESTION)])
    ).isEmpty()
