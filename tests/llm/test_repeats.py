"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from smeltery.llm import repeats
from smeltery.llm.repeats import deduplicate_substrings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    get_executed_plan,
    generate_words,
    split,
)
from tests.support import assert_rows


def reference_deduplicated_words(
    rows: list[tuple[int, str | None]], size: int
) -> dict[int, list[str]]:
    seen, words_by_doc_id = set(), {}
    for doc_id, text in sorted(rows):
        words = split(text)
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        duplicate_starts = [i for i, window in enumerate(windows) if window in seen]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(size)
        }
        words_by_doc_id[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return words_by_doc_id


def generate_overlapping_texts(seed: int, size: int) -> list[tuple[int, str | None]]:
    """Generate (doc_id, text) rows that share passages of about `size` words at random offsets."""
    rng = random.Random(seed)
    texts = [
        generate_words(rng, 4 * size),
        generate_words(rng, 3 * size, vocabulary=3),
        ["same"] * 3 * size,
    ]
    for _ in range(150):
        words = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source) or 1)
            length = rng.choice([size - 1, size, size + 1, 3 * size])
            words += source[start : start + length] + generate_words(
                rng, rng.randrange(size)
            )
        texts += [words, apply_random_edits(rng, words, rng.randrange(3))]
    texts.append(generate_words(rng, 30_000) + texts[0])
    joined = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    return list(zip(rng.sample(range(-500, 500), len(joined)), joined))


def assert_matches_brute_force(
    spark, rows: list[tuple[int, str | None]], size: int
) -> None:
    actual = collect_by_doc_id(deduplicate_substrings(documents(spark, rows), size))
    expected = reference_deduplicated_words(rows, size)
    assert {doc_id: split(row["text"]) for doc_id, row in actual.items()} == expected
    for doc_id, text in rows:
        row = actual[doc_id]
        assert (
            row["n_words"]
            == len(split(text))
            == len(expected[doc_id]) + row["n_removed"]
        )
        lengths = [span["end_word"] - span["start_word"] for span in row["repeats"]]
        assert sum(lengths) == row["n_removed"]


@pytest.mark.parametrize("size", [1, 7, 50])
def test_deduplication_matches_brute_force(spark, size):
    assert_matches_brute_force(spark, generate_overlapping_texts(size, size), size)


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_ANCHOR_SPARE_BITS", -15)
    assert_matches_brute_force(spark, generate_overlapping_texts(3, 10), 10)


def test_repeats_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c d e f"), (2, " x\ty b c\nd e  z\n"), (3, "y z a b c d")]
    actual = collect_by_doc_id(deduplicate_substrings(documents(spark, rows), 3))
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3)] == [
        "a b c d e f",
        " x\ty z\n",
        "y z ",
    ]
    assert actual[2]["repeats"] == [{"start_word": 2, "end_word": 6, "first_doc_id": 1}]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c"),
        (3, None),
        (4, "p q p q p"),
    ]
    result = deduplicate_substrings(documents(spark, rows, "shard others n_words"), 3)
    assert result.columns == [
        "doc_id",
        "text",
        "shard",
        "others",
        "n_words",
        "n_removed",
        "repeats",
    ]
    assert_rows(
        result.select("doc_id", "text", "n_removed", "shard"),
        [
            (doc_id, "" if doc_id == 2 else text, 3 * (doc_id == 2), "mine")
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_texts_are_shuffled_only_once(spark, tiny_data):
    plan = get_executed_plan(
        deduplicate_substrings(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
