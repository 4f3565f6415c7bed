"""Tests for Stupid Backoff scoring against a Counter-based reference and a worked example."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from smeltery.llm.backoff import compute_backoff_scores
from smeltery.llm.words import TokenizedTexts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    get_executed_plan,
    generate_words,
    split,
)
from tests.support import assert_rows, event_log, total_shuffle_write


def count_ngrams(text: str | None, order: int) -> Counter:
    words = split(text and text.encode().lower().decode())
    spans = (
        (i, size)
        for size in range(order + 1)
        for i in range(len(words) - max(size, 1) + 1)
    )
    return Counter(tuple(words[i : i + size]) for i, size in spans)


def reference_score(text: str | None, corpus_counts: Counter, order: int) -> float:
    counts = {
        ngram: corpus_counts[ngram] - count
        for ngram, count in count_ngrams(text, order).items()
    }

    def score(ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = split(text and text.encode().lower().decode())
    ends = range(1, len(words) + 1)
    return sum(
        (math.log10(score(tuple(words[max(0, end - order) : end]))) for end in ends),
        0.0,
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_leave_one_out_reference(spark, order):
    rng = random.Random(order)
    texts = [" ".join(generate_words(rng, rng.randrange(200), 40)) for _ in range(60)]
    texts += [texts[0].upper(), " ".join(generate_words(rng, 30_000)), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (1, texts[1]), (None, "w1 w2 w3")]
    corpus_counts = Counter(
        ngram for _, text in rows for ngram in count_ngrams(text, order).elements()
    )
    expected = [
        (doc_id, len(split(text)), reference_score(text, corpus_counts, order))
        for doc_id, text in rows
    ]
    scores = compute_backoff_scores(
        documents(spark, rows, "shard scored counted n_words"), order=order
    )
    assert_rows(scores.select("doc_id", "n_words", "log10_score"), expected)


def test_worked_example_with_separate_corpus(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d"), (3, "c a")])
    scores = collect_by_doc_id(
        compute_backoff_scores(documents(spark, [(1, "A b c a z"), (2, None)]), corpus)
    )
    product = (3 / 8) * (2 / 3) * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 9)
    expected = [1, 5, 2, 1, math.log10(product), product**-0.2]
    assert list(scores[1].values()) == pytest.approx(expected)
    assert list(scores[2].values()) == [2, 0, 0, 0, 0.0, None]
    assert len(scores) == 2


def test_words_with_same_hash_prefix_are_counted_separately(spark):
    texts = ["w2564018", "w14617847"]
    words = TokenizedTexts.of(pa.array(texts))
    first_hash, second_hash = words.window_hashes(words.window_starts(1), 1)
    assert 0 < first_hash ^ second_hash < 1 << 17
    scores = compute_backoff_scores(documents(spark, enumerate(texts)))
    expected = [(doc_id, 1, math.log10(0.4 / 2)) for doc_id in range(2)]
    assert_rows(scores.select("doc_id", "n_unknown", "log10_score"), expected)


def test_texts_and_ngrams_are_compressed_before_shuffle(spark, tmp_path):
    rng = random.Random(4)
    texts = [" ".join(generate_words(rng, 5000)) for _ in range(80)]
    with event_log(spark, tmp_path / "log"):
        scores = compute_backoff_scores(documents(spark, enumerate(texts)))
        assert_rows(scores.select("n_words"), [(5000,)] * 80)
    assert total_shuffle_write(tmp_path / "log", "Bytes") < 15 * 80 * 5000


def test_empty_input_returns_no_scores(spark):
    assert compute_backoff_scores(documents(spark, [])).isEmpty()


def test_texts_are_shuffled_only_once(spark, tiny_data):
    plan = get_executed_plan(
        compute_backoff_scores(spark.read.parquet(f"{tiny_data}/documents.parquet"))
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)
