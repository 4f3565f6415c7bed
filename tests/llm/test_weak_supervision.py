"""Tests for text signals against a Python reference and the label model on synthetic votes."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from smeltery.llm import jobs
from smeltery.llm.signals import compute_text_signals
from smeltery.llm.weak_supervision import (
    LabelModel,
    LabelingFunction,
    evaluate_quality,
    with_votes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_words,
    split,
)
from tests.support import assert_rows, make_df


def reference_signals(text: str | None) -> tuple[int, ...]:
    text, words = text or "", split(text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    ascii_words = split(re.sub(r"[^\0-\x7f]", "a", text))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeated_starts for offset in range(3)}),
        len(lines),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[.,;:!?]", text)),
        sum(
            bool(re.fullmatch("[A-Za-z][a-z]*[.,;:!?]?", word)) for word in ascii_words
        ),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "B", "é", " ", " ", " ", "\n", "\r\n", "#", ".", "|", "a b a\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(generate_words(rng, 300_000))]),
        (None, "x"),
    ]
    expected = [(doc_id, *reference_signals(text)) for doc_id, text in rows + rows[:2]]
    assert_rows(
        compute_text_signals(documents(spark, rows + rows[:2], "n_words")), expected
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    coverage = np.array([0.3, 0.8, 0.9, 1, 0.5])
    true_labels = np.where(rng.random((200_000, 1)) < 0.75, 1, -1)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < coverage
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.01)
    assert model.shares == pytest.approx([0.25, 0.75], abs=0.01)


def test_labeling_functions_prioritize_bad_votes_and_abstain_on_null(spark):
    df = make_df(spark, "x int", [(None,), (0,), (1,), (2,)])
    votes_df = with_votes(
        df, [LabelingFunction("size", bad_if="x > 1", good_if="x > 0")]
    )
    assert_rows(votes_df, [(None, [0]), (0, [0]), (1, [1]), (2, [-1])])


def test_noisy_labeling_function_is_outvoted(spark):
    rules = [
        LabelingFunction(f"true_{n}", f"doc_id % 5 = 0 AND doc_id % {n} > 0", "true")
        for n in (7, 11, 13)
    ]
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(1, 1000)])
    rules_with_noise = [*rules, LabelingFunction("noise", bad_if="doc_id % 2 = 0")]
    accepted_df = (
        evaluate_quality(docs_df, rules_with_noise, base_failure="false")
        .filter("kept")
        .select("doc_id")
    )
    assert_rows(accepted_df, [(doc_id,) for doc_id in range(1, 1000) if doc_id % 5])


def test_predictions_agree_with_held_out_labels(spark, sample_data):
    labels = collect_by_doc_id(spark.read.parquet(f"{sample_data}/labels.parquet"))
    predictions = collect_by_doc_id(
        jobs.evaluate_quality_rules(spark, sample_data).filter("NOT base_failed")
    )
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        ids = [
            n for n in predictions.keys() & labels if labels[n]["quality"] == quality
        ]
        assert (
            np.mean([predictions[doc_id]["kept"] == quality for doc_id in ids])
            >= min_recall
        )


def test_edge_case_texts_fail_base_check_and_empty_input_returns_no_rows(spark):
    scored_df = evaluate_quality(
        documents(spark, enumerate(EDGE_CASE_TEXTS), "votes kept")
    )
    checks_df = scored_df.selectExpr(
        "base_failed", "kept", "quality_probability BETWEEN 0 AND 1"
    )
    assert_rows(checks_df, [(True, False, True)] * len(EDGE_CASE_TEXTS))
    assert evaluate_quality(documents(spark, [])).isEmpty()
