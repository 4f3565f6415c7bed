"""Tests for token budgets against worked examples, and sampling against a sequential reference."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from smeltery.llm import mixing
from smeltery.llm.mixing import MixConfig, allocate_leaf_budgets, mix_sources
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    collect_records,
)
from tests.support import assert_rows, make_df

SUPPLY = {
    "web/en/a": 10,
    "web/en/b": 1000,
    "web/de/a": 1000,
    "books/en/c": 100,
    "spam/en/d": 500,
}
WEIGHTS = {("spam",): 0, ("*", "en"): 3}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        # The shortfall in web/en/a is reallocated only to its sibling, web/en/b.
        (400, {"web/en/a": 20, "web/en/b": 130, "web/de/a": 50, "books/en/c": 200}),
        # The books subtree is exhausted, so web splits the remainder by its own weights.
        (1000, {"web/en/a": 20, "web/en/b": 580, "web/de/a": 200, "books/en/c": 200}),
        (9999, {"web/en/a": 20, "web/en/b": 2000, "web/de/a": 2000, "books/en/c": 200}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [(path.split("/"), tokens) for path, tokens in SUPPLY.items()]
    sizes = make_df(spark, "node array<string>, n_tokens long", leaves)
    budgets = allocate_leaf_budgets(
        sizes, MixConfig(weights=WEIGHTS, total_tokens=total, max_epochs=2)
    )
    assert_rows(budgets.select(F.array_join("node", "/"), "budget"), expected.items())


def test_each_leaf_selects_longest_prefix_of_epochs_within_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_STRETCH_BITS", (2, 4))
    rng = random.Random(0)
    rows = [
        (i, rng.choice(["hot"] * 8 + ["a", None]), rng.randrange(40))
        for i in range(900)
    ]
    docs = make_df(spark, "doc_id long, source string, size int", rows)
    config = MixConfig(
        ["source"], {("a",): 2}, total_tokens=10_000, max_epochs=3, seed=5
    )
    all_rows = collect_records(
        mix_sources(docs, replace(config, total_tokens=10**9), F.col("size"))
    )
    assert len(all_rows) == 3 * sum(size > 0 for *_, size in rows)

    # Three epochs of source "a" fill only 4128 of its 5000-token budget; the others split the rest.
    expected = []
    for source, budget in {"hot": 2936, "a": 4128, None: 2936}.items():
        source_rows = [row for row in all_rows if row["source"] == source]
        source_rows.sort(key=lambda row: (row["epoch"], row["order_key"]))
        running_totals = accumulate(row["size"] for row in source_rows)
        expected += [
            tuple(row.values())
            for row, total in zip(source_rows, running_totals)
            if total <= budget
        ]
    mixed = mix_sources(docs.repartition(7), config, F.col("size"))
    assert_rows(mixed, expected)
    assert len({row["order_key"] for row in all_rows}) == len(all_rows)
    assert "Python" not in get_executed_plan(mixed)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "word " * 100_000), (3, "one")]
    config = MixConfig(["source"], max_epochs=1)
    mixed = mix_sources(documents(spark, rows, "source node row epoch cutoff"), config)
    selected = [(3, 1), (3, 1), (4, 5), (5, 1), (None, 100_000)]
    expected = [(doc_id, n_tokens, 0, "mine") for doc_id, n_tokens in selected]
    assert_rows(mixed.select("doc_id", "n_tokens", "epoch", "node"), expected)
    assert mix_sources(documents(spark, [], "source"), config).isEmpty()


def test_rejects_invalid_config():
    for options in ({"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}):
        with pytest.raises(ValueError):
            MixConfig(**options)
