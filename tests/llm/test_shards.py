"""Tests that task size in corpus-wide joins stays bounded despite hot keys and duplicate rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import shards
from smeltery.llm.backoff import compute_backoff_scores
from smeltery.llm.jaccard import JaccardJoin
from smeltery.llm.repeats import deduplicate_substrings
from smeltery.llm.shards import ShardAggregation, KeySpace, ShardedCorpus
from tests.llm.test_repeats import (
    assert_matches_brute_force,
    generate_overlapping_texts,
)
from tests.llm.texts import documents, generate_words
from tests.support import assert_rows


def test_hot_key_is_aggregated_with_bounded_fan_in(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SENDERS", 2)

    def emit_keys(docs):
        shard_key = 1 + docs["shard"][0].as_py()
        return {
            "key": np.array([0, shard_key], np.uint64),
            "count": np.array([len(docs), 7]),
        }

    def build_response(entries, aggregated):
        sender_counts = np.full(len(entries["shard"]), len(set(entries["shard"])))
        return {"shard": entries["shard"], "senders": sender_counts} | aggregated

    def summarize_shard(_docs, results):
        (hot_count, local_count), max_senders = results["count"].tolist(), int(
            results["senders"].max()
        )
        return pa.table(
            {"common": [hot_count], "own": [local_count], "senders": [max_senders]}
        )

    corpus = ShardedCorpus(
        documents(spark, [(doc_id, "word") for doc_id in range(400)])
    )
    aggregation = ShardAggregation(
        {"count": np.add}, build_response, gives=("count", "senders")
    )
    counts = corpus.ask(emit_keys, KeySpace(bits=4, part_bits=4), aggregation)
    result_df = corpus.apply(
        summarize_shard, "common long, own long, senders long", counts
    )
    assert_rows(result_df, [(400, 7, 2)] * 8)


def test_tree_aggregation_preserves_substring_deduplication(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SENDERS", 3)
    assert_matches_brute_force(spark, generate_overlapping_texts(5, 10), 10)


def test_tree_aggregation_preserves_backoff_scores(spark, monkeypatch):
    rng = random.Random(0)
    docs_df = documents(
        spark, [(n, " ".join(generate_words(rng, n, 30))) for n in range(60)]
    )
    expected = [tuple(row) for row in compute_backoff_scores(docs_df).collect()]
    monkeypatch.setattr(shards, "MAX_SENDERS", 3)
    assert_rows(compute_backoff_scores(docs_df), expected)


@pytest.mark.parametrize(("text", "shard_rows"), [("x" * 100, 10_000), (None, 200)])
def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, monkeypatch, text, shard_rows
):
    monkeypatch.setattr(shards, "SHARD_ROWS", shard_rows)
    rows = [(doc_id if doc_id % 3 else None, text) for doc_id in range(3000)]
    corpus = ShardedCorpus(documents(spark, rows), shard_bytes=20_000)
    sizes_df = corpus.apply(lambda docs: pa.table({"size": [len(docs)]}), "size long")
    assert_rows(sizes_df.selectExpr("sum(size)", "max(size) < 300"), [(3000, True)])


def test_distributing_duplicates_across_shards_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_ROWS", 10)
    text = " ".join(f"w{i}" for i in range(60))
    docs_df = documents(spark, [(1, text)] * 40 + [(2, f"{text} more"), (3, "other")])
    removed_counts_df = deduplicate_substrings(docs_df).select("doc_id", "n_removed")
    assert_rows(removed_counts_df, [(1, 0)] * 40 + [(2, 60), (3, 0)])
    groups_df = JaccardJoin(docs_df).groups().drop("n_shingles")
    assert_rows(groups_df, [(1, 1, 40)] * 40 + [(2, 1, 40), (3, 3, 0)])
