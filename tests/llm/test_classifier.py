"""Tests for the byte-level classifier: chunking, gradients and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smeltery.llm import jobs
from smeltery.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    TextChunks,
    TrainingConfig,
)
from smeltery.llm.classifier import predict_probability, train_classifier
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_rows, make_df


def random_network() -> ByteNetwork:
    network = ByteNetwork()
    rng = np.random.default_rng(0)
    network.weights = {
        name: values + 0.1 * rng.standard_normal(values.shape)
        for name, values in network.weights.items()
    }
    return network


@pytest.mark.parametrize("length", [0, 3, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_filter_position(length):
    chunks = TextChunks.of(pa.array(["x" * length]))
    covered = {
        start + i
        for start in chunks.starts
        for i in range(CHUNK_BYTES - FILTER_BYTES + 1)
    }
    assert covered >= set(range(length - FILTER_BYTES + 1))
    assert (chunks.read(slice(None)) == ord("x")).sum(axis=1).min() == min(
        length, CHUNK_BYTES
    )


def test_gradients_match_finite_differences():
    network = random_network()
    rng = np.random.default_rng(1)
    batch = rng.integers(32, 127, (3, 1, CHUNK_BYTES), np.uint8)
    texts = pa.array([row.tobytes() for row in batch])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for name, gradient in network.gradients(batch, labels, np.ones(3)).items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        base_loss = compute_loss()
        network.weights[name] += step
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_score_depends_on_end_of_long_text_but_not_on_other_texts():
    network = random_network()
    prefix = "word " * 40_000
    scores = network.probabilities(
        pa.array([f"{prefix}end", f"{prefix}#$%", "short", "short"])
    )
    assert scores[0] != scores[1] and scores[2] == pytest.approx(scores[3])


def test_held_out_accuracy_meets_threshold(spark, sample_data):
    labels = collect_by_doc_id(spark.read.parquet(f"{sample_data}/labels.parquet"))
    scores = collect_by_doc_id(jobs.score_document_quality(spark, sample_data))
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out_ids = [doc_id for doc_id in labels if scores[doc_id]["held_out"]]
    assert (
        np.mean([scores[i]["predicted"] == labels[i]["quality"] for i in held_out_ids])
        >= 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(50)])
    labels = docs.filter(jobs.held_out()).withColumn("quality", F.lit(1))
    assert jobs.train_quality_classifier(docs, labels).probabilities(
        pa.array(["text"])
    ) == [0.5]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    docs = documents(spark, rows, "label chunks")
    label_rows = [(0, 0), (3, 1), (3, 1), (4, None), (5, 7), (None, 1), (99, 0)]
    labels = make_df(spark, "doc_id long, label int", label_rows)
    network = train_classifier(
        docs, labels, max_documents=3, training=TrainingConfig(steps=40)
    )
    scores = network.probabilities(pa.array([text or "" for _, text in rows]))
    assert scores[0] < 0.1 and scores[3] > 0.9
    expected = [
        (doc_id, round(score, 3)) for (doc_id, _), score in zip(rows, scores.tolist())
    ]
    assert_rows(
        docs.select("doc_id", F.round(predict_probability(network), 3)), expected
    )
    empty_df = documents(spark, [])
    assert empty_df.select(
        predict_probability(train_classifier(empty_df, labels))
    ).isEmpty()
