"""Train a `ByteNetwork` on a bounded sample of labelled documents and run batch inference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    sizes_to_offsets,
    batch_slices,
    segment_ranges,
    segment_ids,
)
from smeltery.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    TextChunks,
    TrainingConfig,
)
from smeltery.llm.documents import select_id_and_text, valid_utf8_text
from smeltery.llm.words import (
    SLICE_BYTES,
    from_bytes,
    slice_batches,
    get_bytes_and_offsets,
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8000,
    max_chunks: int = 16,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a binary classifier that predicts `label` from text, joining `labels` on `doc_id`.

    The network is fitted on a seeded sample of at most `max_documents` labelled documents, with up
    to `max_chunks` evenly spaced chunks from each (at most 33 MB by default). Labels that are null,
    not 0 or 1, or have no matching document are ignored, as are other columns. Label rows are
    deduplicated. If no labels remain, the network is returned untrained.
    """
    label_df = labels.filter("label IN (0, 1)").selectExpr(
        "doc_id", "CAST(label AS INT) AS label"
    )
    label_df = label_df.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    sort_keys = [F.xxhash64(F.lit(training.seed), "doc_id"), "doc_id", "label"]
    sampled_labels = F.broadcast(label_df.orderBy(*sort_keys).limit(max_documents))

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            chunks = _sample_chunks_evenly(TextChunks.of(batch["text"]), max_chunks)
            yield batch.select(["doc_id", "label"]).append_column("chunks", chunks)

    examples = select_id_and_text(docs).join(sampled_labels, "doc_id")
    examples = examples.mapInArrow(
        extract_chunks, "doc_id long, label int, chunks binary"
    )
    # Apply the limit again because duplicate document ids can fan out the join.
    sample = examples.orderBy(*sort_keys, "chunks").limit(max_documents).toArrow()

    network = ByteNetwork(training.seed)
    if len(sample):
        data, offsets = get_bytes_and_offsets(sample["chunks"])
        counts = np.diff(offsets) // CHUNK_BYTES
        network.fit(
            data.reshape(-1, CHUNK_BYTES), counts, sample["label"].to_numpy(), training
        )
    return network


def predict_probability(network: ByteNetwork) -> Column:
    """Predict the probability of label 1 for each full `text`. Nulls are treated as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for rows in batch_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            scores[rows] = network.probabilities(texts[rows])
        return pa.array(scores)

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses it.
    return score.asNondeterministic()(valid_utf8_text())


def _sample_chunks_evenly(chunks: TextChunks, max_chunks: int) -> pa.Array:
    """Concatenate up to `max_chunks` evenly spaced chunks into one binary value per text."""
    n_sampled = np.minimum(chunks.counts, max_chunks)
    rows = segment_ids(n_sampled)
    indices = (
        (2 * segment_ranges(0, n_sampled) + 1)
        * chunks.counts[rows]
        // (2 * n_sampled[rows])
    )
    data = chunks.read(sizes_to_offsets(chunks.counts)[rows] + indices).ravel()
    return from_bytes(data, sizes_to_offsets(n_sampled) * CHUNK_BYTES, pa.binary())
