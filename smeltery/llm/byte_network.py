"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution, max pooling and a hidden layer to produce a logit, and the text's logit is the mean
over its chunks. Pooling per chunk lets the network detect that a passage lacks a feature, such as
variety, which max pooling over the whole text would hide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from smeltery.llm.arrays import (
    sizes_to_offsets,
    segment_ranges,
    segment_ids,
    segment_sums,
)
from smeltery.llm.words import TextArray, get_bytes_and_offsets

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
FILTER_BYTES = 4
EMBEDDING_SIZE = 8
NUM_FILTERS = 64
HIDDEN_UNITS = 32

#: Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_CHUNKS_PER_BATCH = 64

#: Per-filter output multiplier, used as a scaled dropout mask during training.
Gains = np.ndarray | int


@dataclass(frozen=True)
class TextChunks:
    """Chunk offsets for a batch of texts. Each has at least one chunk; the last is end-aligned."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> TextChunks:
        data, offsets = get_bytes_and_offsets(texts)
        stride = CHUNK_BYTES - OVERLAP_BYTES
        last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
        counts = 1 + -(-last_starts // stride)
        rows = segment_ids(counts)
        starts = offsets[rows] + np.minimum(
            segment_ranges(0, counts) * stride, last_starts[rows]
        )
        return cls(np.pad(data, (0, CHUNK_BYTES)), starts, offsets[rows + 1], counts)

    def read(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the selected chunks as rows padded to `CHUNK_BYTES` bytes."""
        starts = self.starts[indices]
        chunks = sliding_window_view(self.data, CHUNK_BYTES)[starts]
        chunks[np.arange(CHUNK_BYTES) >= (self.ends[indices] - starts)[:, None]] = (
            PADDING_BYTE
        )
        return chunks


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam. Each step samples `batch_texts` texts, `batch_chunks` chunks each.

    `dropout` is the fraction of filters dropped at each step. Without it, a network trained on few
    examples overfits to a single quality signal and ignores the others.
    """

    steps: int = 400
    batch_texts: int = 32
    batch_chunks: int = 2
    learning_rate: float = 0.01
    weight_decay: float = 0.001
    dropout: float = 0.5
    seed: int = 0


class ByteNetwork:
    """A byte-level CNN for binary classification. Predicts 0.5 for every text until trained."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def randn(rows: int, columns: int, scale: float) -> np.ndarray:
            return (rng.standard_normal((rows, columns)) * scale).astype(np.float32)

        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        self.weights = {
            # Start with similar norms: a small embedding would get no gradient through max pooling.
            "embedding": np.sign(randn(256, EMBEDDING_SIZE, 1)) / 2
            + randn(256, EMBEDDING_SIZE, 0.1),
            "filters": randn(fan_in, NUM_FILTERS, fan_in**-0.5),
            # Offset the typical per-chunk maximum so pooled activations start near 0.
            "filter_bias": np.full(NUM_FILTERS, -1, np.float32),
            "hidden": randn(NUM_FILTERS, HIDDEN_UNITS, NUM_FILTERS**-0.5),
            "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
            "output": np.zeros(HIDDEN_UNITS, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, texts: TextArray) -> np.ndarray:
        """Predict the probability of label 1 for each full text. Nulls are treated as empty."""
        chunks = TextChunks.of(texts)
        logits = np.empty(len(chunks.starts))
        for start in range(0, len(logits), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            activations = (
                self._windows(chunks.read(batch_slice)) @ self.weights["filters"]
            )
            logits[batch_slice] = self._judge(activations.max(axis=0))[-1]
        logit_sums = segment_sums(logits, sizes_to_offsets(chunks.counts), np.float64)
        return _sigmoid(logit_sums / chunks.counts)

    def fit(
        self,
        chunks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        """Train the network, where text `i` consists of `counts[i]` consecutive rows of `chunks`.

        Sampling is class-balanced and the loss is reweighted to the true class frequencies. This
        oversamples the minority class while keeping the predicted probabilities calibrated.
        """
        rng = np.random.default_rng(config.seed)
        offsets = sizes_to_offsets(counts)
        weights = np.bincount(labels)[labels] * len(set(labels)) / len(labels)
        first_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, config.steps + 1):
            rows = rng.choice(
                len(labels), config.batch_texts, p=1 / weights / len(labels)
            )
            chunk_indices = rng.integers(
                counts[rows], size=(config.batch_chunks, len(rows))
            ).T
            batch = chunks[offsets[rows, None] + chunk_indices]
            lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
            mask = (rng.random(NUM_FILTERS) >= config.dropout) / np.float32(
                1 - config.dropout
            )
            for name, grad in self.gradients(
                batch, labels[rows], weights[rows], mask
            ).items():
                if not name.endswith("bias"):
                    self.weights[name] *= 1 - config.weight_decay
                first_moment[name] += 0.1 * (grad - first_moment[name])
                second_moment[name] += 0.01 * (grad**2 - second_moment[name])
                grad_rms = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    lr * first_moment[name] / (1 - 0.9**step) / grad_rms
                )

    def gradients(
        self,
        batch: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        dropout_mask: Gains = 1,
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the weighted mean log loss for a (texts, chunks, bytes) batch."""
        n_texts, chunks_per_text, _ = batch.shape
        chunks = batch.reshape(-1, CHUNK_BYTES)
        windows = self._windows(chunks)
        activations = windows @ self.weights["filters"]
        argmax = activations.argmax(axis=0)
        rows = np.arange(len(chunks))[:, None]
        maxima = activations[argmax, rows, np.arange(NUM_FILTERS)]
        pooled, hidden, logits = self._judge(maxima, dropout_mask)

        errors = (
            _sigmoid(logits.reshape(n_texts, chunks_per_text).mean(axis=1)) - labels
        ) * weights
        grad_output = np.repeat(errors, chunks_per_text).astype(hidden.dtype) / len(
            chunks
        )
        grad_hidden = grad_output[:, None] * self.weights["output"] * (hidden > 0)
        grad_pooled = grad_hidden @ self.weights["hidden"].T * dropout_mask

        # Max pooling propagates the gradient only to each filter's argmax window.
        grad_windows = grad_pooled[:, :, None] * self.weights["filters"].T
        byte_ids = chunks[
            rows[:, :, None], argmax[:, :, None] + np.arange(FILTER_BYTES)
        ].ravel()
        grad_bytes = grad_windows.reshape(-1, EMBEDDING_SIZE).T
        return {
            "embedding": np.stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_bytes], axis=1
            ),
            "filters": np.einsum("cfi,cf->if", windows[argmax, rows], grad_pooled),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Embed the bytes and return a zero-copy view of filter windows by position and chunk."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        windows = sliding_window_view(embedded, FILTER_BYTES * EMBEDDING_SIZE, axis=1)
        return windows[:, ::EMBEDDING_SIZE].swapaxes(0, 1)

    def _judge(
        self, maxima: np.ndarray, dropout_mask: Gains = 1
    ) -> tuple[np.ndarray, ...]:
        """Run the classification head, returning pooled features, hidden activations and logits."""
        pooled = (maxima + self.weights["filter_bias"]) * dropout_mask
        hidden = np.maximum(
            pooled @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return (
            pooled,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
