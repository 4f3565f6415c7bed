"""Stupid Backoff language model scoring, implemented as a join with hash-partitioned count tables.

See Brants et al., "Large Language Models in Machine Translation" (EMNLP 2007). Documents are
exploded into n-grams of every order, which are hash-partitioned, aggregated into count tables and
joined back. Word scores are then summed per document. No table is pruned, broadcast or collected,
so the model scales with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import segment_ranges, segment_sums
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.shards import TOTAL_COUNTS_AGG, ColumnArrays, KeySpace, ShardedCorpus
from smeltery.llm.words import TokenizedTexts

# Short n-grams repeat often, so larger shards shuffle fewer keys per input byte.
_SHARD_BYTES = 6 << 20

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double"
)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from `corpus`, or by default all other documents.

    Text is ASCII-lowercased and tokenized on whitespace. A word's score is the relative frequency
    of the longest known n-gram ending in it, multiplied by `penalty` for each backoff step. An
    out-of-vocabulary word scores 1 / (total words + 1), with one additional penalty. Without
    `corpus`, scoring is leave-one-out: a document's own n-grams are subtracted from the counts,
    since they would otherwise always match.

    Returns `doc_id`, `n_words`, `n_backed_off`, `n_unknown`, `log10_score` and `perplexity` for
    every row. Null or empty text has score 0 and null perplexity. Duplicate rows count as separate
    documents, ids may be null, and other columns are ignored. N-grams are compared by their full
    64-bit hashes, regardless of input size or partition count.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    all_docs = _with_role_flags(docs, scored=True, counted=corpus is None)
    if corpus is not None:
        all_docs = all_docs.unionByName(
            _with_role_flags(corpus, scored=False, counted=True)
        )
    shards = ShardedCorpus(all_docs, _SHARD_BYTES, compress=True)
    model = _BackoffScorer(shards.key_space(64, keys_per_word=order), order, penalty)
    counts = shards.ask(model.count_ngrams, model.space, TOTAL_COUNTS_AGG)
    mean_score = F.try_divide("log10_score", "n_words")
    return shards.apply(model.score, _SCORES_SCHEMA, counts).withColumn(
        "perplexity", 10.0**-mean_score
    )


def _with_role_flags(docs: DataFrame, *, scored: bool, counted: bool) -> DataFrame:
    return select_id_and_text(
        docs, F.lit(scored).alias("scored"), F.lit(counted).alias("counted")
    )


@dataclass(frozen=True)
class _BackoffScorer:
    """Per-shard counting and scoring. Key 0 is the empty n-gram and holds the total word count."""

    space: KeySpace
    order: int
    penalty: float

    def count_ngrams(self, docs: pa.Table) -> ColumnArrays:
        """Return the shard's distinct n-grams and their counts in documents flagged `counted`."""
        words, is_counted = self._read(docs)
        keys = [np.zeros(1, np.uint64)]
        counted_mask = [np.zeros(1, bool)]
        for size in range(1, self.order + 1):
            starts, ngrams = self._explode(words, size)
            keys.append(ngrams)
            counted_mask.append(is_counted[words.rows[starts]])
        keys = np.concatenate(keys)
        counted_mask = np.concatenate(counted_mask)
        unique_keys, counts = np.unique(keys, return_counts=True)
        excluded_keys, excluded_counts = np.unique(
            keys[~counted_mask], return_counts=True
        )
        counts[np.searchsorted(unique_keys, excluded_keys)] -= excluded_counts
        counts[0] = words.counts[is_counted].sum()
        return {"key": unique_keys, "count": counts}

    def score(self, docs: pa.Table, joined: ColumnArrays) -> pa.Table:
        """Score each word by its longest known n-gram and sum the log scores per document."""
        words, is_counted = self._read(docs)
        global_counts = joined["count"].view(np.int64)
        ngrams = [self._explode(words, size) for size in range(1, self.order + 1)]
        shard_keys, _ = np.unique(
            np.concatenate([keys for _, keys in ngrams]), return_counts=True
        )

        # Count of the (n-1)-gram starting at each word, initially the empty n-gram.
        context_counts = (global_counts[0] - words.counts * is_counted)[words.rows]
        frequency = 1 / (context_counts + 1)
        matched_order = np.zeros(len(words), np.int64)
        for size, (starts, keys) in enumerate(ngrams, 1):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            rows = words.rows[starts]
            counts = global_counts[1 + np.searchsorted(shard_keys, unique_keys)][
                inverse
            ]
            counts -= _count_occurrences(inverse * len(docs) + rows) * is_counted[rows]
            is_known = (counts > 0) & (context_counts[starts] > 0)
            end_positions = starts[is_known] + size - 1
            frequency[end_positions] = (
                counts[is_known] / context_counts[starts[is_known]]
            )
            matched_order[end_positions] = size
            context_counts[starts] = counts

        backoff_steps = (
            np.minimum(segment_ranges(1, words.counts), self.order) - matched_order
        )
        scores = np.log10(frequency) + backoff_steps * math.log10(self.penalty)
        doc_scores = {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_backed_off": segment_sums(backoff_steps > 0, words.offsets),
            "n_unknown": segment_sums(matched_order == 0, words.offsets),
            "log10_score": segment_sums(scores, words.offsets, np.float64),
        }
        return pa.table(doc_scores).filter(docs["scored"])

    def _read(self, docs: pa.Table) -> tuple[TokenizedTexts, np.ndarray]:
        return (
            TokenizedTexts.of(pc.ascii_lower(docs["text"])),
            docs["counted"].to_numpy(),
        )

    def _explode(
        self, words: TokenizedTexts, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(size)
        return starts, np.maximum(self.space.keys(words.window_hashes(starts, size)), 1)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
