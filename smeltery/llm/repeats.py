"""Cross-document substring deduplication using fixed-size blocks as anchors.

1. Index. Split each document into non-overlapping blocks of half the minimum duplicate length, so
   that every duplicate contains a full block of its source document.
2. Probe. Look up every block-sized rolling window among these anchors.
3. Extend. Extend each hit left and right, one word at a time, into the surrounding passages of
   minimum duplicate length. Passages that match one from an earlier document are merged into
   maximal duplicate spans.

Each hit is extended against all documents that share its anchor at once, by grouping the candidate
passages on a 92-bit fingerprint. Pairwise extension would take quadratic time for common passages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.columns import column
from smeltery.llm.arrays import (
    find_first_indices,
    build_list_array,
    merge_spans,
    sizes_to_offsets,
    segment_ranges,
    run_offsets,
)
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.shards import ShardAggregation, ColumnArrays, KeySpace, ShardedCorpus
from smeltery.llm.words import TokenizedTexts, from_bytes

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start_word long, end_word long, first_doc_id long>>"
)

# Anchor keys can be short because a hash collision only costs a failed extension.
_ANCHOR_SPARE_BITS = 12
_CHECK_BITS = 28


def deduplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller ID.

    Words are split on whitespace and compared exactly, always against the original input. Every
    row is returned with `text` deduplicated and these columns added or replaced: `n_words` (before
    removal), `n_removed` and `repeats`. `repeats` lists each removed span's zero-based
    `start_word`, exclusive `end_word`, and `first_doc_id`, the first document containing its
    opening words. Whitespace after a span is removed with it; all other whitespace is preserved.

    Null text stays null and has no words. Rows with a null ID are excluded from matching, so they
    keep their text and do not affect other rows. Duplicates within one text, or between rows with
    the same ID, are ignored. Other columns pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in result_schema.names
    ]
    rows = select_id_and_text(
        docs, F.struct(*map(column, passthrough_cols)).alias("others")
    )
    shards = ShardedCorpus(rows)
    finder = _DuplicateFinder(
        min_words, shards.key_space(_ANCHOR_SPARE_BITS), shards.key_space(64)
    )
    hits = shards.ask(finder.index_and_probe, finder.anchor_space, _MATCHED_ANCHORS_AGG)
    matches = shards.ask(
        finder.extend_hits, finder.passage_space, _DUPLICATE_PASSAGES_AGG, hits
    )
    deduplicated = shards.apply(
        finder.cut, StructType([rows.schema["others"], *result_schema]), matches
    )
    ordered_cols = [
        name
        for name in docs.columns
        if name in passthrough_cols or name.lower() == "text"
    ]
    return deduplicated.select("others.*", *result_schema.names).select(
        *map(column, ordered_cols), *result_schema.names[1:]
    )


@dataclass(frozen=True)
class _DuplicateFinder:
    """Implements the per-shard stages of substring deduplication."""

    min_words: int
    anchor_space: KeySpace
    passage_space: KeySpace

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def index_and_probe(self, docs: pa.Table) -> ColumnArrays:
        """Return each distinct rolling window's key, occurrence count and anchor flag."""
        words = TokenizedTexts.of(docs["text"])
        starts, keys = _windows(docs, words, self.block, self.anchor_space)
        unique_keys, counts = np.unique(keys, return_counts=True)
        anchors = np.sort(keys[words.places(starts) % self.block == 0])
        is_anchor = np.zeros(len(unique_keys), bool)
        is_anchor[np.searchsorted(unique_keys, anchors)] = True
        return {"key": unique_keys, "count": counts, "is_anchor": is_anchor}

    def extend_hits(
        self, docs: pa.Table, matched_anchors: ColumnArrays
    ) -> ColumnArrays:
        """Return the distinct candidate passages around anchor hits.

        `first` is the smallest document ID containing the passage, and `again` flags whether a
        later document also contains it.
        """
        words = TokenizedTexts.of(docs["text"])
        starts, keys = _windows(docs, words, self.block, self.anchor_space)
        hits = starts[find_first_indices(keys, matched_anchors["key"]) >= 0]

        # A passage starts less than one block before its first full block.
        span_starts, span_ends = merge_spans(hits - self.block + 1, self.block)
        span_starts = np.maximum(span_starts, 0)
        candidates = segment_ranges(span_starts, span_ends - span_starts)
        candidates = candidates[
            candidates + self.min_words <= words.offsets[words.rows[candidates] + 1]
        ]

        keys = self.passage_space.keys(words.window_hashes(candidates, self.min_words))
        checksums = words.window_hashes(candidates, self.min_words, variant=1) >> (
            64 - _CHECK_BITS
        )
        doc_ids = _ids(docs)[words.rows[candidates]]
        passages = {
            "key": keys,
            "check": checksums,
            "first": doc_ids,
            "again": np.zeros_like(doc_ids),
        }
        unique_passages, group_indices = _DUPLICATE_PASSAGES_AGG.fold(passages)
        unique_passages["again"][
            group_indices[doc_ids > unique_passages["first"][group_indices]]
        ] = 1
        return unique_passages

    def cut(self, docs: pa.Table, duplicates: ColumnArrays) -> pa.Table:
        """Merge passages found in an earlier document into maximal spans and remove them."""
        words = TokenizedTexts.of(docs["text"])
        starts, keys = _windows(docs, words, self.min_words, self.passage_space)
        match_indices = find_first_indices(keys, duplicates["key"])
        starts = starts[match_indices >= 0]
        first_doc_ids = duplicates["first"].view(np.int64)[
            match_indices[match_indices >= 0]
        ]
        is_duplicate = _ids(docs)[words.rows[starts]] > first_doc_ids
        starts = starts[is_duplicate]
        first_doc_ids = first_doc_ids[is_duplicate]

        span_starts, span_ends = merge_spans(starts, self.min_words)
        rows = words.rows[span_starts]
        positions = words.places(span_starts)
        lengths = span_ends - span_starts
        duplicate_spans = pa.StructArray.from_arrays(
            [
                positions,
                positions + lengths,
                first_doc_ids[np.searchsorted(starts, span_starts)],
            ],
            ["start_word", "end_word", "first_doc_id"],
        )
        deduplicated = _remove_word_spans(words, span_starts, span_ends).cast(
            docs["text"].type
        )
        null_mask = docs["text"].is_null().to_numpy()
        result = {
            "others": docs["others"],
            "text": deduplicated.take(pa.array(np.arange(len(docs)), mask=null_mask)),
            "n_words": words.counts,
            "n_removed": np.bincount(rows, lengths, len(docs)).astype(np.int64),
            "repeats": build_list_array(duplicate_spans, rows, len(docs)),
        }
        return pa.table(result)


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(0).to_numpy()


def _windows(
    docs: pa.Table, words: TokenizedTexts, size: int, key_space: KeySpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and key of every rolling window in documents with a non-null ID."""
    starts = words.window_starts(size)
    starts = starts[docs["doc_id"].is_valid().to_numpy()[words.rows[starts]]]
    return starts, key_space.keys(words.window_hashes(starts, size))


def _remove_word_spans(
    words: TokenizedTexts, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Remove the bytes from each span's start word up to its end word or the end of the text."""
    rows = words.rows[span_starts]
    next_word_offsets = np.append(words.starts, len(words.data))[span_ends]
    lengths = (
        np.minimum(next_word_offsets, words.text_offsets[rows + 1])
        - words.starts[span_starts]
    )
    boundaries = np.column_stack(
        [words.starts[span_starts], words.starts[span_starts] + lengths]
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    cumulative_removed = sizes_to_offsets(np.bincount(rows, lengths, len(words.counts)))
    return from_bytes(
        words.data[keep_mask], words.text_offsets - cumulative_removed, pa.string()
    )


def _filter_matched_anchors(
    windows: ColumnArrays, overall: ColumnArrays
) -> ColumnArrays:
    """Keep anchors that match at least one window other than the anchor block itself."""
    is_match = (overall["is_anchor"] > 0) & (overall["count"] > 1)
    return {name: windows[name][is_match] for name in ("shard", "key")}


def _find_duplicate_passages(
    passages: ColumnArrays, overall: ColumnArrays
) -> ColumnArrays:
    """Return each passage's first document ID for the shards where a later document contains it."""
    is_duplicate = (passages["first"].view(np.int64) > overall["first"]) | (
        passages["again"] > 0
    )
    with_global_first = passages | {"first": overall["first"]}
    return {
        name: with_global_first[name][is_duplicate]
        for name in ("shard", "key", "first")
    }


_MATCHED_ANCHORS_AGG = ShardAggregation(
    {"count": np.add, "is_anchor": np.maximum}, _filter_matched_anchors, gives=("key",)
)
_DUPLICATE_PASSAGES_AGG = ShardAggregation(
    {"first": np.minimum, "again": np.maximum},
    _find_duplicate_passages,
    gives=("key", "first"),
    by=("key", "check"),
)
