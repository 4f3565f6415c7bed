"""Per-document text statistics used as inputs to quality labeling functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.arrays import splitmix64, sizes_to_offsets, run_offsets, segment_sums
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.words import (
    TokenizedTexts,
    hash_spans,
    slice_batches,
    is_space,
    is_codepoint_start,
)

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"

#: Signal column names and a description of what each one counts.
SIGNALS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among the SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word window that the text has more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_capitals": "letters from A to Z",
    "n_punctuation": "characters among the PUNCTUATION",
    "n_plain_words": "words of lower-case letters, after one capital and before one mark at most",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `SIGNALS` for each row. All signals are 0 for null or empty text."""

    def compute_batch_signals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            counts = (
                _character_counts(words) | _line_counts(words) | _word_counts(words)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]} | {n: counts[n] for n in SIGNALS}
            )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *SIGNALS))
    return select_id_and_text(docs).mapInArrow(compute_batch_signals, schema)


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, words.text_offsets)

    in_word = ~is_space(data)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_lower = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    is_punct = _is_in(data, PUNCTUATION)
    is_irregular = in_word & ~is_lower
    is_irregular[words.starts] &= ~is_upper[words.starts]
    is_irregular[words.ends - 1] &= ~is_punct[words.ends - 1] | (
        words.ends - words.starts == 1
    )
    irregular_prefix_sums = sizes_to_offsets(is_irregular)
    is_plain_word = (
        irregular_prefix_sums[words.ends] == irregular_prefix_sums[words.starts]
    )
    return {
        "word_chars": count_per_text(in_word & is_codepoint_start(data)),
        "n_symbols": count_per_text(_is_in(data, SYMBOLS)),
        "n_capitals": count_per_text(is_upper),
        "n_punctuation": count_per_text(is_punct),
        "n_plain_words": segment_sums(is_plain_word, words.offsets),
    }


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.text_offsets[1:], newlines]))
    first_words = np.searchsorted(words.starts, starts)
    has_words = first_words < np.searchsorted(words.starts, ends)
    text_ids = words.rows[first_words[has_words]]
    order, runs = _group_hashes_by_text(
        hash_spans(words.data, starts[has_words], ends[has_words]), text_ids
    )
    line_counts = np.bincount(text_ids, minlength=len(words.counts))
    distinct_counts = np.bincount(
        text_ids[order[runs[:-1]]], minlength=len(words.counts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    starts = words.window_starts(3)
    order, runs = _group_hashes_by_text(
        words.window_hashes(starts, 3), words.rows[starts]
    )
    repeated_starts = starts[order[np.repeat(np.diff(runs) > 1, np.diff(runs))]]
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[repeated_starts[:, None] + np.arange(3)] = True
    order, runs = _group_hashes_by_text(words.hashes, words.rows)
    return {
        "n_words": words.counts,
        "n_repeat_words": segment_sums(in_repeated_trigram, words.offsets),
        "n_distinct_words": np.bincount(
            words.rows[order[runs[:-1]]], minlength=len(words.counts)
        ),
    }


def _group_hashes_by_text(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes within each text, and the run offsets."""
    keys = hashes + splitmix64(text_ids.astype(np.uint64))
    order = np.argsort(keys)
    return order, run_offsets(keys[order])


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])
