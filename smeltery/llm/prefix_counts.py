"""Exact token counts for every prefix of a text, using a SentencePiece BPE vocabulary.

Truncating a text can change its final tokens, so prefix counts cannot be derived from the full
encoding. However, a token sequence is the encoding of its text if and only if the same holds for
every adjacent pair (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). So of the
tokens ending at a given character, only one can follow the last token of the preceding prefix:

    count[i] = count[i - len(last[i])] + 1

The counts are stored with the text, so totals, truncation and budgeting need no tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from smeltery.llm.arrays import sizes_to_offsets, segment_sums
from smeltery.llm.documents import select_id_and_text
from smeltery.llm.words import (
    from_bytes,
    slice_batches,
    get_bytes_and_offsets,
    is_codepoint_start,
)

_SPACE_MARK = "▁"

# Larger slices deduplicate better because they have fewer distinct words per byte.
_SLICE_BYTES = 4 << 20
_PAIR_CACHE_SIZE = 500_000


def with_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, `text` and a `prefix_tokens` array for every row.

    `prefix_tokens[k]` (zero-based) is the token count of the first k characters, excluding BOS/EOS
    tokens. Null text is treated as empty and yields `[0]`. Null IDs and duplicate rows are
    processed normally, and other columns are ignored. `model_file` is read on the driver; it must
    be a BPE model with byte fallback that prepends a space and applies no other normalization.
    """
    model = Path(model_file).read_bytes()
    PrefixCounter(model).check_model()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(broadcast_model.value)
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield batch.append_column("prefix_tokens", counter.counts(batch["text"]))

    return select_id_and_text(docs).mapInArrow(
        count_prefix_tokens, "doc_id long, text string, prefix_tokens array<int>"
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the full text if shorter."""
    text_length = F.size("prefix_tokens") - 1
    return F.get(
        "prefix_tokens", F.least(F.lit(n_chars), text_length).cast("int")
    ).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens.

    Returns null for a negative budget. Counts are not monotonic: an extra character can merge
    tokens, so a prefix may fit even when a shorter one does not.
    """
    within_budget = F.transform(
        F.reverse("prefix_tokens"), lambda count: count <= budget
    )
    position_from_end = F.when(total_tokens() <= budget, 1).otherwise(
        F.array_position(within_budget, True)
    )
    return F.when(F.lit(budget) >= 0, F.size("prefix_tokens") - position_from_end)


def truncate_to_tokens(budget: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `budget` tokens."""
    return F.left("text", max_prefix_length(budget).cast("int"))


class PrefixCounter:
    """Counts prefix tokens by dynamic programming over one vocabulary, stored as plain text."""

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        token_ids = list(range(len(self._library)))
        predicates = (
            self._library.is_byte,
            self._library.is_control,
            self._library.is_unknown,
        )
        is_special = np.any([predicate(token_ids) for predicate in predicates], axis=0)
        self._ids = {
            piece.replace(_SPACE_MARK, " "): token_id
            for token_id, piece in enumerate(self._library.id_to_piece(token_ids))
            if not is_special[token_id]
        }
        # Map each token suffix to whether it is itself a token.
        self._endings = {
            token[start:]: False for token in self._ids for start in range(len(token))
        }
        self._endings |= dict.fromkeys(self._ids, True)
        self._compatible: dict[int, bool] = {}

        data, offsets = get_bytes_and_offsets(pa.array(list(self._ids)))
        self._joinable = np.zeros(1 << 16, bool)
        self._joinable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = True

    def check_model(self) -> None:
        """Reject unsupported models by checking counts against SentencePiece on a sample text."""
        sample = " Two  spaces,\ttabs\nﬁne Ａ é \U0001f9ea unbelievably 2048 "
        expected = [
            len(self._library.encode(sample[:end])) for end in range(len(sample) + 1)
        ]
        if self.counts(pa.array([sample])).to_pylist() != [expected]:
            raise ValueError(
                "the model must be BPE with byte fallback and no normalisation"
            )

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text, from empty to full length."""
        normalized = pc.replace_substring(texts.fill_null(""), _SPACE_MARK, " ")
        # The leading space that the model adds occupies the slot of the empty prefix.
        data, offsets = get_bytes_and_offsets(
            pc.utf8_replace_slice(normalized, 0, 0, " ")
        )

        # Split the text into independent segments at byte pairs that do not occur in any token.
        is_char_start = is_codepoint_start(data)
        is_boundary = np.append(is_char_start, True)
        is_boundary[1:-1] &= ~self._joinable[_byte_pairs(data)]
        is_boundary[offsets] = True
        segments = from_bytes(
            data, np.flatnonzero(is_boundary), pa.string()
        ).dictionary_encode()
        order = pc.sort_indices(segments.dictionary).to_numpy()
        segment_deltas = pa.array(
            self._steps(segments.dictionary.take(order).to_pylist()), pa.binary()
        )
        deltas = get_bytes_and_offsets(
            segment_deltas.take(np.argsort(order)).take(segments.indices)
        )[0].view(np.int8)

        sizes = segment_sums(is_char_start, offsets)
        char_offsets = sizes_to_offsets(sizes)
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(
            counts[char_offsets[:-1]] - deltas[char_offsets[:-1]], sizes
        )
        counts[char_offsets[:-1]] = 0
        return pa.ListArray.from_arrays(pa.array(char_offsets, pa.int32()), counts)

    def _steps(self, segments: list[str]) -> Iterator[bytes]:
        """Yield per-character token count deltas. Sorted segments reuse work on common prefixes."""
        previous = ""
        last_tokens = [""]
        counts = [0]
        deltas = bytearray()
        for segment in segments:
            prefix_length = 0
            for char, previous_char in zip(segment, previous):
                if char != previous_char:
                    break
                prefix_length += 1
            del (
                last_tokens[prefix_length + 1 :],
                counts[prefix_length + 1 :],
                deltas[prefix_length:],
            )
            for end in range(prefix_length + 1, len(segment) + 1):
                token = self._last_token(segment, end, last_tokens)
                n_tokens = 1 if token in self._ids else len(token.encode())
                last_tokens.append(token)
                counts.append(counts[end - len(token)] + n_tokens)
                deltas.append((counts[end] - counts[end - 1]) & 0xFF)
            previous = segment
            yield bytes(deltas)

    def _last_token(self, segment: str, end: int, last_tokens: list[str]) -> str:
        """Return the last token of `segment[:end]`, given the last token of each shorter prefix."""
        for start in range(end - 2, -1, -1):
            token = segment[start:end]
            is_token = self._endings.get(token)
            if is_token is None:
                break
            if is_token and self._can_follow(last_tokens[start], token):
                return token
        return segment[end - 1]

    def _can_follow(self, left: str, right: str) -> bool:
        """Check whether `left + right` encodes to these tokens. `left` may be out of vocabulary."""
        left_id = self._ids.get(left, -1)
        right_id = self._ids[right]
        cache_key = left_id << 32 | right_id
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) >= _PAIR_CACHE_SIZE:
                self._compatible.clear()
            text, ids = (
                (left + right, [left_id, right_id])
                if left_id >= 0
                else (right, [right_id])
            )
            # A newline never merges, so it isolates the text from the model's leading space.
            is_compatible = self._compatible[cache_key] = (
                self._library.encode("\n" + text)[2:] == ids
            )
        return is_compatible


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
