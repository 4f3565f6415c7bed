"""Benchmark contamination detection using word-level fuzzy matching.

The benchmark is indexed with `cgk` and sent to every task, so documents are scanned without a
shuffle. A benchmark too large for one index is split into blocks, with one scan per block.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.llm.cgk import ItemIndex, MatchTolerance
from smeltery.llm.documents import (
    select_id_and_text,
    valid_utf8_text,
    exclude_documents,
)
from smeltery.llm.words import (
    TextArray,
    TokenizedTexts,
    slice_batches,
    get_bytes_and_offsets,
)

#: Approximate limits on the items and text bytes per index, which keep it under 100 MB.
BLOCK_ITEMS = 10_000
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, item_words long, edit_distance long, end_word long"
)

_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")

# Spaces, quotes, dashes and other punctuation from Latin-1, General Punctuation and CJK.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) that it contains.

    Texts are compared as lowercase words, with punctuation treated as whitespace. Returns `doc_id`,
    `item_id`, `item_words`, the exact `edit_distance` of the best match found, its exclusive
    `end_word` in the document, and `similarity`, defined as `1 - edit_distance / item_words`.

    Null and empty texts on either side never match; null ids are passed through. Duplicate items
    are reported once, duplicate documents once per row, and other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), valid_utf8_text()
    )
    items = materialize(items.distinct())
    n_items, n_bytes = items.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = max(
        1, math.ceil(n_items / block_items), math.ceil((n_bytes or 0) / BLOCK_BYTES)
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    match_dfs = (
        _search_block(docs, items.filter(block_id == block), tolerance)
        for block in range(n_blocks)
    )
    if n_blocks > 1:
        # Materialize each block before indexing the next to keep only one index in memory.
        match_dfs = map(materialize, match_dfs)
    similarity = 1 - F.col("edit_distance") / F.col("item_words")
    return reduce(DataFrame.union, match_dfs).withColumn("similarity", similarity)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows are keyed on both id and text, so ids may be null or duplicated.
    """
    keyed = docs.select(
        F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_id"), "text"
    )
    clean = exclude_documents(
        keyed.drop("text"), find_contamination(keyed, benchmark, tolerance)
    )
    return clean.select("row.*")


def tokenize_normalized(texts: TextArray) -> TokenizedTexts:
    """Lowercase the texts and split them into words on whitespace and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
    )
    data, offsets = get_bytes_and_offsets(normalized)
    return TokenizedTexts(_PUNCTUATION_TO_SPACE.take(data), offsets)


def _search_block(
    docs: DataFrame, block: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    items = block.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    item_ids = items["item_id"].combine_chunks()
    index = ItemIndex(tokenize_normalized(items["text"]), tolerance)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if matches := index.matches(tokenize_normalized(batch["text"])):
                doc_indices, item_indices, item_words, distances, ends = map(
                    pa.array, zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "item_id": item_ids.take(item_indices),
                        "item_words": item_words,
                        "edit_distance": distances,
                        "end_word": ends,
                    }
                )

    return select_id_and_text(docs).mapInArrow(search_batches, _MATCHES_SCHEMA)
