"""Tokenization of formatted preference pairs, with a per-token loss mask for each completion."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from smeltery.functions.columns import column
from smeltery.llm.arrays import batch_slices
from smeltery.llm.preferences import SIDES
from smeltery.llm.words import SLICE_BYTES

_TOKEN_COLUMNS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_loss_mask array<boolean>,"
    " rejected_ids array<int>, rejected_loss_mask array<boolean>"
)
_TEXT_COLUMNS = ("prompt", *SIDES)


def with_token_masks(examples: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize the output of `format_preferences` using a `tokenizers` JSON file.

    Adds or replaces `prompt_ids` and, for each side, `<side>_ids` and `<side>_loss_mask`, which is
    true for the tokens to train on. The prompt is encoded once, so both sides share identical
    prompt IDs. Completions are split at loss span boundaries before encoding, so no token is
    partially masked. No truncation, padding or BOS/EOS tokens are applied.

    Null or empty text yields no tokens, and null spans mask every token. All rows are returned,
    including duplicates, and other columns pass through. `tokenizer_file` is read on the driver.
    """
    token_schema = StructType.fromDDL(_TOKEN_COLUMNS_SCHEMA)
    arrow_schema = to_arrow_schema(token_schema)
    sc = examples.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(broadcast_tokenizer.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for row_slice in batch_slices(batch["bytes"].to_numpy(), SLICE_BYTES):
                encoded = [
                    _encode_example(tokenizer, row)
                    for row in batch["example"][row_slice].to_pylist()
                ]
                result = pa.RecordBatch.from_pylist(encoded, arrow_schema)
                yield result.add_column(0, "others", batch["others"][row_slice])

    text_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in _TEXT_COLUMNS
    ]
    passthrough_cols = [
        column(name)
        for name in examples.columns
        if name.lower() not in token_schema.names
    ]
    rows = examples.select(
        F.struct(*passthrough_cols).alias("others"),
        F.struct(*text_cols, *(f"{side}_loss_spans" for side in SIDES)).alias(
            "example"
        ),
        F.octet_length(F.concat_ws("", *_TEXT_COLUMNS)).alias("bytes"),
    )
    encoded = rows.mapInArrow(
        encode_batches, StructType([rows.schema["others"], *token_schema])
    )
    return encoded.select("others.*", *token_schema.names)


def _encode_example(tokenizer: Tokenizer, example: dict) -> dict[str, list]:
    def tokenize(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    encoded = {"prompt_ids": tokenize(example["prompt"])}
    for side in SIDES:
        text, spans = example[side], example[f"{side}_loss_spans"] or []
        boundaries = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        # Segments alternate between masked and trainable, starting with a masked one.
        segments = [tokenize(text[start:end]) for start, end in pairwise(boundaries)]
        encoded[f"{side}_ids"] = [token for segment in segments for token in segment]
        loss_mask = (i % 2 == 1 for i, segment in enumerate(segments) for _ in segment)
        encoded[f"{side}_loss_mask"] = list(loss_mask)
    return encoded
