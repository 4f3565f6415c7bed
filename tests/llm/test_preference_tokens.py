"""Tests for token loss masks, verified by decoding the tokens. All conversations are synthetic."""

from __future__ import annotations

import os
from itertools import compress

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smeltery.llm.preference_tokens import with_token_masks
from smeltery.llm.preferences import SIDES, format_preferences
from tests.llm.test_preferences import PAIRS_SCHEMA, get_loss_span_texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_records
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_loss_mask_selects_exactly_the_assistant_responses(spark, tokenizer_file):
    # A leading newline would merge with the header's newline if both were encoded together.
    texts = [*EDGE_CASE_TEXTS, "\n\nFour."]
    question = [("user", "2+2?")]
    rejected = [
        *question,
        ("assistant", "5"),
        ("user", "No"),
        ("assistant", "Fünf \U0001f9ea"),
    ]
    pairs = [
        (i, [*question, ("assistant", text)], rejected) for i, text in enumerate(texts)
    ]
    pairs += [(None, None, None), pairs[0]]
    colliding_columns = dict.fromkeys(
        ("others", "example", "bytes", "prompt_ids"), F.lit("mine")
    )
    examples = format_preferences(make_df(spark, PAIRS_SCHEMA, pairs)).withColumns(
        colliding_columns
    )
    rows = collect_records(with_token_masks(examples, tokenizer_file))
    decode = Tokenizer.from_file(tokenizer_file).decode
    assert len(rows) == len(pairs)
    for row in rows:
        assert (decode(row["prompt_ids"]), row["example"]) == (row["prompt"], "mine")
        for side in SIDES:
            ids = row[f"{side}_ids"]
            mask = row[f"{side}_loss_mask"]
            assert (decode(ids), len(mask)) == (row[side], len(ids))
            assert decode(list(compress(ids, mask))) == "".join(
                get_loss_span_texts(row, side)
            )


def test_handles_null_columns_and_empty_input(spark, tokenizer_file):
    spans_type = "array<struct<start: int, end: int>>"
    side_fields = (f"{side} string, {side}_loss_spans {spans_type}" for side in SIDES)
    schema = ", ".join(["prompt string", *side_fields])
    result = with_token_masks(
        make_df(spark, schema, [(None, "a", None, None, None)]), tokenizer_file
    )
    assert_rows(
        result.select("prompt_ids", "chosen_loss_mask", "rejected_ids"),
        [([], [False], [])],
    )
    assert with_token_masks(make_df(spark, schema, []), tokenizer_file).isEmpty()
