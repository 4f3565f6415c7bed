"""Tests for prefix token counts against encoding every prefix with SentencePiece."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from smeltery.llm import jobs, prefix_counts
from smeltery.llm.prefix_counts import PrefixCounter, with_prefix_counts
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_records
from tests.support import assert_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def count(model_file):
    tokenizer = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(tokenizer.encode(text or ""))


def test_prefix_counts_match_sentencepiece(model_file, count):
    rng = random.Random(0)
    tokenizer = SentencePieceProcessor(model_file=model_file)
    tokens = tokenizer.id_to_piece(list(range(len(tokenizer))))
    edge_cases = [*" ▁\n\r\t\x00=a\U0001f9ea", "  ", " " * 17, "<s>", "ab"]
    texts = [
        "".join(rng.choices(pieces, k=rng.randrange(25)))
        for pieces in (
            tokens,
            tokens[259:700],
            edge_cases,
            edge_cases + tokens[259:300],
            "etaoin ",
        )
        for _ in range(150)
    ]
    counts = (
        PrefixCounter(Path(model_file).read_bytes()).counts(pa.array(texts)).to_pylist()
    )
    assert counts == [
        [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]
    assert any(row != sorted(row) for row in counts)


def test_truncation_returns_longest_prefix_within_limit(spark, model_file, count):
    text = "Unbelievably, the internationalisation \U0001f9ea of  everything"
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), model_file)
    result = counts_df.withColumn(
        "n", F.explode(F.sequence(F.lit(-1), F.lit(60)))
    ).select(
        "n",
        prefix_counts.truncate_to_tokens(F.col("n")),
        prefix_counts.prefix_token_count(F.col("n")),
    )
    prefixes = [text[:end] for end in range(len(text) + 1)]
    expected = [
        (n, max(p for p in prefixes if count(p) <= n), count(text[:n]))
        for n in range(61)
    ]
    assert_rows(result, [(-1, None, None), *expected])


def test_handles_edge_case_rows_and_empty_input(spark, model_file, count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "many words " * 50_000), (3, "one")]
    counts_df = with_prefix_counts(documents(spark, rows, "prefix_tokens"), model_file)
    totals = counts_df.select("doc_id", prefix_counts.total_tokens())
    assert_rows(totals, [(doc_id, count(text)) for doc_id, text in rows])
    assert with_prefix_counts(documents(spark, []), model_file).isEmpty()


def test_count_tokens_job_counts_full_documents(spark, tiny_data, count):
    texts = spark.read.parquet(f"{tiny_data}/documents.parquet").select(
        "doc_id", "text"
    )
    rows = collect_records(jobs.count_tokens(spark, tiny_data).join(texts, "doc_id"))
    assert any(row["over_limit"] for row in rows)
    for row in rows:
        text = row["text"]
        prefix_length = row["chars_within_limit"]
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), count(text))
        assert count(text[:prefix_length]) <= 4096
        assert row["over_limit"] == (count(text[: prefix_length + 1]) > 4096)
