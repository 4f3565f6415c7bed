"""Synthetic texts and pure Python reference helpers for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

#: Inputs every operator must handle: null, no words, unusual whitespace and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "a b \x00 É 語 \U0001f9ea",
    "x" * 20_000,
]


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words with a heavily skewed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with `num_edits` random deletions, substitutions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        new_words = [f"new{rng.randrange(10**9)}"]
        words[index : index + 1] = rng.choice(
            [[], new_words, new_words + words[index : index + 1]]
        )
    return words


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    extra_columns: str = "",
) -> DataFrame:
    """Build a `doc_id`, `text` DataFrame with dummy `extra_columns` to test name collisions."""
    df = make_df(spark, "doc_id long, text string", rows)
    return df.withColumns(dict.fromkeys(extra_columns.split(), F.lit("mine")))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
