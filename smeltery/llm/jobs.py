"""Jobs that run this package's operators on the full tables in a data directory.

The directory contains the Parquet tables `documents` (`doc_id`, `text`, `lang`, `source`),
`labels` (`doc_id`, `quality`) and `benchmark` (`item_id`, `text`).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.columns import map_lookup
from smeltery.llm.backoff import compute_backoff_scores
from smeltery.llm.byte_network import ByteNetwork
from smeltery.llm.classifier import predict_probability, train_classifier
from smeltery.llm.contamination import find_contamination
from smeltery.llm.documents import read_table
from smeltery.llm.jaccard import JaccardJoin
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.mixing import MixConfig, mix_sources
from smeltery.llm.prefix_counts import (
    max_prefix_length,
    total_tokens,
    with_prefix_counts,
)
from smeltery.llm.repeats import deduplicate_substrings
from smeltery.llm.weak_supervision import evaluate_quality

#: Minimum classifier score for a document to be accepted.
MIN_QUALITY = 0.3

#: The domain of each source that is not plain web text.
SOURCE_DOMAINS = {
    **dict.fromkeys(("src1", "src2", "src3"), "reference"),
    **dict.fromkeys(("src4", "src5", "src6", "src7"), "books"),
    **dict.fromkeys(("src8", "src9", "src10", "src11"), "news"),
}

#: Matches the corpus token count, upsampling edited prose and lower-resource languages.
TRAINING_MIX = MixConfig(
    levels=("domain", "lang", "source"),
    weights={
        ("web",): 45,
        ("reference",): 18,
        ("books",): 22,
        ("news",): 15,
        ("*", "en"): 3,
        ("web", "*", "src0"): 6,
    },
    max_epochs=2,
)


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules' weighted vote."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    model_file: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and the characters that fit in `limit` tokens.

    `model_file` defaults to `$TOKENIZER_DIR/piece_bpe_32k.model`.
    """
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return with_prefix_counts(
        read_table(spark, data_dir, "documents"), model_file
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > limit).alias("over_limit"),
        max_prefix_length(limit).alias("chars_within_limit"),
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text license match and its comma-separated license notices."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn("notices", F.array_join("notices", ","))


def build_training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by `TRAINING_MIX` for each epoch, with their sort keys."""
    mixed = mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), TRAINING_MIX
    )
    return mixed.select(
        "doc_id", *TRAINING_MIX.levels, "epoch", "order_key", "n_tokens"
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; return counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return deduplicate_substrings(docs, min_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item with up to 20% of its words changed."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_contamination(*tables)


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(read_table(spark, data_dir, "documents"), order=3)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labels and predict each document's probability of high quality."""
    docs = read_table(spark, data_dir, "documents")
    score = predict_probability(
        train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    )
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's near-duplicate group and its number of similar documents."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, shingle_words=shingle_words, threshold=threshold).groups()


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train a classifier on the `quality` labels, excluding the holdout set."""
    train_labels = labels.filter(~held_out()).selectExpr("doc_id", "quality AS label")
    return train_classifier(docs, train_labels)


def with_domain(docs: DataFrame) -> DataFrame:
    """Add or replace `domain` using `SOURCE_DOMAINS`. Unmapped or null sources default to `web`."""
    return docs.withColumn(
        "domain", F.coalesce(map_lookup("source", SOURCE_DOMAINS), F.lit("web"))
    )
