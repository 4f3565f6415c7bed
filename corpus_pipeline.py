"""Build a training mix from raw documents in five stages, materializing each stage's output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Every stage takes a session, the documents and the data directory, which contains `labels` and
`benchmark`. All but the last preserve the input columns. Each handles empty input, nulls in any
column and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import build_session
from smeltery.files import materialize
from smeltery.functions.columns import column
from smeltery.llm.classifier import predict_probability
from smeltery.llm.contamination import drop_contaminated
from smeltery.llm.documents import read_table
from smeltery.llm.jaccard import drop_near_duplicates
from smeltery.llm.jobs import (
    MIN_QUALITY,
    TRAINING_MIX,
    train_quality_classifier,
    with_domain,
)
from smeltery.llm.mixing import mix_sources
from smeltery.llm.repeats import deduplicate_substrings


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as an empty string."""
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(predict_probability(model) >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id. Rows with no words or a null id are kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more words found in an earlier document and update `n_chars`.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    deduped = deduplicate_substrings(
        docs.select("doc_id", "text", _non_text_struct(docs)), min_words=50
    )
    result = deduped.filter("n_removed = 0 OR n_removed < n_words")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("rest.n_chars")
        )
        result = result.withColumn("rest", F.col("rest").withField("n_chars", n_chars))
    return result.select("rest.*", "text").select(*map(column, docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty text never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the `TRAINING_MIX` weights, adding `domain`, `epoch`, `n_tokens` and `order_key`.

    Documents with no words are dropped. A null language or source forms its own group.
    """
    return mix_sources(with_domain(docs), TRAINING_MIX)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _non_text_struct(docs: DataFrame) -> Column:
    return F.struct(*map(column, docs.drop("text").columns)).alias("rest")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
