"""Tests for the corpus pipeline on injected synthetic documents, edge cases and empty input."""

from __future__ import annotations

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from smeltery.files import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, split


def test_each_stage_removes_its_target_and_preserves_clean_documents(
    spark, tiny_data, tmp_path
):
    table = pq.read_table(f"{tiny_data}/documents.parquet")
    labels = pq.read_table(f"{tiny_data}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    words = split(
        " ".join(
            row["text"]
            for row in table.to_pylist()
            if row["doc_id"] in high_quality_ids
        )
    )
    item = split(pq.read_table(f"{tiny_data}/benchmark.parquet")["text"][0].as_py())
    first, second, third = (
        random.Random(seed).choices(words, k=400) for seed in range(3)
    )
    clean_id, low_quality_id, near_duplicate_id, overlap_id, contaminated_id = range(
        1000, 1005
    )
    injected = {
        clean_id: first,
        low_quality_id: [f"{word}###" for word in second],
        near_duplicate_id: first[:200] + first[201:],
        overlap_id: second + first[100:160],
        contaminated_id: third + item[:5] + item[6:],
    }
    rows = [
        {"doc_id": doc_id, "text": " ".join(text)} for doc_id, text in injected.items()
    ]
    combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
    pq.write_table(combined, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{tiny_data}/{name}.parquet", tmp_path)

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    remaining_ids = set(injected)
    for (_, stage), dropped_id in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [low_quality_id, near_duplicate_id, None, contaminated_id],
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= {dropped_id}
        assert (
            docs.columns == table.column_names
            and injected.keys() & collect_by_doc_id(docs) == remaining_ids
        )
    retained = collect_by_doc_id(docs)
    assert (retained[clean_id]["text"], split(retained[overlap_id]["text"])) == (
        " ".join(first),
        second,
    )
    assert retained[overlap_id]["n_chars"] == len(retained[overlap_id]["text"])

    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, str(tmp_path))
    tokens_by_domain = dict(mixed.groupBy("domain").agg(F.sum("n_tokens")).collect())
    assert sum(tokens_by_domain.values()) <= sum(
        len(split(row["text"])) for row in retained.values()
    )
    assert (
        max(tokens_by_domain, key=tokens_by_domain.get) == "web"
        and len(tokens_by_domain) == 4
    )


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, tiny_data):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "word " * 100_000), (3, "one")]
    docs = documents(spark, rows, "score component_id n_words n_removed rest row shard")
    docs = docs.withColumns(
        dict.fromkeys(("lang", "source"), F.lit(None).cast("string"))
    )
    counts = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        result = materialize(stage(spark, docs, tiny_data))
        assert result.dtypes[: len(docs.columns)] == docs.dtypes
        counts.append(result.filter("n_words = 'mine' AND rest = 'mine'").count())
    assert counts[1:4] == [len(rows) - 1, len(rows), len(rows)]


def test_empty_input_returns_empty_mix(spark, tiny_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty = pq.read_table(f"{tiny_data}/{name}.parquet")[:0]
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
