"""Helpers for reading and filtering document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.operators.joins import lookup_join

#: Maximum number of ids to broadcast, about 50 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name collisions in operators."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text(), *extra_cols
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded_ids`. Rows with a null id are always kept."""
    return _filter_by_id(docs, excluded_ids, "left_anti")


def only(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `included_ids`."""
    return _filter_by_id(docs, included_ids, "left_semi")


def _filter_by_id(docs: DataFrame, filter_ids: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id`, broadcasting up to `MAX_BROADCAST_IDS` ids to avoid shuffling the texts."""
    ids = materialize(filter_ids.select("doc_id").distinct())
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return lookup_join(
        docs, F.broadcast(ids) if can_broadcast else ids, ["doc_id"], how
    )
