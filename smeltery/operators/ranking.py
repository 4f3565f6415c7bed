"""Ranking and deduplication: select the first, latest or top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import (
    ColumnOrName,
    to_comparable_struct,
    column,
    quoted,
)
from smeltery.operators.stacking import union_all

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `KEY_HASH`, for use as the leading sort column wherever Spark sorts only to group.

    Spark sorts on an eight-byte prefix of the first column and falls back to a full row comparison
    on ties. Business keys such as `CU0000500123` nearly all tie on that prefix. Their hashes do
    not, which roughly halves the sort time.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(*map(column, keys)))


def group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by `keys` for sort-based aggregation of strings or structs, adding `KEY_HASH`."""
    return with_key_hash(df, keys).groupBy(KEY_HASH, *map(column, keys))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Null keys form their own group. Hot keys do not overload a single task: Spark plans a filter on
    `row_number` as a partial `WindowGroupLimit` before the shuffle, so each map task emits at most
    `limit` rows per key. Unlike `max_by` over a struct, this form also lets unused columns be
    pruned all the way down to the scan.
    """
    window = Window.partitionBy(KEY_HASH, *map(column, keys)).orderBy(*order_by)
    ranked_df = with_key_hash(df, keys).withColumn(
        rank_col, F.row_number().over(window)
    )
    return ranked_df.filter(f"{quoted(rank_col)} <= {limit:d}").drop(KEY_HASH)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key, ordering by the `sequence` columns descending, nulls last.

    The result is deterministic as long as rows that tie on all sequence columns are identical.
    """
    return first_per_key(df, keys, [F.desc_nulls_last(col) for col in sequence])


def latest_per_key_sorted(
    df: DataFrame, keys: Sequence[str], sequence: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, but sort each partition by `keys` instead of `KEY_HASH`.

    Intended for wide rows that are written to storage. No hash column is shuffled, and adjacent
    keys tend to share dates and loads, so the shuffle, output files and downstream shuffles all
    compress better.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(
        *map(F.desc_nulls_last, sequence)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def combine_latest_per_key(
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    key: str,
    sequence: Sequence[ColumnOrName],
) -> DataFrame:
    """Return one row per `key`, with each table's SQL expressions evaluated on its latest row.

    All tables share a single shuffle, preceded by a partial aggregation.
    """
    aliases = [f"_table_{i}" for i in range(len(tables))]
    sort_key = to_comparable_struct(sequence)
    unioned_df = union_all(
        df.select(
            key, F.struct(sort_key.alias("_order"), *map(F.expr, exprs)).alias(name)
        )
        for name, (df, exprs) in zip(aliases, tables)
    )
    latest_df = group_by_key(unioned_df, [key]).agg(
        *(F.max(name).alias(name) for name in aliases)
    )
    return latest_df.select(key, *(f"{name}.*" for name in aliases)).drop("_order")
