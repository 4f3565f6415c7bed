"""Gapless row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and materialized with their index within each partition. Range
boundaries are sampled, so without materialization a recomputation could change the numbering. Only
one row of sums per shuffle partition is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.columns import ColumnOrName, row_index_in_partition
from smeltery.functions.measures import total


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, in the given order."""
    indexed_df = _with_range_positions(df, order_by)
    (offset,) = _partition_offsets(indexed_df, [F.lit(1)])
    return indexed_df.withColumn(output_col, offset + F.col("_place") + start).drop(
        "_range", "_place"
    )


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum of each integer amount, treating nulls as 0."""
    indexed_df = _with_range_positions(df, order_by)
    window = Window.partitionBy("_range").orderBy("_place")
    offsets = _partition_offsets(indexed_df, list(amounts.values()))
    totals = {
        name: offset + F.coalesce(F.sum(amount).over(window), F.lit(0))
        for (name, amount), offset in zip(amounts.items(), offsets)
    }
    return indexed_df.withColumns(totals).drop("_range", "_place")


def _with_range_positions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": row_index_in_partition(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _partition_offsets(
    indexed_df: DataFrame, amounts: Sequence[Column]
) -> list[Column]:
    sums = {
        row[0]: row[1:]
        for row in indexed_df.groupBy("_range").agg(*map(total, amounts)).collect()
    }

    def build_offset(index: int) -> Column:
        ordered_sums = (
            sums[n][index] if n in sums else 0 for n in range(max(sums, default=0))
        )
        return F.get(
            F.lit(np.fromiter(accumulate(ordered_sums, initial=0), np.int64)), "_range"
        )

    return [build_offset(index) for index in range(len(amounts))]
