"""Repartitioning for data whose shuffle size understates its compute or memory cost."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

#: A task can group or sort this many rows of a few hundred bytes in about 100 MB.
ROWS_PER_TASK = 250_000


def hash_repartition(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hash-partition rows into the configured number of shuffle partitions.

    An explicit partition count stops adaptive query execution (AQE) from coalescing them into one
    task based only on the next stage's small input size.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def repartition_by_row_count(
    rows: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition up to `row_count` rows, targeting at most `ROWS_PER_TASK` per partition.

    AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so it can assign a task far more rows than fit in memory.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(math.ceil(row_count / ROWS_PER_TASK), parallelism), *by)
