"""Data skipping for key lookups in large Parquet tables, using sorting and predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import column

#: Parquet skips pages using min/max statistics, so a lookup reads one page per key.
SMALL_PAGES = {"parquet.page.row.count.limit": 512}

#: Maximum number of keys to collect and list individually in a filter.
MAX_LISTED_KEYS = 512


def range_partition_and_sort(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort rows into non-overlapping range partitions, so that each key is written to one file.

    Additional columns in `by` split a hot value of the first column across several files.
    """
    return rows.repartitionByRange(*by).sortWithinPartitions(*by)


def build_pushdown_filter(name: str, keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches every value of column `name` in `keys`.

    Uses equality checks for up to `MAX_LISTED_KEYS` keys and a min/max range beyond that. Other
    values may also match, so the predicate reduces the scan but does not replace the join.
    """
    key = column(name)
    values = [
        value for (value,) in keys.select(key).distinct().take(MAX_LISTED_KEYS + 1)
    ]
    if len(values) <= MAX_LISTED_KEYS:
        return _balanced_or(
            [key.eqNullSafe(value) for value in values] or [F.lit(False)]
        )
    min_key, max_key, has_null = keys.agg(
        F.min(key), F.max(key), F.max(key.isNull())
    ).first()
    return key.between(min_key, max_key) | (key.isNull() & F.lit(has_null))


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree. With an IN list, Parquet would prune pages only by its range."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
