"""Skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import column, quoted


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    pass_filters: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key, adding its non-key columns.

    `on` lists shared column names, or maps columns of `df` to columns of `lookup_df`.

    No join hint is used: Spark broadcasts the lookup table only if it is under the session's
    broadcast threshold. Otherwise, adaptive query execution (AQE) splits skewed partitions across
    tasks, unless the join shares its partitioning with an aggregate, a window or another join on
    the same key. Joining on temporary copies of the keys gives the join its own shuffles, so skew
    handling still applies.

    The copies also stop Spark from propagating a join key filter from one side to the other. With
    `pass_filters`, the original keys are compared too, so such filters are pushed to both scans.
    """
    key_map = on if isinstance(on, Mapping) else {name: name for name in on}
    eq_op = "<=>" if nulls_match else "="
    conditions = []
    temp_cols = []
    for i, (left_key, right_key) in enumerate(key_map.items()):
        left_copy = f"_our_key_{i}"
        right_copy = f"_their_key_{i}"
        df = df.withColumn(left_copy, _opaque_column(left_key))
        lookup_df = lookup_df.withColumn(right_copy, _opaque_column(right_key))
        conditions.append(f"{left_copy} {eq_op} {right_copy}")
        temp_cols += [left_copy, right_copy]
        if pass_filters:
            right_alias = f"_their_own_key_{i}"
            lookup_df = lookup_df.withColumn(right_alias, column(right_key))
            conditions.append(f"{quoted(left_key)} {eq_op} {right_alias}")
            temp_cols.append(right_alias)
    return df.join(
        lookup_df.drop(*key_map.values()), F.expr(" AND ".join(conditions)), how
    ).drop(*temp_cols)


def _opaque_column(name: str) -> Column:
    """Wrap a column in an identity expression that the optimizer does not treat as an alias."""
    return F.expr(f"greatest({quoted(name)}, {quoted(name)})")
