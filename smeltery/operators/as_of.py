"""Point-in-time (as-of) joins: look up the version of a key in effect at each row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import all_not_null, column
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import KEY_HASH, with_key_hash
from smeltery.operators.stacking import union_all


def forward_fill(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add to each row the value columns of its key's latest version at or before `time_col`.

    Both inputs must have at most one row per key and timestamp. They are unioned and forward-filled
    per key, avoiding a range join that would first pair each row with every version. The added
    columns are null if no such version exists, and null keys or timestamps never match.
    """
    values = F.struct(*map(column, versions.drop(*keys, time_col).columns)).alias(
        "_version"
    )
    versions = versions.filter(all_not_null([*keys, time_col])).select(
        *keys, time_col, values
    )
    window = Window.partitionBy(KEY_HASH, *keys).orderBy(time_col)
    return (
        with_key_hash(union_all([df, versions]), keys)
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(window))
        .filter("_version IS NULL")
        .select(*map(column, df.columns), "_in_force.*")
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Apply `forward_fill` to any number of rows per key and timestamp. `df` is read twice.

    Key and timestamp pairs are deduplicated first, so a hot key adds only one row per distinct
    timestamp to its window partition.
    """
    lookup_keys = df.select(*keys, time_col).distinct()
    return lookup_join(
        df, forward_fill(lookup_keys, versions, keys, time_col), [*keys, time_col]
    )
