"""Change data capture (CDC): insert, update and delete records for downstream consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import column
from smeltery.operators.ranking import KEY_HASH, latest_per_key, with_key_hash


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the changes from `old_df` to `new_df` as `columns` plus `change_type`.

    Both snapshots must have one row per key; key matching is null-safe. Only `columns` (all by
    default) are compared and returned. An update produces two rows, `update_preimage` and
    `update_postimage`; an `insert` or a `delete` produces one.
    """
    key = F.struct(*map(column, keys)).alias("_key")
    row_image = F.struct(*map(column, columns or new_df.columns))
    before = with_key_hash(old_df, keys).select(
        KEY_HASH, key, row_image.alias("_before")
    )
    after = with_key_hash(new_df, keys).select(KEY_HASH, key, row_image.alias("_after"))
    return _build_change_rows(before.join(after, [KEY_HASH, "_key"], "full"))


def compute_changes_by_load(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    load_cols: Sequence[str],
    tie_breakers: Sequence[str],
) -> DataFrame:
    """Compute each load's changes to an SCD type 1 table without replaying loads sequentially.

    `load_cols` identify and order the loads; they are returned with `columns` and `change_type`.
    Rows are deduplicated by key and load before the shuffle, so each window partition holds at
    most one row per load.
    """
    row_image = F.struct(*map(column, columns))
    window = Window.partitionBy(*keys).orderBy(*load_cols)
    transitions = latest_per_key(df, [*keys, *load_cols], tie_breakers).select(
        *load_cols,
        F.lag(row_image).over(window).alias("_before"),
        row_image.alias("_after"),
    )
    return _build_change_rows(transitions, load_cols)


def _build_change_rows(
    transitions: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    before, after = F.col("_before"), F.col("_after")
    changes = (
        F.when(before.isNull(), _build_row_images(insert=after))
        .when(after.isNull(), _build_row_images(delete=before))
        .otherwise(_build_row_images(update_preimage=before, update_postimage=after))
    )
    images = transitions.filter(~before.eqNullSafe(after)).select(
        F.inline(changes), *passthrough_cols
    )
    return images.select("_image.*", "change_type", *passthrough_cols)


def _build_row_images(**images_by_change_type: Column) -> Column:
    return F.array(
        *(
            F.struct(F.lit(change_type).alias("change_type"), row_image.alias("_image"))
            for change_type, row_image in images_by_change_type.items()
        )
    )
