"""Bronze-to-silver reconciliation of dropped and overwritten rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import to_comparable_struct
from smeltery.functions.measures import total
from smeltery.jobs.defaults import RUN_DATE
from smeltery.operators.ranking import KEY_HASH, group_by_key, with_key_hash
from smeltery.operators.spreading import repartition_by_row_count
from smeltery.operators.stacking import union_with_label
from smeltery.plans.feeds import CRM_SALES, FEEDS, Feed
from smeltery.session import run_in_parallel
from smeltery.sources.bronze import LOAD_ORDER
from smeltery.warehouse import open_layers

_KEY_COLUMNS = ("table_name", "key_value")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped, superseded and current rows, and new keys, per table and load.

    The first three counts sum to the load's `bronze_rows`. Per table, `current_rows` and `new_keys`
    each sum to the silver row count.
    """
    layers = open_layers(spark, data_dir)
    sort_key = to_comparable_struct(layers.sequence).alias("rank")

    def select_keys(feed: Feed) -> DataFrame:
        key_value = F.when(F.col("usable"), F.col(feed.key).cast("string")).alias(
            "key_value"
        )
        return layers.conformed(feed).select(key_value, "usable", *LOAD_ORDER, sort_key)

    # Pre-aggregate by key and load, so each window partition has at most one row per load.
    keys = union_with_label(
        "table_name", {feed.name: select_keys(feed) for feed in FEEDS}
    )
    key_load_counts = group_by_key(keys, [*_KEY_COLUMNS, "usable", *LOAD_ORDER]).agg(
        F.count("*").alias("rows"), F.max("rank").alias("rank")
    )
    load = F.struct(*LOAD_ORDER)
    usable = F.col("usable")
    key_window = Window.partitionBy(KEY_HASH, *_KEY_COLUMNS, usable)
    flags = {
        "wins": usable & (F.col("rank") == F.max("rank").over(key_window)),
        "opens": usable & (load == F.min(load).over(key_window)),
    }
    return (
        with_key_hash(key_load_counts, _KEY_COLUMNS)
        .withColumns(flags)
        .groupBy("table_name", *LOAD_ORDER)
        .agg(
            F.sum("rows").alias("bronze_rows"),
            total(F.when(~usable, F.col("rows"))).alias("dropped_rows"),
            (total(F.when(usable, F.col("rows"))) - F.count_if("wins")).alias(
                "superseded_rows"
            ),
            F.count_if("wins").alias("current_rows"),
            F.count_if("opens").alias("new_keys"),
        )
    )


def upsert_tie_conflicts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find master-data keys with conflicting values in one load, where line order breaks the tie.

    Rows that are identical after cleansing do not conflict. `decides_silver` flags conflicts in a
    key's latest load. The grouping keys are nearly unique, so the number of partitions scales with
    the row count.
    """
    layers = open_layers(spark, data_dir, run_date)
    feeds = [feed for feed in FEEDS if feed is not CRM_SALES]
    row_counts = run_in_parallel(spark, lambda feed: layers.bronze(feed).count(), feeds)

    def count_variants(feed: Feed, row_count: int) -> DataFrame:
        group_cols = [*feed.attributes, *LOAD_ORDER]
        counts = (
            repartition_by_row_count(layers.cleansed(feed), group_cols, row_count)
            .groupBy(*group_cols)
            .count()
        )
        return counts.select(
            F.col(feed.key).cast("string").alias("key_value"), *LOAD_ORDER, "count"
        )

    master_data = {
        feed.name: count_variants(feed, count) for feed, count in zip(feeds, row_counts)
    }
    per_load = (
        repartition_by_row_count(
            union_with_label("table_name", master_data),
            [*_KEY_COLUMNS, *LOAD_ORDER],
            sum(row_counts),
        )
        .groupBy(*_KEY_COLUMNS, *LOAD_ORDER)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
    )
    # After aggregation, each key has at most one row per load.
    key_window = Window.partitionBy(KEY_HASH, *_KEY_COLUMNS).orderBy(
        *map(F.desc, LOAD_ORDER)
    )
    return (
        with_key_hash(
            repartition_by_row_count(per_load, _KEY_COLUMNS, sum(row_counts)),
            _KEY_COLUMNS,
        )
        .select(
            *per_load.columns, (F.rank().over(key_window) == 1).alias("decides_silver")
        )
        .filter("variants > 1")
    )


def overwritten_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly lines, units and revenue kept and lost when deduplicating by order.

    Silver rows are a subset of the order lines, so lost lines are computed by subtraction without
    a join. Line counts are subtracted per distinct amount before summing revenue, so rounding
    errors and NaNs in the kept lines cannot affect the lost totals.
    """
    layers = open_layers(spark, data_dir)
    is_kept = F.col("grain") == "order"
    amount = F.col("sls_sales")
    quantity = F.col("sls_quantity")
    per_amount = (
        union_with_label(
            "grain", {"order": layers.silver(CRM_SALES), "line": layers.order_lines()}
        )
        .groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), amount)
        .agg(
            F.count_if(is_kept).alias("kept_lines"),
            (F.count_if(~is_kept) - F.count_if(is_kept)).alias("lost_lines"),
            total(quantity, where=is_kept).alias("kept_quantity"),
            (total(quantity, where=~is_kept) - total(quantity, where=is_kept)).alias(
                "lost_quantity"
            ),
        )
    )
    count_cols = ("kept_lines", "lost_lines", "kept_quantity", "lost_quantity")
    kept_lines = F.col("kept_lines")
    lost_lines = F.col("lost_lines")
    return per_amount.groupBy("order_month").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        total(amount * kept_lines, where=kept_lines > 0).alias("kept_sales"),
        total(amount * lost_lines, where=lost_lines > 0).alias("lost_sales"),
    )
