"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.functions.measures import is_finite
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES
from smeltery.tables import SnapshotTable
from smeltery.warehouse import open_layers

#: 2**14 hashes per sketch: exact up to that many buyers, with a 0.8% standard error above that.
BUYER_SKETCH_BITS = 14

#: The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

SKEW_PRONE_KEYS = ("sls_cust_id", "sls_prd_key", "sls_ord_num")

#: Sketches are merged in two stages so that no task receives one from every input split.
SPLITS_PER_MERGE = 512


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall from monthly theta sketches.

    The sketches are stored in `root/buyer_sketches` and can be merged for any set of months without
    rescanning sales. A sketch depends only on the set of ids, not on input order or duplicates.
    """
    sales = open_layers(spark, data_dir).cleansed(CRM_SALES)
    merge_aggs = (
        F.sum("row_count").alias("row_count"),
        F.theta_union_agg("sketch", BUYER_SKETCH_BITS).alias("sketch"),
    )
    monthly = (
        _with_merge_group(
            sales.filter("sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL")
        )
        .groupBy(F.trunc("sls_order_dt", "month").alias("month"), "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("sls_cust_id", BUYER_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("month")
        .agg(*merge_aggs)
    )
    sketches = (
        SnapshotTable(work_folder(spark, root) / "buyer_sketches")
        .replace(monthly)
        .read()
    )

    month_str = F.col("month").cast("string")
    periods = {
        "month": month_str.substr(1, 7),
        "year": month_str.substr(1, 4),
        "all": F.lit("all"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(["row_count", "sketch"], list(periods), "grain", "period")
        .groupBy("grain", "period")
        .agg(*merge_aggs)
        .select(
            "grain",
            "period",
            "row_count",
            F.theta_sketch_estimate("sketch").alias("buyers"),
        )
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value by category and order year.

    Each estimate is a value from its group. Orders without a date or a finite value are excluded.
    """
    silver = open_layers(spark, data_dir).silver
    quantiles = F.percentile_approx(
        "sales", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (quantiles[i].alias(name) for i, name in enumerate(QUANTILES))
    return (
        star.facts_sales(silver, ["order_year", "sales"], product=["category"])
        .filter(F.isnotnull("order_year") & is_finite("sales"))
        .groupBy("category", "order_year")
        .agg(F.count("*").alias("order_count"), *quantile_cols)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find customer, product and order keys that account for at least `min_share` of sales rows.

    A single scan builds a frequent-items sketch per column. The error in a key's estimated share is
    below `min_share / 4`, so a threshold of `0.75 * min_share` returns every hot key and no key
    whose true share is below `min_share / 2`.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(16 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "key_value", max_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_tracked)
    most_frequent = F.inline(F.call_function("approx_top_k_estimate", "sketch", top_k))
    string_keys = [F.col(name).cast("string").alias(name) for name in SKEW_PRONE_KEYS]
    return (
        _with_merge_group(
            open_layers(spark, data_dir).bronze(CRM_SALES).select(*string_keys)
        )
        .unpivot("merge_group", list(SKEW_PRONE_KEYS), "column_name", "key_value")
        .groupBy("column_name", "merge_group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name",
            most_frequent.alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share))
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "merge_group", F.floor(F.spark_partition_id() / SPLITS_PER_MERGE)
    )
