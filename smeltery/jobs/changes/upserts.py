"""Upserts for cases where silver's last-write-wins rule loses data or keeps the wrong row.

Each job merges a bronze stream into a table under `root` and resumes from its checkpoint on the
next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.operators.merge_rules import (
    UpsertNonNull,
    UpsertLatest,
    MergeRule,
    UpsertByVersion,
)
from smeltery.plans.feeds import CRM_CUSTOMERS, CRM_PRODUCTS, CRM_SALES
from smeltery.plans.layers import ORDER_LINE_KEY, SILVER_PROPERTIES
from smeltery.streaming.flows import upsert_stream
from smeltery.tables import KeyedTable
from smeltery.warehouse import open_layers


def merge_stream(
    stream: DataFrame, rule: MergeRule, root: str | None, table_name: str
) -> DataFrame:
    """Merge the stream's new rows into the table `root/table_name`, and return that table."""
    table = KeyedTable(
        work_folder(stream.sparkSession, root) / table_name, rule, SILVER_PROPERTIES
    )
    upsert_stream(stream, table)
    return table.read()


def upsert_order_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert sales on the composite key of order number and product, preserving all order lines.

    Lines with the same order and product are not summed: the later one is treated as a correction.
    """
    layers = open_layers(spark, data_dir)
    rule = UpsertLatest(ORDER_LINE_KEY, layers.sequence)
    order_lines = merge_stream(
        layers.cleansed_stream(CRM_SALES), rule, root, "order_lines"
    )
    return order_lines.select(*CRM_SALES.attributes, "file_name", "ingest_datetime")


def upsert_products_by_start_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert products by start date, so a late-arriving old version never overwrites a newer one.

    `late_row_ignored` flags the products for which this changed the result.
    """
    layers = open_layers(spark, data_dir)
    rule = UpsertByVersion([CRM_PRODUCTS.key], "prd_start_dt", layers.sequence)
    products = merge_stream(
        layers.cleansed_stream(CRM_PRODUCTS), rule, root, "newest_products"
    )
    return products.select(*CRM_PRODUCTS.attributes, "late_row_ignored")


def upsert_products_with_deletes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of open product versions, treating a row with an end date as a delete.

    A later row reinserts a deleted version; an earlier row never does, even if read out of order.
    """
    layers = open_layers(spark, data_dir)
    rule = UpsertLatest(
        ["prd_id"], layers.sequence, delete_when="prd_end_dt IS NOT NULL"
    )
    versions = merge_stream(
        layers.cleansed_stream(CRM_PRODUCTS), rule, root, "open_versions"
    )
    columns = [*CRM_PRODUCTS.attributes, "file_name", "ingest_datetime"]
    return versions.select(*columns).drop("prd_end_dt")


def upsert_customers_keep_known(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert customers column by column, so nulls in an update never overwrite existing values.

    Raw values are merged before cleansing, because cleansing replaces a missing code with a
    non-null default.
    """
    layers = open_layers(spark, data_dir)
    key, *value_columns = CRM_CUSTOMERS.attributes
    updates = layers.bronze_stream(CRM_CUSTOMERS).filter(F.isnotnull(key))
    merged_df = merge_stream(
        updates,
        UpsertNonNull([key], value_columns, layers.sequence),
        root,
        "known_values",
    )
    return CRM_CUSTOMERS.cleanse(merged_df, layers.run_date).select(key, *value_columns)
