"""Bronze-to-silver jobs: stream a feed's bronze table, cleanse and validate it, then upsert it.

The latest row for a key overwrites all columns, even with nulls; keys are compared exactly. The CRM
feeds' `valid_date` rules only warn, and their counts are stored with each merge.

The table and the stream's checkpoint are stored in `root/silver/<feed>`, so a later run with the
same `root` processes only new bronze files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.files import work_folder
from smeltery.jobs.defaults import RUN_DATE
from smeltery.plans import feeds
from smeltery.warehouse import Warehouse, open_layers


def refresh_silver_table(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    root: str | None,
    run_date: date,
) -> DataFrame:
    """Incrementally update the feed's silver table and return it."""
    bronze = open_layers(spark, data_dir).source
    warehouse = Warehouse(spark, work_folder(spark, root), run_date, bronze)
    warehouse.refine(feed)
    return warehouse.silver(feed).select(*feed.silver_columns)


def silver_crm_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the latest row per customer, with names trimmed and codes mapped to labels."""
    return refresh_silver_table(spark, data_dir, feeds.CRM_CUSTOMERS, root, run_date)


def silver_crm_products(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the latest row per product, with its composite key split into category and product."""
    return refresh_silver_table(spark, data_dir, feeds.CRM_PRODUCTS, root, run_date)


def silver_crm_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the latest row per order number, with date codes parsed as dates."""
    return refresh_silver_table(spark, data_dir, feeds.CRM_SALES, root, run_date)


def silver_erp_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Return the latest profile per ERP id, with implausible birth dates set to null."""
    return refresh_silver_table(spark, data_dir, feeds.ERP_CUSTOMERS, root, run_date)


def silver_erp_locations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest country per ERP id, with dashes removed from the id."""
    return refresh_silver_table(spark, data_dir, feeds.ERP_LOCATIONS, root, RUN_DATE)


def silver_erp_categories(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the latest row per product category."""
    return refresh_silver_table(spark, data_dir, feeds.ERP_CATEGORIES, root, RUN_DATE)
