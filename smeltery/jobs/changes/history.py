"""Table history: point-in-time queries, change data feeds and SCD Type 2 versions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions.times import is_before
from smeltery.jobs.changes.upserts import merge_stream
from smeltery.jobs.defaults import CUTOFF_DATE
from smeltery.operators.as_of import lookup_as_of
from smeltery.operators.changes import diff_snapshots, compute_changes_by_load
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import ScdType2
from smeltery.plans import star
from smeltery.plans.feeds import CRM_CUSTOMERS, CRM_SALES
from smeltery.plans.layers import SILVER_PROPERTIES, Layers
from smeltery.sources.bronze import LOAD_ORDER
from smeltery.tables import KeyedTable, SnapshotTable
from smeltery.warehouse import open_layers

CUSTOMER_SCD2_RULE = ScdType2(
    keys=[CRM_CUSTOMERS.key],
    columns=[name for name in CRM_CUSTOMERS.attributes if name != CRM_CUSTOMERS.key],
    time="ingest_datetime",
    tie_breakers=["file_name", "line_no"],
)


def silver_sales_as_of(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date | datetime = CUTOFF_DATE,
) -> DataFrame:
    """Return silver sales at time `as_of`, using time travel after later loads have been merged.

    `changed_since` flags orders whose current values differ; an identical resend is not a change.
    """
    table, as_of_version = _write_versioned_sales(spark, data_dir, root, as_of)
    values = F.struct(*CRM_SALES.attributes)
    later_sales = table.read().filter(~is_before("ingest_datetime", as_of))
    current_values = later_sales.select(CRM_SALES.key, values.alias("today"))
    return lookup_join(
        table.read(as_of_version), current_values, [CRM_SALES.key], nulls_match=True
    ).select(
        *CRM_SALES.attributes,
        "file_name",
        "ingest_datetime",
        F.coalesce(F.col("today") != values, F.lit(False)).alias("changed_since"),
    )


def change_feed_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date | datetime = CUTOFF_DATE,
) -> DataFrame:
    """Return orders inserted or updated since a point in time by diffing two silver versions.

    Applying these changes to a downstream copy of the earlier version yields the current version.
    """
    table, start_version = _write_versioned_sales(spark, data_dir, root, since)
    return table.changes(start_version, columns=CRM_SALES.attributes)


def change_feed_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write and return the inserts and updates that each load makes to the silver customers.

    An update emits two rows, `update_preimage` and `update_postimage`, both tagged with the load
    that caused it. A load that changes no cleansed value emits no rows.
    """
    customers = open_layers(spark, data_dir).cleansed(CRM_CUSTOMERS)
    columns = CRM_CUSTOMERS.attributes
    changes = compute_changes_by_load(
        customers, [CRM_CUSTOMERS.key], columns, LOAD_ORDER, ["line_no"]
    )
    changes = changes.select(*columns, "change_type", "file_name", "ingest_datetime")
    table = SnapshotTable(
        work_folder(spark, root) / "customer_changes", SILVER_PROPERTIES
    )
    return table.replace(changes).read()


def change_feed_dim_products(
    spark: SparkSession, data_dir: str, since: date | datetime = CUTOFF_DATE
) -> DataFrame:
    """Return the net changes to the product dimension since a point in time, including deletes.

    Renaming a category updates all its products. Changes that were later reverted are omitted.
    """
    current_layers = open_layers(spark, data_dir)
    previous_layers = Layers(
        current_layers.source, current_layers.run_date, before=since
    )
    old_snapshot = star.dim_products(previous_layers.silver)
    new_snapshot = star.dim_products(current_layers.silver)
    return diff_snapshots(old_snapshot, new_snapshot, ["product_key_number"])


def customer_history_type2(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of each customer, with a validity period per version.

    A version is valid from the load that introduced new values (`valid_from`) to the next such
    load (`valid_to`). Late-arriving rows are inserted at the correct point in the history.
    """
    customers = open_layers(spark, data_dir).cleansed_stream(CRM_CUSTOMERS)
    return merge_stream(customers, CUSTOMER_SCD2_RULE, root, "customer_history")


def orders_with_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to the customer version that was valid when the order was ingested.

    The fact table always uses current customer attributes, so historical totals by marital status
    or gender shift with every update; this as-of join keeps them stable. `version_no` matches
    `customer_history_type2`. Like the other customer columns, it is null if the customer had not
    been ingested yet.
    """
    layers = open_layers(spark, data_dir)
    versions = CUSTOMER_SCD2_RULE.apply(layers.cleansed(CRM_CUSTOMERS)).selectExpr(
        "cst_id AS sls_cust_id",
        "valid_from AS ingest_datetime",
        "version_no",
        "cst_key",
        "cst_marital_status",
        "cst_gndr",
    )
    orders = layers.silver(CRM_SALES).select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", "ingest_datetime"
    )
    return lookup_as_of(
        materialize(orders), versions, ["sls_cust_id"], "ingest_datetime"
    )


def product_version_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product, end-dated the day before the next version starts.

    The latest version keeps its source end date. `repaired` flags versions whose source end date
    would have left a gap or an overlap.
    """
    next_start = F.lead("prd_start_dt").over(
        Window.partitionBy("prd_sk").orderBy("prd_start_dt")
    )
    valid_to = F.coalesce(F.date_sub(next_start, 1), "prd_end_dt")
    ranges = (
        open_layers(spark, data_dir).product_versions().withColumn("valid_to", valid_to)
    )
    return ranges.selectExpr(
        "prd_sk",
        "prd_start_dt AS valid_from",
        "valid_to",
        "prd_end_dt AS stated_end",
        "NOT (valid_to <=> prd_end_dt) AS repaired",
        "prd_id",
        "prd_nm",
        "prd_cost",
        "prod_cat_sk",
    )


def _write_versioned_sales(
    spark: SparkSession, data_dir: str, root: str | None, as_of: date | datetime
) -> tuple[KeyedTable, int]:
    """Write silver sales to `root/versioned_sales`; return the table and its version at `as_of`."""
    layers = open_layers(spark, data_dir)
    table = layers.keyed_table(
        CRM_SALES, work_folder(spark, root) / "versioned_sales"
    ).anew()
    sales = layers.cleansed(CRM_SALES)
    before_cutoff = is_before("ingest_datetime", as_of)
    as_of_version = table.merge(sales.filter(before_cutoff))
    table.merge(sales.filter(~before_cutoff))
    return table, as_of_version
