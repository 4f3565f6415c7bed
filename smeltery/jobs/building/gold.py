"""Star schema jobs: three views, a conformed dimension, surrogate keys and a wide export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.jobs.defaults import RUN_DATE
from smeltery.operators.joins import lookup_join
from smeltery.operators.numbering import number_rows
from smeltery.operators.ranking import first_per_key
from smeltery.operators.stacking import union_all
from smeltery.plans import star
from smeltery.plans.feeds import CRM_CUSTOMERS
from smeltery.sources.bronze import ARRIVAL_ORDER
from smeltery.tables import AppendTable, SnapshotTable
from smeltery.warehouse import open_layers

UNKNOWN_MEMBER_KEY = 0

EXPORTED_CUSTOMER_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
    "country",
    "birth_date",
)
EXPORTED_PRODUCT_COLUMNS = (
    "product_name",
    "product_line",
    "product_cost",
    "category",
    "sub_category",
)


def gold_dim_customers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish and return the view of current customers with their ERP country and birth date.

    ERP ids must equal the customer number exactly; `dim_customers_conformed` also allows a prefix.
    """
    open_layers(spark, data_dir, run_date).publish(["gold_dim_customers"])
    return spark.table("gold_dim_customers")


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view of active products with their ERP category.

    A product is inactive if its latest ingested row has an end date, regardless of earlier rows.
    """
    open_layers(spark, data_dir).publish(["gold_dim_products"])
    return spark.table("gold_dim_products")


def gold_facts_sales(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish the star schema and return the fact view: one row per order, with its customer key.

    Dimension lookups never drop orders: an unmatched customer gets a null key, and the product key
    keeps its source value.
    """
    open_layers(spark, data_dir, run_date).publish()
    return spark.table("gold_facts_sales")


def dim_customers_conformed(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the customer dimension, matching prefixed ERP ids and falling back to the ERP gender.

    `erp_cid` identifies the matched ERP profile. Gender is `n/a` if unknown in both systems.
    """
    return star.conformed_customers(open_layers(spark, data_dir, run_date).silver)


def customer_surrogate_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Assign gapless customer surrogate keys by first arrival and count the fact rows per key.

    Key 0 is the unknown member, for orders without a known customer. The mapping is stored in
    `root/customer_keys` and is append-only, so assigned keys are stable across runs.
    """
    layers = open_layers(spark, data_dir)
    key_map = AppendTable(
        work_folder(spark, root) / "customer_keys", star.GOLD_PROPERTIES
    )
    assign_customer_keys(layers.cleansed(CRM_CUSTOMERS), key_map)

    facts = star.facts_sales(layers.silver, ["customer_key"])
    counts = facts.groupBy("customer_key").agg(F.count("*").alias("fact_rows"))
    joined = lookup_join(
        key_map.read(), counts, {"customer_id": "customer_key"}, nulls_match=True
    )
    return joined.fillna({"fact_rows": 0})


def assign_customer_keys(customers: DataFrame, key_map: AppendTable) -> None:
    """Assign the next available surrogate keys to cleansed customers not yet in `key_map`."""
    candidates = customers.select(F.col("cst_id").alias("customer_id"), *ARRIVAL_ORDER)
    max_key = (
        key_map.read().agg(F.max("customer_sk")).first()[0]
        if key_map.exists()
        else None
    )
    if max_key is None:
        max_key = UNKNOWN_MEMBER_KEY
        reserved_members = [
            key_map.spark.range(max_key, max_key + 1, 1, 1).toDF("customer_sk")
        ]
    else:
        reserved_members = []
        candidates = lookup_join(
            candidates, key_map.read(), ["customer_id"], "left_anti"
        )

    new_customers = first_per_key(candidates, ["customer_id"], ARRIVAL_ORDER)
    keys = number_rows(
        new_customers, ARRIVAL_ORDER, "customer_sk", start=max_key + 1
    ).selectExpr("customer_sk", "customer_id", "ingest_datetime AS first_loaded_at")
    key_map.append(union_all([keys, *reserved_members]))


def sales_wide_export(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Export sales denormalized with customer and product attributes, partitioned by order year.

    Intended for reporting tools that cannot join. Each run fully overwrites `root/sales_wide` and
    returns the rows read back from it.
    """
    wide_df = star.facts_sales(
        open_layers(spark, data_dir, run_date).silver,
        [*star.FACT_COLUMNS, "order_year"],
        customer=EXPORTED_CUSTOMER_COLUMNS,
        product=EXPORTED_PRODUCT_COLUMNS,
    )
    # Rebalancing coalesces small year partitions into few files and splits large ones across tasks.
    table = SnapshotTable(work_folder(spark, root) / "sales_wide", star.GOLD_PROPERTIES)
    return table.replace(
        wide_df.hint("rebalance", "order_year"), partition_by=["order_year"]
    ).read()
