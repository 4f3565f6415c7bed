"""Referential integrity checks: orphan keys, CRM/ERP mismatches and late-arriving dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.cleansing import strip_prefix
from smeltery.functions.measures import total
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import latest_per_key
from smeltery.operators.stacking import union_with_label
from smeltery.plans.feeds import (
    CRM_CUSTOMERS,
    CRM_PRODUCTS,
    CRM_SALES,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    ERP_PREFIX_LENGTH,
    Feed,
)
from smeltery.warehouse import open_layers


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys in current orders that have no matching dimension row.

    `reason` is `null_key`, `ended` (a product with an end date), `dropped` (found only in rows that
    cleansing drops) or `unknown` (never received). Each key includes its order count and revenue.
    """
    layers = open_layers(spark, data_dir)

    def get_key_status(feed: Feed, has_ended: Column) -> DataFrame:
        """Return each ingested key's status from its silver row, falling back to a dropped row."""
        latest = latest_per_key(
            layers.conformed(feed), [feed.key], ["usable", *layers.sequence]
        )
        key_value = F.col(feed.key).cast("string").alias("key_value")
        return latest.select(key_value, "usable", has_ended.alias("ended"))

    dim_keys = {
        "customer": get_key_status(CRM_CUSTOMERS, F.lit(False)),
        "product": get_key_status(CRM_PRODUCTS, F.isnotnull("prd_end_dt")),
    }
    fact_keys = (
        layers.silver(CRM_SALES)
        .selectExpr(
            "string(sls_cust_id) AS customer", "sls_prd_key AS product", "sls_sales"
        )
        .unpivot("sls_sales", list(dim_keys), "dimension", "key_value")
        .groupBy("dimension", "key_value")
        .agg(F.count("*").alias("order_count"), total("sls_sales").alias("sales"))
    )
    reason = (
        F.when(F.isnull("key_value"), "null_key")
        .when(F.isnull("usable"), "unknown")
        .when(~F.col("usable"), "dropped")
        .when(F.col("ended"), "ended")
    )
    return (
        lookup_join(
            fact_keys,
            union_with_label("dimension", dim_keys),
            ["key_value", "dimension"],
        )
        .select(
            "dimension", "key_value", reason.alias("reason"), "order_count", "sales"
        )
        .filter("reason IS NOT NULL")
    )


def crm_erp_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer numbers present in the CRM but missing from an ERP feed, or vice versa.

    `prefix_explains` flags keys that would match if the ERP id's prefix were stripped. Occurrences
    of each key are counted in one aggregation instead of joining each pair of tables both ways.
    """
    layers = open_layers(spark, data_dir)
    profiles = layers.cleansed(ERP_CUSTOMERS)
    sources = {
        "crm": layers.silver(CRM_CUSTOMERS).selectExpr("cst_key AS key_value"),
        "profile": profiles.selectExpr("cid AS key_value"),
        "unprefixed": profiles.selectExpr("cid_no AS key_value"),
        "location": layers.cleansed(ERP_LOCATIONS).selectExpr("cid AS key_value"),
    }
    counts = (F.count_if(F.col("role") == source).alias(source) for source in sources)
    keys = (
        union_with_label("role", sources)
        .filter("key_value IS NOT NULL")
        .groupBy("key_value")
        .agg(*counts)
    )
    keys, in_crm = materialize(keys), F.col("crm") > 0

    def find_unmatched(source: str) -> DataFrame:
        return keys.filter(in_crm != (F.col(source) > 0))

    crm_keys = keys.filter(in_crm).selectExpr(
        "key_value AS cid_no", "true AS rest_in_crm"
    )
    stripped_key = strip_prefix("key_value", ERP_PREFIX_LENGTH)
    unmatched_profiles = lookup_join(
        find_unmatched("profile").withColumn("cid_no", stripped_key),
        crm_keys,
        ["cid_no"],
    )
    prefix_explains = F.when(in_crm, F.col("unprefixed") > 0).otherwise(
        F.isnotnull("rest_in_crm")
    )
    unmatched_by_table = {
        ERP_CUSTOMERS.name: unmatched_profiles.withColumn(
            "prefix_explains", prefix_explains
        ),
        ERP_LOCATIONS.name: find_unmatched("location").withColumn(
            "prefix_explains", F.lit(False)
        ),
    }
    return union_with_label("erp_table", unmatched_by_table).select(
        "erp_table",
        "key_value",
        F.when(in_crm, "crm_only").otherwise("erp_only").alias("side"),
        "prefix_explains",
        F.col("crm").alias("crm_customer_count"),
    )


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers ingested after their orders, with the delay since the first order was loaded.

    `known_at` and `wait_seconds` are null if the customer record has not arrived yet.
    """
    layers = open_layers(spark, data_dir)
    customers = layers.cleansed(CRM_CUSTOMERS)
    first_seen = customers.groupBy("cst_id").agg(
        F.min("ingest_datetime").alias("known_at")
    )
    sales = layers.cleansed(CRM_SALES).filter("sls_cust_id IS NOT NULL")
    return (
        lookup_join(sales, first_seen, {"sls_cust_id": "cst_id"})
        .filter("known_at IS NULL OR ingest_datetime < known_at")
        .groupBy("sls_cust_id", "known_at", "sls_ord_num")
        .agg(F.min("ingest_datetime").alias("loaded_at"))
        .groupBy("sls_cust_id", "known_at")
        .agg(
            F.min("loaded_at").alias("first_sale_at"),
            F.count("*").alias("early_orders"),
        )
        .selectExpr(
            "sls_cust_id AS customer_id",
            "first_sale_at",
            "known_at",
            "early_orders",
            "(unix_micros(known_at) - unix_micros(first_sale_at)) div 1000000 AS wait_seconds",
        )
    )
