"""Customer order history and cohort retention reports.

To avoid skew from high-volume trade accounts, orders are pre-aggregated by customer and day or
month before any window function runs. This limits window partitions to one row per calendar period.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.functions.measures import total
from smeltery.jobs.defaults import RUN_DATE
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES
from smeltery.warehouse import open_layers


def customer_order_summary(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise each customer's order volume, revenue, recency and longest gap between orders.

    Includes customers without orders. Undated orders count towards volume and revenue only.
    """
    layers = open_layers(spark, data_dir, run_date)
    orders = layers.silver(CRM_SALES).selectExpr(
        "sls_cust_id AS customer_id",
        "sls_order_dt AS day",
        "sls_prd_key AS product",
        "sls_sales",
    )
    # Grouping sets aggregate each customer by day and by product in one pass. Product rows have a
    # null day, and each falls into its own window partition.
    by_day = ["customer_id", "day"]
    by_product = ["customer_id", "product"]
    subtotals = (
        orders.filter("customer_id IS NOT NULL")
        .groupingSets([by_day, by_product], "customer_id", "day", "product")
        .agg(
            (F.grouping("day") == 0).alias("is_day"),
            F.count("*").alias("orders"),
            F.sum("sls_sales").alias("revenue"),
        )
    )
    previous_order_date = F.lag("day").over(
        Window.partitionBy(*by_product).orderBy("day")
    )
    summary = (
        subtotals.withColumn("gap", F.datediff("day", previous_order_date))
        .groupBy("customer_id")
        .agg(
            total("orders", where=F.col("is_day")).alias("order_count"),
            F.count("product").alias("product_count"),
            total("revenue", where=F.col("is_day")).alias("sales"),
            F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"),
            F.datediff(F.lit(run_date), F.max("day")).alias("recency_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    zero_filled = {
        name: F.zeroifnull(name) for name in ("order_count", "product_count", "sales")
    }
    customers = star.dim_customers(layers.silver, ["customer_id", "country"])
    return customers.join(summary, "customer_id", "left").withColumns(zero_filled)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active customers per cohort, where a cohort is the month of first order.

    `retention` is the active share of the cohort. Months with no active customers are omitted.
    """
    facts = star.facts_sales(
        open_layers(spark, data_dir).silver, ["customer_key", "order_month"]
    )
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_key"))
    months_since = F.months_between("order_month", "cohort_month").cast("int")
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        facts.dropna()
        .groupBy("customer_key", "order_month")
        .count()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
