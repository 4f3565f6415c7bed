"""Sales reports by period, country and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.files import materialize
from smeltery.functions.columns import all_not_null
from smeltery.functions.measures import total
from smeltery.operators.as_of import forward_fill
from smeltery.operators.cooccurrence import find_frequent_pairs
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import top_n_per_key
from smeltery.plans import star
from smeltery.warehouse import open_layers

_VOLUME_COLUMNS = ("order_count", "units", "sales")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of orders, exact buyer counts, units and revenue by year, country and category.

    `level` is a bitmask of the rolled-up dimensions (4 for year, 2 for country, 1 for category).
    It distinguishes subtotal rows from rows where a dimension is null because it is unknown.
    """
    facts = star.facts_sales(
        open_layers(spark, data_dir).silver,
        ["customer_key", "order_year", "sales", "sales_quantity"],
        customer=["country"],
        product=["category"],
    )
    # Each customer has one country, so buyer counts are additive across countries. Only the four
    # year/category grouping sets need per-customer aggregation; country is rolled up afterwards.
    buyer_cols = ["country", "customer_key"]
    grouping_sets = [["order_year", "category"], ["order_year"], ["category"], []]
    level = F.grouping("order_year") * 4 + F.grouping("category")
    per_buyer = facts.groupingSets(
        [[*cols, *buyer_cols] for cols in grouping_sets],
        "order_year",
        "category",
        *buyer_cols,
    ).agg(level.alias("level"), *_volume_aggregates())

    keys = ["level", "order_year", "category"]
    sums = [F.sum(name).alias(name) for name in _VOLUME_COLUMNS]
    per_country = per_buyer.groupBy(*keys, "country").agg(
        F.count("customer_key").alias("buyers"), *sums
    )
    cube = per_country.groupingSets([[*keys, "country"], keys], *keys, "country").agg(
        F.grouping("country").alias("all_countries"),
        F.sum("buyers").alias("buyers"),
        *sums,
    )
    return cube.withColumn("level", F.col("level") + F.col("all_countries") * 2).select(
        "level",
        "order_year",
        "country",
        "category",
        "order_count",
        "buyers",
        "units",
        "sales",
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, year-to-date, trailing three-month and prior-year revenue per category.

    Window frames are calendar ranges, so months without orders still count towards their length.
    """
    silver = open_layers(spark, data_dir).silver
    monthly_sales = (
        star.facts_sales(silver, ["order_month", "sales"], product=["category"])
        .filter("order_month IS NOT NULL")
        .groupBy("category", "order_month")
        .agg(F.count("*").alias("order_count"), total("sales").alias("sales"))
    )
    year = F.year("order_month")
    sales = F.sum("sales")
    month_window = Window.partitionBy("category").orderBy(
        year * 12 + F.month("order_month")
    )
    return monthly_sales.withColumns(
        {
            "year_to_date": sales.over(
                Window.partitionBy("category", year).orderBy("order_month")
            ),
            "trailing_3_months": sales.over(month_window.rangeBetween(-2, 0)),
            "prior_year_sales": sales.over(month_window.rangeBetween(-12, -12)),
        }
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top current products by units sold in each customer country.

    Ties are broken by ascending product key. Orders from unknown customers have a null country.
    """
    silver = open_layers(spark, data_dir).silver
    facts = star.facts_sales(
        silver, ["product_key", "sales", "sales_quantity"], ["country"]
    )
    sales = facts.groupBy("country", "product_key").agg(*_volume_aggregates())
    products = star.dim_products(silver, ["product_key_number", "product_name"])
    joined = lookup_join(
        sales, products, {"product_key": "product_key_number"}, "inner"
    )
    ranked = top_n_per_key(
        joined, ["country"], [F.desc("units"), "product_key"], top, "position"
    )
    return ranked.select(
        "country", "position", "product_key", "product_name", *_VOLUME_COLUMNS
    )


def product_margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly margin per product, using the cost in effect on the order date.

    Order lines that predate a product's first version are counted as uncosted and excluded from
    the amounts. Lines are pre-aggregated by product and day before the as-of join, which limits
    skew: even a best seller has at most one sales row per day.
    """
    layers = open_layers(spark, data_dir)
    daily_sales = (
        layers.order_lines()
        .filter(
            all_not_null(["sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"])
        )
        .groupBy(
            F.col("sls_prd_key").alias("product_key"),
            F.col("sls_order_dt").alias("day"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum("sls_sales").alias("revenue"),
            F.sum("sls_quantity").cast("double").alias("units"),
        )
    )
    costs = layers.product_versions().selectExpr(
        "prd_sk AS product_key", "prd_start_dt AS day", "prd_cost AS unit_cost"
    )
    has_cost = F.isnotnull("unit_cost")
    return (
        forward_fill(daily_sales, costs, ["product_key"], "day")
        .groupBy("product_key", F.year("day").alias("order_year"))
        .agg(
            total("lines", where=has_cost).alias("costed_lines"),
            total("lines", where=~has_cost).alias("uncosted_lines"),
            F.sum(F.when(has_cost, F.col("revenue"))).alias("sales"),
            F.sum(F.col("units") * F.col("unit_cost")).alias("cost"),
        )
        .withColumn("margin", F.col("sales") - F.col("cost"))
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift.

    A lift above 1 means the pair co-occurs more often than expected for independent products.
    """
    basket_items = materialize(open_layers(spark, data_dir).baskets())
    return (
        find_frequent_pairs(basket_items, min_orders)
        .withColumn("baskets", basket_items.agg(F.count_distinct("basket")).scalar())
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "together AS orders_both",
            "count_a AS orders_a",
            "count_b AS orders_b",
            "double(together) * baskets / (double(count_a) * count_b) AS lift",
        )
    )


def _volume_aggregates() -> list[Column]:
    measures = F.count("*"), total("sales_quantity"), total("sales")
    return [
        measure.alias(name)
        for measure, name in zip(measures, _VOLUME_COLUMNS, strict=True)
    ]
