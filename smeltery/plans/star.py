"""The gold star schema: customer and product dimensions and the sales fact.

Every lookup joins on a key that is unique in silver, so it preserves the row count. Spark cannot
infer that and would not eliminate unused joins, so these functions join only the tables needed for
the requested columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.cleansing import decode
from smeltery.functions.columns import ColumnOrName
from smeltery.operators.joins import lookup_join
from smeltery.operators.ranking import first_per_key, combine_latest_per_key
from smeltery.plans.feeds import (
    CRM_CUSTOMERS,
    CRM_PRODUCTS,
    CRM_SALES,
    ERP_CATEGORIES,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    OTHER,
    Feed,
)

SilverReader = Callable[[Feed], DataFrame]


class FeedHistory(NamedTuple):
    """A reader for each feed's cleansed `rows`, including superseded ones, and their `sequence`.

    When silver is not materialized, a view can often deduplicate these rows directly in fewer
    steps than computing silver would take.
    """

    rows: SilverReader
    sequence: Sequence[ColumnOrName] = ("ingest_datetime",)


GOLD_PROPERTIES = {"layer": "gold", "quality": "gold"}

# The ERP records gender as free text.
ERP_GENDERS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

# Published columns and their source expressions. Existing reports depend on these exact names,
# including the misspelled `maintainance` and `sales_oder_date`.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "marital_status": "cst_marital_status",
    "country": "country",
    "gender": "coalesce(nullif(cst_gndr, 'n/a'), erp_gender, 'n/a')",
    "birth_date": "birthday",
    "created_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "product_key_number": "prd_sk",
    "product_cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
    "end_date": "prd_end_dt",
    "category_id": "prod_cat_sk",
    "category": "category",
    "sub_category": "sub_category",
    "maintainance": "Maintenance",
}
FACT_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_key": "sls_prd_key",
    "customer_key": "customer_id",
    "sales_oder_date": "sls_order_dt",
    "sales_ship_date": "sls_ship_dt",
    "sales_due_date": "sls_due_dt",
    "sales": "sls_sales",
    "sales_quantity": "sls_quantity",
    "sale_price": "sls_price",
}

_CUSTOMER_EXTRA_COLUMNS = {
    "last_loaded_at": "greatest(ingest_datetime, profiled_at, located_at)"
}
_FACT_EXTRA_COLUMNS = {
    "order_year": "year(sls_order_dt)",
    "order_month": "trunc(sls_order_dt, 'month')",
}
_PROFILE_COLUMNS = {"gender", "birth_date", "last_loaded_at"}
_LOCATION_COLUMNS = {"country", "last_loaded_at"}
_CATEGORY_COLUMNS = {"category", "sub_category", "maintainance"}


def dim_customers(
    read_silver: SilverReader,
    columns: Sequence[str] = tuple(CUSTOMER_COLUMNS),
    history: FeedHistory | None = None,
) -> DataFrame:
    """Return one row per CRM customer, enriched with ERP data by exact customer number.

    Both ERP feeds are deduplicated together, so that the wide customer rows are joined only once.
    Filters on `customer_number` are pushed down to the ERP scans.
    """
    erp = history or FeedHistory(read_silver)
    lookups = []
    if _PROFILE_COLUMNS.intersection(columns):
        profile_exprs = [
            "birthday",
            "gender AS erp_gender",
            "ingest_datetime AS profiled_at",
        ]
        lookups.append((erp.rows(ERP_CUSTOMERS), profile_exprs))
    if _LOCATION_COLUMNS.intersection(columns):
        lookups.append(
            (erp.rows(ERP_LOCATIONS), ["country", "ingest_datetime AS located_at"])
        )
    df = read_silver(CRM_CUSTOMERS)
    join_keys = {"cst_key": "cid"}
    if len(lookups) == 1 and not history:
        ((lookup_df, exprs),) = lookups
        df = lookup_join(
            df, lookup_df.selectExpr("cid", *exprs), join_keys, pass_filters=True
        )
    elif lookups:
        df = lookup_join(
            df,
            combine_latest_per_key(lookups, "cid", erp.sequence),
            join_keys,
            pass_filters=True,
        )
    return project_columns(df, CUSTOMER_COLUMNS | _CUSTOMER_EXTRA_COLUMNS, columns)


def conformed_customers(
    read_silver: SilverReader, columns: Sequence[str] = (*CUSTOMER_COLUMNS, "erp_cid")
) -> DataFrame:
    """Return the customer dimension with relaxed ERP matching; `erp_cid` holds the matched ID.

    A profile also matches on its ID without the prefix, though an exact match takes precedence.
    The ERP gender is used as a fallback when the CRM gender is unknown.
    """
    candidates_df = read_silver(ERP_CUSTOMERS).select(
        F.posexplode(F.array("cid", "cid_no")).alias("preference", "cst_key"),
        F.col("cid").alias("erp_cid"),
        "birthday",
        decode("gender", ERP_GENDERS).alias("erp_gender"),
    )
    profiles_df = first_per_key(candidates_df, ["cst_key"], ["preference", "erp_cid"])
    customers_df = read_silver(CRM_CUSTOMERS).withColumn(
        "cst_gndr", F.nullif("cst_gndr", F.lit(OTHER))
    )
    df = lookup_join(customers_df, profiles_df, ["cst_key"])
    if "country" in columns:
        df = lookup_join(
            df, read_silver(ERP_LOCATIONS).select("cid", "country"), {"cst_key": "cid"}
        )
    return project_columns(df, CUSTOMER_COLUMNS, columns)


def dim_products(
    read_silver: SilverReader, columns: Sequence[str] = tuple(PRODUCT_COLUMNS)
) -> DataFrame:
    """Return one row per product whose latest record has no end date, with its ERP category."""
    df = read_silver(CRM_PRODUCTS).filter("prd_end_dt IS NULL")
    if _CATEGORY_COLUMNS.intersection(columns):
        categories_df = read_silver(ERP_CATEGORIES).selectExpr(
            *ERP_CATEGORIES.attributes
        )
        df = lookup_join(df, categories_df, {"prod_cat_sk": "id"})
    return project_columns(df, PRODUCT_COLUMNS, columns)


def facts_sales(
    read_silver: SilverReader,
    columns: Sequence[str] = tuple(FACT_COLUMNS),
    customer: Sequence[str] = (),
    product: Sequence[str] = (),
    history: FeedHistory | None = None,
) -> DataFrame:
    """Return one row per order, appending any `customer` and `product` dimension columns.

    `customer_key` is null if the customer is unknown. `product_key` keeps its source value.
    `columns` may also include `order_year` and `order_month`.
    """
    df = read_silver(CRM_SALES)
    if customer or "customer_key" in columns:
        if customer or not history:
            customers_df = dim_customers(
                read_silver, ["customer_id", *customer], history
            )
        else:
            # Only the distinct IDs are needed, so skip finding the latest row per customer.
            customers_df = (
                history.rows(CRM_CUSTOMERS)
                .selectExpr("cst_id AS customer_id")
                .distinct()
            )
        df = lookup_join(
            df, customers_df.selectExpr("*", "customer_id AS id"), {"sls_cust_id": "id"}
        )
    if product:
        products_df = dim_products(read_silver, ["product_key_number", *product])
        df = lookup_join(df, products_df, {"sls_prd_key": "product_key_number"})
    return project_columns(
        df, FACT_COLUMNS | _FACT_EXTRA_COLUMNS, [*columns, *customer, *product]
    )


VIEWS: dict[str, Callable[[SilverReader, FeedHistory | None], DataFrame]] = {
    "gold_dim_customers": lambda read_silver, history: dim_customers(
        read_silver, history=history
    ),
    "gold_dim_products": lambda read_silver, _: dim_products(read_silver),
    "gold_facts_sales": lambda read_silver, history: facts_sales(
        read_silver, history=history
    ),
}


def project_columns(
    df: DataFrame, column_exprs: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Select `columns`, using the SQL expression in `column_exprs` where one is defined."""
    return df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in columns)
    )
