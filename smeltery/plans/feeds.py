"""Schemas, keys, cleansing rules and data quality expectations for the six source feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from smeltery.functions import cleansing
from smeltery.functions.columns import all_of, all_not_null
from smeltery.operators.expectations import Expectation

# Mappings from source system codes to the labels published in the warehouse.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"M": "Male", "F": "Female"}
PRODUCT_LINES = {"R": "Road Bike", "S": "Savy Bike", "M": "Mountain Bike"}
COUNTRIES = {"US": "United States", "USA": "United States", "DE": "Germany"}
OTHER = "Other"

# The earliest dates that the business considers plausible.
MIN_BIRTH_DATE = date(1924, 1, 1)
MIN_PRODUCT_START_DATE = date(2002, 1, 1)
MIN_ORDER_DATE = date(2013, 1, 1)
MIN_CUSTOMER_CREATE_DATE = date(2025, 1, 1)

# Layout of compound identifiers: `<category>-<product>` and `<prefix><customer number>`.
CATEGORY_LENGTH = 5
ERP_PREFIX_LENGTH = 3

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_AMOUNT_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")
PROCESSED_AT = "silver_processed_timestamp"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE, _DATE = DoubleType(), DateType()


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source system extract.

    `schema` describes the raw columns and `attributes` lists the column names in silver. Rows with
    a null in a `required` column are dropped, and `conform` standardizes the rest. Silver is
    deduplicated on `key` (single or composite), keeping the row with the greatest `sequence_by`
    values and breaking ties by latest arrival.
    """

    name: str
    description: str
    schema: StructType
    key: str | tuple[str, ...]
    attributes: Sequence[str]
    conform: Callable[[DataFrame, date], DataFrame]
    required: Sequence[str] = ()
    expectations: Sequence[Expectation] = ()
    stamps_run_date: bool = False
    sequence_by: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [self.key] if isinstance(self.key, str) else list(self.key)

    @property
    def meets_expectations(self) -> Column:
        """Whether a cleansed row passes every expectation; never null."""
        return all_of(expectation.passes for expectation in self.expectations)

    @property
    def silver_columns(self) -> list[str]:
        """Column names exposed by the silver table."""
        audit_cols = (
            ["dwd_date", PROCESSED_AT] if self.stamps_run_date else [PROCESSED_AT]
        )
        return [*self.attributes, "file_name", "ingest_datetime", *audit_cols]

    def cleanse(self, bronze_df: DataFrame, run_date: date) -> DataFrame:
        """Drop rows missing required values, conform the rest and add audit columns.

        Other columns pass through unchanged. Supports batch and streaming DataFrames.
        """
        audit_cols = {"dwd_date": F.lit(run_date)} if self.stamps_run_date else {}
        audit_cols[PROCESSED_AT] = F.current_timestamp()
        return self.conform(
            bronze_df.filter(all_not_null(self.required)), run_date
        ).withColumns(audit_cols)

    def conform_all(self, bronze_df: DataFrame, run_date: date) -> DataFrame:
        """Conform all rows, adding a `usable` flag for those that `cleanse` would keep."""
        return self.conform(
            bronze_df.withColumn("usable", all_not_null(self.required)), run_date
        )


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _min_date_expectations(column: str, min_date: date) -> list[Expectation]:
    return [Expectation("valid_date", f"{column} >= DATE'{min_date}'")]


def _conform_customers(rows: DataFrame, _run_date: date) -> DataFrame:
    trimmed_names = {name: F.trim(name) for name in ("cst_firstname", "cst_lastname")}
    code_maps = {"cst_marital_status": MARITAL_STATUSES, "cst_gndr": GENDERS}
    labels = {
        name: cleansing.decode(name, code_maps[name], OTHER) for name in code_maps
    }
    return rows.withColumns(trimmed_names | labels)


def _conform_products(rows: DataFrame, _run_date: date) -> DataFrame:
    category = F.left("prd_key", F.lit(CATEGORY_LENGTH))
    return rows.withColumns(
        {
            "prd_cost": F.zeroifnull("prd_cost"),
            "prd_line": cleansing.decode("prd_line", PRODUCT_LINES, OTHER),
            "prd_sk": cleansing.strip_prefix("prd_key", CATEGORY_LENGTH + 1),
            "prod_cat_sk": cleansing.replace_text(category, "-", "_"),
        }
    )


def _conform_sales(rows: DataFrame, _run_date: date) -> DataFrame:
    return rows.withColumns(
        {name: cleansing.parse_date_key(name) for name in SALES_DATE_COLUMNS}
    )


def _conform_profiles(rows: DataFrame, run_date: date) -> DataFrame:
    return rows.withColumnsRenamed({"bdate": "birthday", "gen": "gender"}).withColumns(
        {
            "birthday": cleansing.null_if_out_of_range(
                "birthday", MIN_BIRTH_DATE, run_date
            ),
            "cid_no": cleansing.strip_prefix("cid", ERP_PREFIX_LENGTH),
        }
    )


def _conform_locations(rows: DataFrame, _run_date: date) -> DataFrame:
    return rows.withColumnRenamed("cntry", "country").withColumns(
        {
            "cid": cleansing.replace_text("cid", "-"),
            "country": cleansing.expand_abbreviation(
                "country", COUNTRIES, if_null=OTHER
            ),
        }
    )


def _conform_categories(rows: DataFrame, _run_date: date) -> DataFrame:
    return rows.withColumnsRenamed(
        {"cat": "category", "subcat": "sub_category", "maintenance": "Maintenance"}
    )


_CUSTOMER_SCHEMA = _schema(
    cst_id=_LONG,
    cst_key=_TEXT,
    cst_firstname=_TEXT,
    cst_lastname=_TEXT,
    cst_marital_status=_TEXT,
    cst_gndr=_TEXT,
    cst_create_date=_DATE,
)
CRM_CUSTOMERS = Feed(
    name="crm_customers",
    description="Customer accounts from the CRM",
    schema=_CUSTOMER_SCHEMA,
    key="cst_id",
    attributes=_CUSTOMER_SCHEMA.fieldNames(),
    conform=_conform_customers,
    required=["cst_id", "cst_create_date"],
    expectations=_min_date_expectations("cst_create_date", MIN_CUSTOMER_CREATE_DATE),
    stamps_run_date=True,
)

_PRODUCT_SCHEMA = _schema(
    prd_id=_LONG,
    prd_key=_TEXT,
    prd_nm=_TEXT,
    prd_cost=_INT,
    prd_line=_TEXT,
    prd_start_dt=_DATE,
    prd_end_dt=_DATE,
)
CRM_PRODUCTS = Feed(
    name="crm_products",
    description="Product versions from the CRM",
    schema=_PRODUCT_SCHEMA,
    key="prd_sk",
    attributes=[*_PRODUCT_SCHEMA.fieldNames(), "prd_sk", "prod_cat_sk"],
    conform=_conform_products,
    required=["prd_start_dt"],
    expectations=_min_date_expectations("prd_start_dt", MIN_PRODUCT_START_DATE),
    stamps_run_date=True,
)

_SALES_SCHEMA = _schema(
    sls_ord_num=_TEXT,
    sls_prd_key=_TEXT,
    sls_cust_id=_LONG,
    sls_order_dt=_INT,
    sls_ship_dt=_INT,
    sls_due_dt=_INT,
    sls_sales=_DOUBLE,
    sls_quantity=_INT,
    sls_price=_DOUBLE,
)
CRM_SALES = Feed(
    name="crm_sales",
    description="Order lines from the CRM",
    schema=_SALES_SCHEMA,
    key="sls_ord_num",
    attributes=_SALES_SCHEMA.fieldNames(),
    conform=_conform_sales,
    required=["sls_order_dt"],
    expectations=_min_date_expectations("sls_order_dt", MIN_ORDER_DATE),
    stamps_run_date=True,
)

ERP_CUSTOMERS = Feed(
    name="erp_customers",
    description="Birth dates and genders from the ERP",
    schema=_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    key="cid",
    attributes=["cid", "gender", "birthday", "cid_no"],
    conform=_conform_profiles,
)

ERP_LOCATIONS = Feed(
    name="erp_locations",
    description="Customer countries from the ERP",
    schema=_schema(cid=_TEXT, cntry=_TEXT),
    key="cid",
    attributes=["cid", "country"],
    conform=_conform_locations,
)

ERP_CATEGORIES = Feed(
    name="erp_categories",
    description="Product categories from the ERP",
    schema=_schema(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
    key="id",
    attributes=["id", "category", "sub_category", "Maintenance"],
    conform=_conform_categories,
)

CRM_FEEDS = (CRM_CUSTOMERS, CRM_PRODUCTS, CRM_SALES)
ERP_FEEDS = (ERP_CUSTOMERS, ERP_LOCATIONS, ERP_CATEGORIES)
FEEDS = (*CRM_FEEDS, *ERP_FEEDS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
