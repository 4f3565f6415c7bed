"""Tables updated in micro-batches. With the same `root`, a job resumes where it stopped."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions.columns import ColumnOrName
from smeltery.functions.times import utc_day
from smeltery.jobs.defaults import RUN_DATE
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import RunningAggregate
from smeltery.operators.stacking import union_with_label
from smeltery.plans import star
from smeltery.plans.feeds import CRM_FEEDS, CRM_SALES, Feed
from smeltery.session import run_in_parallel
from smeltery.streaming.flows import append_stream, append_deduplicated, upsert_stream
from smeltery.streaming.pacing import stream_in_batches
from smeltery.streaming.stored_star import StoredCustomerDimension, StoredSalesFact
from smeltery.streaming.totals import DailyTotals
from smeltery.tables import AppendTable, KeyedTable
from smeltery.tables.append import DELIVERY
from smeltery.warehouse import open_layers

#: Number of micro-batches to split a backlog into, so that no stream blocks the others for long.
CATCH_UP_BATCHES = 3

_DAILY_HEALTH_RULE = RunningAggregate(
    keys=["table_name", "load_date"],
    measures={
        "row_count": F.sum,
        "dropped_rows": F.sum,
        "passed_rows": F.sum,
        "warned_rows": F.sum,
        "last_loaded_at": F.max,
    },
)


def stream_sales_enriched(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append every cleansed sales line, enriched with customer and product attributes.

    The table is append-only, so duplicates and superseded lines are kept. The dimensions are
    computed once at the start and remain static during the run.
    """
    layers = open_layers(spark, data_dir)
    product_columns = ["product_name", "product_line", "category"]
    customer_dim = star.dim_customers(layers.silver, ["customer_id", "country"])
    dimensions = [
        customer_dim.selectExpr(
            "customer_id", "customer_id AS customer_key", "country"
        ),
        star.dim_products(layers.silver, ["product_key_number", *product_columns]),
    ]
    customers, products = run_in_parallel(spark, materialize, dimensions)

    def enrich(lines: DataFrame) -> DataFrame:
        lines = lookup_join(lines, customers, {"sls_cust_id": "customer_id"})
        return lookup_join(lines, products, {"sls_prd_key": "product_key_number"})

    sales = CRM_SALES.cleanse(layers.source.traced_stream(CRM_SALES), layers.run_date)
    sales = _select_with_delivery_columns(
        sales, *CRM_SALES.attributes, "file_name", "line_no", "ingest_datetime"
    )
    table = AppendTable(
        work_folder(spark, root) / "enriched_sales", star.GOLD_PROPERTIES
    )
    append_stream(sales.drop("sls_ship_dt", "sls_due_dt", "sls_price"), table, enrich)
    return table.read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 1
) -> DataFrame:
    """Incrementally aggregate orders, units and revenue by order date, retracting superseded rows.

    Each order counts once, using its latest version, however late that arrives. Dates with no
    orders left after corrections are omitted.
    """
    layers = open_layers(spark, data_dir)
    folder = work_folder(spark, root) / "daily_revenue"
    orders = layers.keyed_table(CRM_SALES, folder / "orders", sorted_by=CRM_SALES.keys)
    totals = DailyTotals(orders, folder / "totals")
    sales = stream_in_batches(layers.source, CRM_SALES, batches, folder / "input")
    unused_columns = (
        "sls_prd_key",
        "sls_cust_id",
        "sls_ship_dt",
        "sls_due_dt",
        "sls_price",
    )
    totals.follow(CRM_SALES.cleanse(sales, layers.run_date).drop(*unused_columns))
    return totals.read()


def stream_dim_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Incrementally update a stored customer dimension when any of its three feeds changes.

    The rows match `gold_dim_customers`, plus `last_loaded_at`: the latest load time across the
    customer's own row and its matching ERP rows.
    """
    layers = open_layers(spark, data_dir, run_date)
    folder = work_folder(spark, root) / "customer_dimension"
    dimension = StoredCustomerDimension(layers, folder)
    dimension.follow(
        lambda feed: stream_in_batches(layers.source, feed, batches, folder / "input")
    )
    return dimension.read()


def stream_facts_late_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = CATCH_UP_BATCHES,
) -> DataFrame:
    """Incrementally update a stored sales fact table, backfilling late-arriving customers.

    The rows match `gold_facts_sales`, plus `status`: `direct` if the customer was loaded no
    later than the order, `repaired` if afterwards, and `unresolved` if never.
    """
    layers = open_layers(spark, data_dir)
    folder = work_folder(spark, root) / "sales_fact"
    fact = StoredSalesFact(layers, folder)
    fact.follow(
        lambda feed: stream_in_batches(layers.source, feed, batches, folder / "input")
    )
    return fact.read()


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the raw sales stream, appending each distinct record once.

    File, line and load time are ignored; a change to any other column counts as a new record.
    """
    records = open_layers(spark, data_dir).bronze_stream(CRM_SALES)
    folder = work_folder(spark, root) / "distinct_sales"
    table = AppendTable(folder, sorted_by=CRM_SALES.attributes)
    append_deduplicated(records.select(*CRM_SALES.attributes), table)
    return table.read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain daily data quality counts for each CRM feed: dropped, passed and warned rows.

    Rows are grouped by UTC load date. There is no watermark, so late data is always counted.
    """
    layers = open_layers(spark, data_dir)

    def build_metrics(feed: Feed) -> DataFrame:
        is_usable = F.col("usable")
        meets_expectations = feed.meets_expectations
        return _select_with_delivery_columns(
            feed.conform_all(layers.source.traced_stream(feed), layers.run_date),
            utc_day("ingest_datetime").alias("load_date"),
            F.lit(1).alias("row_count"),
            (~is_usable).cast("int").alias("dropped_rows"),
            (is_usable & meets_expectations).cast("int").alias("passed_rows"),
            (is_usable & ~meets_expectations).cast("int").alias("warned_rows"),
            F.col("ingest_datetime").alias("last_loaded_at"),
        )

    table = KeyedTable(work_folder(spark, root) / "feed_health", _DAILY_HEALTH_RULE)
    upsert_stream(
        union_with_label(
            "table_name", {feed.name: build_metrics(feed) for feed in CRM_FEEDS}
        ),
        table,
    )
    return table.read()


def _select_with_delivery_columns(
    stream: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Select `columns` and, if present, `DELIVERY`, which identifies rows redelivered by bronze."""
    return stream.select(
        *columns, *(name for name in stream.columns if name == DELIVERY)
    )
