"""Delete rows from a persisted warehouse: roll back bad loads and erase personal data (PII)."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import materialize, work_folder
from smeltery.functions.cleansing import normalize_identifier, strip_prefix
from smeltery.functions.columns import any_of
from smeltery.functions.measures import total
from smeltery.functions.times import is_before
from smeltery.jobs.defaults import CUTOFF_DATE, RUN_DATE
from smeltery.operators.joins import lookup_join
from smeltery.operators.stacking import union_with_label, union_all
from smeltery.plans.feeds import (
    CRM_CUSTOMERS,
    CRM_SALES,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    ERP_PREFIX_LENGTH,
    FEEDS,
    Feed,
)
from smeltery.session import run_in_parallel
from smeltery.sources.bronze import LOAD_ORDER
from smeltery.tables import AppendTable
from smeltery.warehouse import Warehouse, open_layers

PII_FEEDS = (CRM_CUSTOMERS, ERP_CUSTOMERS, ERP_LOCATIONS)


def warehouse_withdraw_loads(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: date = date(2025, 6, 1),
    until: date = CUTOFF_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Roll back the loads in a date range and return the affected silver keys.

    The warehouse is bootstrapped from `data_dir` unless its tables already exist in `root`. `since`
    is inclusive and `until` is exclusive. Each key is either `restored` to its highest-ranked
    remaining row, whose file and ingest time are returned, or `removed`. Later loads stay applied.
    """
    warehouse = Warehouse(spark, work_folder(spark, root), run_date)
    warehouse.adopt(open_layers(spark, data_dir).source)
    is_bad_load = is_before("ingest_datetime", until) & ~is_before(
        "ingest_datetime", since
    )

    def get_silver_keys(condition: Column) -> DataFrame:
        def get_feed_keys(feed: Feed) -> DataFrame:
            key_value = F.col(feed.key).cast("string").alias("key_value")
            return (
                warehouse.silver(feed).filter(condition).select(key_value, *LOAD_ORDER)
            )

        return union_with_label(
            "table_name", {feed.name: get_feed_keys(feed) for feed in FEEDS}
        )

    # Log the keys before deleting so that a rerun can still report what the first run did.
    audit_log = AppendTable(warehouse.root / "withdrawal_log")
    period = f"{since}-to-{until}"
    affected_keys = get_silver_keys(is_bad_load).selectExpr(
        "table_name", "key_value", "file_name AS withdrawn_file"
    )
    audit_log.append(affected_keys.withColumn("period", F.lit(period)), period)
    run_in_parallel(spark, lambda feed: warehouse.withdraw(feed, is_bad_load), FEEDS)
    warehouse.publish()

    affected_keys = audit_log.read().filter(F.col("period") == period)
    return lookup_join(
        affected_keys,
        get_silver_keys(~is_bad_load),
        ["table_name", "key_value"],
        nulls_match=True,
    ).selectExpr(
        "table_name",
        "key_value",
        "IF(file_name IS NULL, 'removed', 'restored') AS action",
        "withdrawn_file",
        "file_name",
        "ingest_datetime",
    )


def warehouse_erase_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    inactive_since: date = date(2021, 2, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Erase customers whose last order predates `inactive_since`, and return row counts per load.

    The three PII tables are bootstrapped unless they already exist in `root`. Rows are deleted by
    customer id, and by any normalized customer number that only ever belonged to erased customers.
    Orders are retained. Older table versions written by this run are vacuumed. Directories from
    earlier runs are never deleted; a warning lists those that still need to be removed.
    """
    layers = open_layers(spark, data_dir)
    warehouse = Warehouse(spark, work_folder(spark, root), run_date, feeds=PII_FEEDS)
    warehouse.adopt(layers.source)

    orders_by_customer = layers.silver(CRM_SALES).groupBy(
        F.col("sls_cust_id").alias("cst_id")
    )
    inactive_customers = orders_by_customer.agg(
        F.max("sls_order_dt").alias("last")
    ).filter(F.col("last") < inactive_since)
    customers = warehouse.silver(CRM_CUSTOMERS).select("cst_id")
    ids_to_erase = materialize(
        customers.join(inactive_customers, "cst_id", "left_semi")
    )
    audit_log = AppendTable(warehouse.root / "erasure_log")
    audit_log.create(_count_rows_per_load("erased_rows", warehouse.bronze).schema)
    if not ids_to_erase.isEmpty():
        _erase_customers(
            warehouse,
            _ErasureScope(ids_to_erase, warehouse.bronze(CRM_CUSTOMERS)),
            audit_log,
        )
    if remaining_paths := warehouse.vacuum():
        warnings.warn(
            f"erased rows may remain until these are removed: {remaining_paths}",
            stacklevel=2,
        )

    counts = [
        audit_log.read(),
        _count_rows_per_load("bronze_rows", warehouse.bronze),
        _count_rows_per_load("silver_rows", warehouse.silver),
    ]
    sum_exprs = (
        total(name).alias(name)
        for name in ("erased_rows", "bronze_rows", "silver_rows")
    )
    return union_all(counts).groupBy("table_name", *LOAD_ORDER).agg(*sum_exprs)


def _erase_customers(
    warehouse: Warehouse, scope: _ErasureScope, audit_log: AppendTable
) -> None:
    def get_rows_to_erase(feed: Feed) -> DataFrame:
        return scope.mark(feed, warehouse.bronze(feed)).filter("_erased")

    def erase(feed: Feed) -> None:
        warehouse.withdraw(feed, F.col("_erased"), partial(scope.mark, feed))

    # Erase the CRM last: a retry needs it to find the customers and detect the existing log entry.
    version = warehouse.silver_table(CRM_CUSTOMERS).describe()
    audit_log.append(
        _count_rows_per_load("erased_rows", get_rows_to_erase), max(version.parts)
    )
    run_in_parallel(warehouse.spark, erase, [ERP_CUSTOMERS, ERP_LOCATIONS])
    erase(CRM_CUSTOMERS)


def _count_rows_per_load(
    count_column: str, read_feed: Callable[[Feed], DataFrame]
) -> DataFrame:
    loads = union_with_label(
        "table_name",
        {feed.name: read_feed(feed).select(*LOAD_ORDER) for feed in PII_FEEDS},
    )
    return loads.groupBy(*loads.columns).agg(F.count("*").alias(count_column))


class _ErasureScope:
    """The customer `ids` to erase, and the customer numbers that only ever belonged to them."""

    def __init__(self, ids: DataFrame, accounts: DataFrame):
        self._ids = ids
        id_number_pairs = accounts.select(
            "cst_id", normalize_identifier("cst_key").alias("number")
        ).dropna()
        ids_by_number = _flag_erased_rows(
            id_number_pairs, [(F.col("cst_id"), ids)]
        ).groupBy("number")
        exclusive_numbers = ids_by_number.agg(
            F.bool_and("_erased").alias("exclusive")
        ).filter("exclusive")
        self._numbers = materialize(exclusive_numbers.select("number"))

    def mark(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Add the `_erased` flag to a feed's bronze or silver rows."""
        if feed is CRM_CUSTOMERS:
            lookups = [
                (F.col("cst_id"), self._ids),
                (normalize_identifier("cst_key"), self._numbers),
            ]
        else:
            number = normalize_identifier("cid")
            unprefixed = strip_prefix(number, ERP_PREFIX_LENGTH)
            lookups = [(number, self._numbers), (unprefixed, self._numbers)]
        return _flag_erased_rows(df, lookups)


def _flag_erased_rows(
    df: DataFrame, lookups: list[tuple[Column, DataFrame]]
) -> DataFrame:
    """Add `_erased`, which is true if any join key is found in its single-column lookup table."""
    flags = [f"_listed_{i}" for i in range(len(lookups))]
    for flag, (join_key, lookup_df) in zip(flags, lookups):
        lookup_df = lookup_df.toDF("_value").withColumn(flag, F.lit(True))
        df = lookup_join(df.withColumn("_value", join_key), lookup_df, ["_value"])
    return df.withColumn("_erased", any_of(map(F.isnotnull, flags))).drop(
        "_value", *flags
    )
