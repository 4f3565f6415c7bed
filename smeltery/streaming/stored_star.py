"""Materialized gold tables, updated incrementally from multiple streams.

A table's streams run concurrently, each with its own checkpoint. Each one locks the gold table and
reads the latest state of the others, so the last writer sees all changes regardless of how the
streams interleave. Every table is sorted by the lookup key that the other streams use, so a small
batch reads only the Parquet pages that contain its keys.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import Location
from smeltery.functions.columns import to_comparable_struct
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import RunningAggregate, UpsertLatest
from smeltery.plans import star
from smeltery.plans.feeds import (
    CRM_CUSTOMERS,
    CRM_SALES,
    ERP_CUSTOMERS,
    ERP_LOCATIONS,
    Feed,
)
from smeltery.plans.layers import Layers
from smeltery.session import run_in_parallel
from smeltery.streaming.runner import run_available_now
from smeltery.tables import Batch, KeyedTable
from smeltery.tables.base import no_rows

StreamFactory = Callable[[Feed], DataFrame]


class StoredCustomerDimension:
    """The customer dimension plus `last_loaded_at`, updated only for the affected customers.

    Each row stores its source CRM record in a hidden `account` column, so that it can be
    recomputed when the ERP data changes.
    """

    FEEDS = (CRM_CUSTOMERS, ERP_CUSTOMERS, ERP_LOCATIONS)

    def __init__(self, layers: Layers, folder: Location):
        self.layers = layers
        order_by = ["sent_at", "revision"]
        merge_rule = UpsertLatest(
            ["customer_id"], order_by, except_columns=["account", *order_by]
        )
        sort_keys = ["customer_number", "customer_id"]
        self.table = KeyedTable(
            folder / "dimension",
            merge_rule,
            star.GOLD_PROPERTIES,
            sorted_by=sort_keys,
            defer_folds=True,
        )
        self._erp = {
            feed: layers.keyed_table(feed, folder / feed.name, sorted_by=feed.keys)
            for feed in (ERP_CUSTOMERS, ERP_LOCATIONS)
        }
        self._turn = threading.Lock()

    def follow(self, open_stream: StreamFactory) -> None:
        """Process all available data from the three bronze streams returned by `open_stream`."""

        def prepare_stream(feed: Feed) -> DataFrame:
            stream = feed.cleanse(open_stream(feed), self.layers.run_date)
            if feed is CRM_CUSTOMERS:
                sent_at = to_comparable_struct(self.layers.sequence).alias("sent_at")
                return stream.select(*feed.attributes, "ingest_datetime", sent_at)
            self._erp[feed].create(stream.schema)
            return stream

        def run_stream(feed: Feed) -> None:
            handler = (
                self._publish if feed is CRM_CUSTOMERS else partial(self._update, feed)
            )
            run_available_now(streams[feed], self.table.checkpoint(feed.name), handler)

        spark = self.layers.spark
        streams = dict(
            zip(
                self.FEEDS,
                run_in_parallel(spark, prepare_stream, self.FEEDS),
                strict=True,
            )
        )
        if not self.table.exists():
            self.table.create(
                self._describe(no_rows(spark, streams[CRM_CUSTOMERS].schema)).schema
            )
        run_in_parallel(spark, run_stream, self.FEEDS)
        run_in_parallel(spark, KeyedTable.fold_due, [self.table, *self._erp.values()])

    def read(self) -> DataFrame:
        """Return one row per customer."""
        return self.table.read()

    def _publish(self, accounts: DataFrame, batch: Batch) -> None:
        with self._turn:
            self.table.merge(self._describe(accounts), batch)

    def _update(self, feed: Feed, batch_df: DataFrame, batch: Batch) -> None:
        self._erp[feed].merge(batch_df, batch)
        changed_keys = batch_df.selectExpr("cid AS customer_number")
        with self._turn:
            # Superseded rows may be recomputed too, but they still rank below the latest version.
            existing_df = self.table.read_near(changed_keys)
            affected_df = lookup_join(
                existing_df, changed_keys.distinct(), ["customer_number"], "left_semi"
            )
            self.table.merge(
                self._describe(affected_df.select("account.*", "sent_at"), batch_df),
                batch,
            )

    def _describe(
        self, accounts: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Build dimension rows for `accounts`. If given, `keys` needs a `cid` for every account."""
        keys = accounts.selectExpr("cst_key AS cid") if keys is None else keys
        erp = star.FeedHistory(
            lambda feed: self._erp[feed].read_near(keys), self.layers.sequence
        )
        crm_df = accounts.withColumn(
            "account", F.struct(*accounts.drop("sent_at").columns)
        )
        columns = [*star.CUSTOMER_COLUMNS, "last_loaded_at", "account", "sent_at"]
        dimension_df = star.dim_customers(lambda _: crm_df, columns, history=erp)
        return dimension_df.withColumn("revision", F.lit(self.table.version))


class StoredSalesFact:
    """The sales fact table. Orders are written immediately and updated for late-arriving customers."""

    def __init__(self, layers: Layers, folder: Location):
        self.layers = layers
        # Break ties between versions of the same sales row by the earliest customer `known_at`.
        merge_rule = UpsertLatest(
            [CRM_SALES.key], [*layers.sequence, -F.unix_micros("known_at")]
        )
        sort_keys = ["waits_for", CRM_SALES.key]
        self.table = KeyedTable(
            folder / "fact",
            merge_rule,
            star.GOLD_PROPERTIES,
            sorted_by=sort_keys,
            defer_folds=True,
        )
        first_seen = RunningAggregate(["cst_id"], {"known_at": F.min})
        self._customers = KeyedTable(
            folder / "known_customers", first_seen, sorted_by=["cst_id"]
        )
        self._turn = threading.Lock()

    def follow(self, open_stream: StreamFactory) -> None:
        """Process available data in the sales and customer bronze streams from `open_stream`."""
        spark = self.layers.spark
        sales, customers = run_in_parallel(
            spark,
            lambda feed: feed.cleanse(open_stream(feed), self.layers.run_date),
            [CRM_SALES, CRM_CUSTOMERS],
        )
        customers = customers.selectExpr("cst_id", "ingest_datetime AS known_at")
        self._customers.create(customers.schema)
        if not self.table.exists():
            self.table.create(self._resolve(no_rows(spark, sales.schema)).schema)
        streams = [
            (sales, self.table.checkpoint("sales"), self._publish_orders),
            (customers, self.table.checkpoint("customers"), self._repair_orders),
        ]
        run_in_parallel(spark, lambda stream: run_available_now(*stream), streams)
        run_in_parallel(spark, KeyedTable.fold_due, [self.table, self._customers])

    def read(self) -> DataFrame:
        """Return the fact columns plus a `status` of `direct`, `repaired` or `unresolved`."""
        known_at = F.col("known_at")
        status = (
            F.when(known_at.isNull(), "unresolved")
            .when(known_at > F.col("ingest_datetime"), "repaired")
            .otherwise("direct")
        )
        customer_id = F.when(known_at.isNotNull(), F.col("sls_cust_id"))
        orders = self.table.read().withColumns(
            {"customer_id": customer_id, "status": status}
        )
        return star.project_columns(
            orders, star.FACT_COLUMNS, [*star.FACT_COLUMNS, "status"]
        )

    def _resolve(self, sales: DataFrame) -> DataFrame:
        candidates_df = self._customers.read_near(
            sales.selectExpr("sls_cust_id AS cst_id")
        )
        customers = self._customers.rule.combine(candidates_df)
        return _with_pending_customer(
            lookup_join(sales, customers, {"sls_cust_id": "cst_id"})
        )

    def _publish_orders(self, batch_df: DataFrame, batch: Batch) -> None:
        with self._turn:
            self.table.merge(self._resolve(batch_df), batch)

    def _repair_orders(self, batch_df: DataFrame, batch: Batch) -> None:
        self._customers.merge(batch_df, batch)
        customers = self._customers.rule.apply(batch_df).toDF("waits_for", "arrived_at")
        with self._turn:
            # Skip deduplication to avoid a shuffle. A repaired superseded row stays superseded.
            orders = lookup_join(
                self.table.read_near(customers), customers, ["waits_for"], "inner"
            )
            stale_df = orders.filter("known_at IS NULL OR arrived_at < known_at")
            repaired_df = stale_df.drop("known_at").withColumnRenamed(
                "arrived_at", "known_at"
            )
            self.table.merge(_with_pending_customer(repaired_df), batch)


def _with_pending_customer(orders: DataFrame) -> DataFrame:
    """Set `waits_for` to the customer ID whose rows may still update an order; null if `direct`."""
    pending_customer_id = F.expr("IF(known_at <= ingest_datetime, NULL, sls_cust_id)")
    return orders.withColumn("waits_for", pending_customer_id)
