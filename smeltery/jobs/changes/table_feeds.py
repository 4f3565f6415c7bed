"""Multi-table change data feeds for the ERP silver tables and all bronze tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.functions.times import is_before, utc_month
from smeltery.jobs.defaults import CUTOFF_DATE, RUN_DATE
from smeltery.operators.changes import compute_changes_by_load
from smeltery.operators.stacking import union_with_label
from smeltery.plans.feeds import CRM_PRODUCTS, ERP_FEEDS, FEEDS, Feed
from smeltery.plans.layers import SILVER_PROPERTIES
from smeltery.session import run_in_parallel
from smeltery.sources.bronze import LOAD_ORDER, BronzeTables
from smeltery.streaming.flows import copy_changes
from smeltery.tables import AppendTable, SnapshotTable
from smeltery.tables.append import CHANGE_FEED_PROPERTIES
from smeltery.warehouse import open_layers


def change_feed_erp(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write and return the inserts and updates that each load makes to the ERP silver tables.

    `key_value` is the key in `table_name`, and the other tables' columns are null. An update emits
    two rows, both tagged with the load that caused it. A load that changes no cleansed value emits
    no rows.
    """
    layers = open_layers(spark, data_dir, run_date)

    def compute_feed_changes(feed: Feed) -> DataFrame:
        cleansed_df = layers.cleansed(feed)
        changes = compute_changes_by_load(
            cleansed_df, feed.keys, feed.attributes, LOAD_ORDER, ["line_no"]
        )
        return changes.withColumnRenamed(feed.key, "key_value")

    changes = union_with_label(
        "table_name", {feed.name: compute_feed_changes(feed) for feed in ERP_FEEDS}
    )
    metadata_columns = ("change_type", "file_name", "ingest_datetime")
    table = SnapshotTable(work_folder(spark, root) / "erp_changes", SILVER_PROPERTIES)
    return table.replace(
        changes.select(*changes.drop(*metadata_columns).columns, *metadata_columns)
    ).read()


def change_feed_bronze(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    keep_from: date = date(2025, 4, 1),
    purge_on: date = CUTOFF_DATE,
) -> DataFrame:
    """Return every bronze insert and delete, as seen by a consumer that stops and resumes.

    Each table under `root/bronze` receives three changes: (1) append rows ingested before
    `purge_on`, (2) delete rows ingested before `keep_from`, (3) append the remaining rows. The
    consumer runs after the first and last changes and writes full rows under `root/received`; their
    raw keys are returned.
    """
    layers = open_layers(spark, data_dir)
    work_dir = work_folder(spark, root)
    bronze = BronzeTables(work_dir / "bronze", CHANGE_FEED_PROPERTIES)
    before_purge = is_before("ingest_datetime", purge_on)
    month_segment = F.concat(F.lit("month-"), utc_month("ingest_datetime"))

    def apply_and_consume_changes(feed: Feed) -> DataFrame:
        source_df = layers.bronze(feed)
        sink = AppendTable(work_dir / "received" / feed.name)
        table = bronze.table(feed).create(source_df.schema)
        if table.last_change < 1:
            table.append_in_segments(source_df.filter(before_purge), month_segment)
        copy_changes(table, sink)
        if table.last_change < 2:
            table.delete(is_before("ingest_datetime", keep_from))
        table.append(source_df.filter(~before_purge), f"from-{purge_on}")
        copy_changes(table, AppendTable(sink.location))

        raw_key = "prd_key" if feed is CRM_PRODUCTS else feed.key
        return sink.read().selectExpr(
            *("change_no", "change_type", f"string({raw_key}) AS key_value"),
            *("file_name", "line_no", "ingest_datetime"),
        )

    feed_names = [feed.name for feed in FEEDS]
    return union_with_label(
        "table_name",
        dict(
            zip(
                feed_names,
                run_in_parallel(spark, apply_and_consume_changes, FEEDS),
                strict=True,
            )
        ),
    )
