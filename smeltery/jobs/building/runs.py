"""End-to-end warehouse runs: initial load, incremental update, full refresh and a recovery test."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.functions.columns import quoted
from smeltery.jobs.defaults import BACKLOG_FILES_PER_BATCH, RUN_DATE
from smeltery.operators.stacking import union_with_label
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES, FEEDS
from smeltery.sources.archive import land_files, read_archive, staged_files
from smeltery.sources.landing import LandingFolder
from smeltery.sources.records import RESCUED_DATA
from smeltery.streaming.ingest import ingest_files
from smeltery.tables import Batch
from smeltery.warehouse import Warehouse, open_layers


class InjectedFailure(Exception):
    """Raised to simulate a stream failure between writing a batch and checkpointing it."""


def warehouse_first_load(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Build a warehouse from the six feeds' files and return the sales fact with key attributes.

    The archived files land under `root/landing`, and `Warehouse.update` processes them through six
    bronze and six silver tables into the three gold views. The job is idempotent.
    """
    warehouse = Warehouse(spark, work_folder(spark, root), run_date)
    return _land_and_update(warehouse, data_dir, files_per_batch)


def warehouse_incremental_update(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Load new files into an existing warehouse and return the sales fact with key attributes.

    Bronze and silver are bootstrapped from the bronze tables in `data_dir` unless they already
    exist in `root`. The update then reads and merges only the new rows, which take precedence over
    all older rows.
    """
    warehouse = Warehouse(spark, work_folder(spark, root), run_date)
    warehouse.adopt(open_layers(spark, data_dir).source)
    return _land_and_update(warehouse, data_dir, files_per_batch)


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild silver and gold from all of bronze, and report each published column's completeness.

    Returns one row per dataset and column, computed from the published data: the dataset's
    `row_count` and the column's non-null count, `filled_count`.
    """
    bronze = open_layers(spark, data_dir).source
    warehouse = Warehouse(spark, work_folder(spark, root), run_date, bronze)
    warehouse.refresh()
    published = {
        f"silver_{feed.name}": warehouse.silver(feed).select(*feed.silver_columns)
        for feed in FEEDS
    } | {view: spark.table(view) for view in star.VIEWS}
    return union_with_label(
        "dataset", {name: _count_non_nulls(df) for name, df in published.items()}
    )


def warehouse_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_date: date = RUN_DATE,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Test failure recovery of the sales streams and return the stored row counts per file.

    Half the files land first. Ingestion completes one batch, then fails after writing the next but
    before checkpointing it, and silver consumes both. The remaining files then land and the
    streams restart. Run this on new storage to verify that no rows are lost or duplicated.
    """
    warehouse = Warehouse(spark, work_folder(spark, root), run_date)
    archive = read_archive(spark, data_dir, CRM_SALES.name)
    landing_dir = warehouse.root / "landing"
    source = LandingFolder(landing_dir / CRM_SALES.name)
    bronze = warehouse.bronze_table(CRM_SALES)

    with staged_files(archive, landing_dir) as files:
        midpoint = (len(files) + 1) // 2

        def inject_failure(batch: Batch) -> None:
            if batch.number == min(1, midpoint - 1):
                raise InjectedFailure(f"stopping after batch {batch.number} as a drill")

        for file in files[:midpoint]:
            file.land()
        with suppress(InjectedFailure):
            initial_batch_size = min(files_per_batch, max(midpoint // 2, 1))
            ingest_files(
                source,
                bronze,
                CRM_SALES.schema,
                initial_batch_size,
                after_write=inject_failure,
            )
        warehouse.refine(CRM_SALES)

        for file in files[midpoint:]:
            file.land()
        warehouse.ingest(CRM_SALES, landing_dir, files_per_batch)
        warehouse.refine(CRM_SALES)

    bronze_aggs = F.count("*").alias("bronze_rows"), F.count(RESCUED_DATA).alias(
        "rescued_rows"
    )
    silver_aggs = F.count("*").alias("silver_rows"), F.sum("sls_quantity").alias(
        "silver_quantity"
    )
    return (
        archive.select("file_name")
        .distinct()
        .join(bronze.read().groupBy("file_name").agg(*bronze_aggs), "file_name", "left")
        .join(
            warehouse.silver(CRM_SALES).groupBy("file_name").agg(*silver_aggs),
            "file_name",
            "left",
        )
        .fillna(0)
    )


def _land_and_update(
    warehouse: Warehouse, data_dir: str, files_per_batch: int
) -> DataFrame:
    landing_dir = warehouse.root / "landing"
    land_files(read_archive(warehouse.spark, data_dir), landing_dir)
    warehouse.update(landing_dir, files_per_batch)
    return star.facts_sales(
        warehouse.silver,
        customer=["last_name", "country", "birth_date"],
        product=["product_name", "category"],
    )


def _count_non_nulls(df: DataFrame) -> DataFrame:
    count_exprs = (f"count({name}) AS {name}" for name in map(quoted, df.columns))
    return (
        df.selectExpr("count(*) AS row_count", *count_exprs)
        .unpivot("row_count", None, "column_name", "filled_count")
        .select("column_name", "row_count", "filled_count")
    )
