"""Bronze table maintenance: schema evolution and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import work_folder
from smeltery.functions.measures import total
from smeltery.functions.times import is_before, utc_month
from smeltery.jobs.defaults import BACKLOG_FILES_PER_BATCH, CUTOFF_DATE, RUN_DATE
from smeltery.jobs.ingestion.loads import load_feed
from smeltery.operators.stacking import union_all
from smeltery.plans.feeds import CRM_SALES
from smeltery.sources.bronze import ORDERING_COLUMNS, bronze_schema
from smeltery.streaming.ingest import promote_column
from smeltery.tables import AppendTable
from smeltery.warehouse import Warehouse, open_layers


def ingest_promote_rescued_column(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    column: str = "sls_channel",
    sql_type: str = "string",
) -> DataFrame:
    """Load the sales files, then promote a rescued field to a table column.

    The column is backfilled from `_rescued_data`, and the promoted entries are removed from it. The
    result is the same as loading the files with the evolved schema from the start.
    """
    table = load_feed(spark, data_dir, CRM_SALES, root, BACKLOG_FILES_PER_BATCH)
    promote_column(table, column, sql_type)
    return table.read().drop("ingest_datetime", *ORDERING_COLUMNS)


def bronze_retention_purge(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    keep_from: date = date(2025, 4, 1),
    purge_on: date = CUTOFF_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Purge expired bronze sales between runs of the silver stream, and report row counts by month.

    The sales loaded before `purge_on` are stored and streamed into silver. Those loaded before
    `keep_from` are then deleted from that stored copy, the remaining sales are appended and the
    stream resumes. The deletes do not propagate to silver.
    """
    sales = open_layers(spark, data_dir).bronze(CRM_SALES)
    warehouse = Warehouse(spark, work_folder(spark, root), run_date)
    bronze = warehouse.bronze_table(CRM_SALES).create(bronze_schema(CRM_SALES.schema))
    purge_log = AppendTable(warehouse.root / "purge_log")
    is_before_purge = is_before("ingest_datetime", purge_on)
    is_expired = is_before("ingest_datetime", keep_from)

    # With a segment per month, the purge drops whole folders and rewrites one month at most.
    month_segment = F.concat(F.lit("month-"), utc_month("ingest_datetime"))
    bronze.append_in_segments(sales.filter(is_before_purge), month_segment)
    warehouse.refine(CRM_SALES)

    purged_counts = _count_rows_by_month(
        bronze.read().filter(is_expired), "purged_rows"
    )
    purge_log.append(purged_counts, f"before-{keep_from}")
    bronze.delete(is_expired)
    bronze.append(sales.filter(~is_before_purge), f"from-{purge_on}")
    warehouse.refine(CRM_SALES)

    counts = union_all(
        [
            purge_log.read(),
            _count_rows_by_month(bronze.read(), "bronze_rows"),
            _count_rows_by_month(warehouse.silver(CRM_SALES), "silver_rows"),
        ]
    )
    sums = (total(name).alias(name) for name in counts.drop("load_month").columns)
    return counts.groupBy("load_month").agg(*sums)


def _count_rows_by_month(df: DataFrame, count_column: str) -> DataFrame:
    month = utc_month("ingest_datetime").alias("load_month")
    return df.groupBy(month).agg(F.count("*").alias(count_column))
