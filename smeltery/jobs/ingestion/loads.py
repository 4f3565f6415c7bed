"""Jobs that load one feed's CSV files into its bronze table.

Each job restores the feed's files from `landing_lines` to `root/landing/<feed>` and streams the
new ones into `root/bronze/<feed>`. Every non-empty line after a header becomes one row, including
duplicates. Fields are mapped to columns by their own file's header, and values that do not match
the feed's schema are kept as JSON in `_rescued_data`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.files import work_folder
from smeltery.jobs.defaults import BACKLOG_FILES_PER_BATCH
from smeltery.operators.numbering import running_totals
from smeltery.plans import feeds
from smeltery.sources.archive import land_files, read_archive
from smeltery.sources.bronze import BRONZE_PROPERTIES, ORDERING_COLUMNS, bronze_schema
from smeltery.sources.landing import LandingFolder
from smeltery.streaming.ingest import ingest_files
from smeltery.tables import AppendTable
from smeltery.tables.append import SEGMENT
from smeltery.tables.base import no_rows
from smeltery.warehouse import Warehouse


def load_feed(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed,
    root: str | None,
    files_per_batch: int,
) -> AppendTable:
    """Land the feed's archived files, load the new ones and return the bronze table."""
    warehouse = Warehouse(spark, work_folder(spark, root))
    landing = warehouse.root / "landing"
    land_files(read_archive(spark, data_dir, feed.name), landing)
    warehouse.ingest(feed, landing, files_per_batch)
    return warehouse.bronze_table(feed)


def _rows(table: AppendTable) -> DataFrame:
    return table.read().drop(*ORDERING_COLUMNS)


def bronze_crm_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load CRM customer files as typed bronze rows, with rescued data, file name and load time."""
    return _rows(load_feed(spark, data_dir, feeds.CRM_CUSTOMERS, root, files_per_batch))


def bronze_crm_products(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load CRM product files as typed bronze rows, with rescued data, file name and load time."""
    return _rows(load_feed(spark, data_dir, feeds.CRM_PRODUCTS, root, files_per_batch))


def bronze_crm_sales(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load CRM sales files as typed bronze rows, with rescued data, file name and load time."""
    return _rows(load_feed(spark, data_dir, feeds.CRM_SALES, root, files_per_batch))


def bronze_erp_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load ERP customer files as typed bronze rows, with rescued data, file name and load time."""
    return _rows(load_feed(spark, data_dir, feeds.ERP_CUSTOMERS, root, files_per_batch))


def bronze_erp_locations(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load ERP location files as bronze rows, with rescued data, file name and load time."""
    return _rows(load_feed(spark, data_dir, feeds.ERP_LOCATIONS, root, files_per_batch))


def bronze_erp_categories(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Load ERP category files as bronze rows, with rescued data, file name and load time."""
    return _rows(
        load_feed(spark, data_dir, feeds.ERP_CATEGORIES, root, files_per_batch)
    )


def ingest_one_file_per_batch(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the sales backlog one file per micro-batch and return the batch log.

    The log is read back from the stored table: one row per batch that added rows, in commit order.
    """
    table = load_feed(spark, data_dir, feeds.CRM_SALES, root, files_per_batch=1)
    batches = table.read(with_segment=True).groupBy(SEGMENT, "file_name").count()
    log = running_totals(
        batches, [SEGMENT], {"batch_no": F.lit(1), "rows_so_far": F.col("count")}
    )
    return log.selectExpr(
        "batch_no", "file_name", "count AS rows_loaded", "rows_so_far"
    )


def ingest_undeclared_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feed_name: str = "crm_products",
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Load a feed with no declared schema, such as when onboarding a new source.

    The schema is inferred from the feed's first file and stored with the table in
    `root/inferred/<feed>`. It is enforced on later files, and non-conforming values are rescued.
    """
    folder = work_folder(spark, root)
    land_files(read_archive(spark, data_dir, feed_name), folder / "landing")
    table = AppendTable(folder / "inferred" / feed_name, BRONZE_PROPERTIES)
    ingest_files(
        LandingFolder(folder / "landing" / feed_name), table, None, files_per_batch
    )
    if not table.exists():
        # There is no schema to store until the first file lands.
        return no_rows(spark, bronze_schema(StructType())).drop(*ORDERING_COLUMNS)
    return _rows(table)
