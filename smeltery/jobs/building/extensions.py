"""Jobs that extend a warehouse with views for SQL-only clients and with custom feeds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from smeltery.files import Location, work_folder
from smeltery.functions.columns import quoted
from smeltery.functions.times import is_before
from smeltery.jobs.defaults import BACKLOG_FILES_PER_BATCH, CUTOFF_DATE, RUN_DATE
from smeltery.operators.expectations import Expectation
from smeltery.operators.stacking import union_with_label, union_all
from smeltery.plans import star, view_sql
from smeltery.plans.feeds import FEEDS, Feed
from smeltery.session import run_in_parallel
from smeltery.sources.records import parse_rescued_data
from smeltery.tables import SnapshotTable
from smeltery.warehouse import Warehouse, open_layers

#: Minimum number of files in the events export.
EVENT_FILE_COUNT = 4


def warehouse_publish_for_sql(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_until: date | datetime = CUTOFF_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish silver and gold as SQL views twice, summarizing them each time from a new session.

    Publication 1 contains the rows loaded before `first_until`; publication 2 merges in the rest.
    Each is a script in `root/sql`. A session initialized only with that script reports each view's
    row count, non-null value count and latest load time.
    """
    bronze = open_layers(spark, data_dir).source
    warehouse = Warehouse(spark, work_folder(spark, root), run_date, bronze)
    tables = {feed: warehouse.silver_table(feed).anew() for feed in FEEDS}

    def publish(publication_number: int, load_filter: Column) -> DataFrame:
        updates = {feed: warehouse.cleansed(feed).filter(load_filter) for feed in FEEDS}
        run_in_parallel(spark, lambda feed: tables[feed].merge(updates[feed]), FEEDS)
        summary = _summarize_reader_views(
            spark.newSession(), warehouse.publish_sql().read_text()
        )
        report = (
            SnapshotTable(warehouse.root / "publication_reports")
            .replace(summary)
            .read()
        )
        return report.select(F.lit(publication_number).alias("publication"), "*")

    before_cutoff = is_before("ingest_datetime", first_until)
    return union_all([publish(1, before_cutoff), publish(2, ~before_cutoff)])


def _summarize_reader_views(spark: SparkSession, script: str) -> DataFrame:
    for statement in script.split(view_sql.STATEMENT_SEPARATOR)[:-1]:
        spark.sql(statement)

    def summarize(df: DataFrame) -> DataFrame:
        non_nulls = " + ".join(f"count({quoted(name)})" for name in df.columns)
        max_ts = (
            "max(ingest_datetime)"
            if "ingest_datetime" in df.columns
            else "timestamp(NULL)"
        )
        return df.selectExpr(
            "count(*) AS row_count",
            f"{non_nulls} AS filled_values",
            f"{max_ts} AS last_loaded_at",
        )

    view_names = [*(f"silver_{feed.name}" for feed in FEEDS), *star.VIEWS]
    return union_with_label(
        "dataset", {name: summarize(spark.table(name)) for name in view_names}
    )


def _conform_events(rows: DataFrame, _run_date: date) -> DataFrame:
    # Ingestion moves NaN and infinities to rescued data as invalid, but this feed allows them.
    rescued = F.try_element_at(parse_rescued_data(), F.lit("value")).try_cast("double")
    return rows.withColumns(
        {
            "event_type": F.upper(F.trim("event_type")),
            "value": F.coalesce("value", rescued),
        }
    )


#: A custom feed, not built into the warehouse: the latest event per user and event type.
EVENTS_FEED = Feed(
    name="events",
    description="User events from the web shop",
    schema=StructType()
    .add("event_id", LongType())
    .add("ts", TimestampType())
    .add("user_id", LongType())
    .add("event_type", StringType())
    .add("value", DoubleType())
    .add("props", StringType()),
    key=("user_id", "event_type"),
    attributes=["user_id", "event_type", "event_id", "ts", "value", "props"],
    conform=_conform_events,
    required=["user_id", "ts"],
    expectations=[Expectation("valid_value", "value >= 1")],
    sequence_by=["ts", "event_id", "value", "props"],
)


def warehouse_add_feed(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Load a seventh feed from CSV files into silver using only its `Feed` definition.

    `events.parquet` is exported once to `root/landing/events`, then loaded by the standard
    `Warehouse.update`. Line breaks in strings become spaces, and empty strings become null.
    """
    warehouse = Warehouse(spark, work_folder(spark, root), feeds=(*FEEDS, EVENTS_FEED))
    landing_dir = warehouse.root / "landing"
    export_dir = landing_dir / EVENTS_FEED.name / "export"
    if not export_dir.exists():
        events = spark.read.parquet(
            (Location(spark, data_dir) / "events.parquet").pattern
        )
        staging_dir = (landing_dir / "_staging").new_child("files")
        _write_csv(events.select(*EVENTS_FEED.schema.names), staging_dir)
        staging_dir.publish_as(export_dir)
    warehouse.update(landing_dir, files_per_batch)
    return warehouse.silver(EVENTS_FEED).select(*EVENTS_FEED.attributes)


def _write_csv(rows: DataFrame, output_dir: Location) -> None:
    """Write CSV with one record per line and UTC timestamps at microsecond precision."""
    string_cols = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    rows = rows.withColumns(
        {name: F.translate(name, "\r\n", "  ") for name in string_cols}
    )
    utc_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    rows.write.options(
        header=True,
        quoteAll=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timeZone="UTC",
        timestampFormat=utc_format,
        timestampNTZFormat=utc_format,
        maxRecordsPerFile=rows.count() // EVENT_FILE_COUNT + 1,
    ).csv(output_dir.path)
