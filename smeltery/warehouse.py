"""A persistent warehouse and the jobs that load and maintain it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import Location, materialize
from smeltery.functions.times import is_before, utc_month
from smeltery.operators.joins import lookup_join
from smeltery.operators.stacking import union_with_label, union_all
from smeltery.plans import view_sql
from smeltery.plans.feeds import FEEDS, Feed
from smeltery.plans.layers import Layers
from smeltery.session import run_in_parallel
from smeltery.sources.bronze import (
    BronzeExports,
    BronzeSource,
    BronzeTables,
    bronze_schema,
)
from smeltery.sources.landing import LandingFolder
from smeltery.streaming.flows import read_expectation_metrics, upsert_stream
from smeltery.streaming.ingest import ingest_files, promote_column
from smeltery.tables import AppendTable, KeyedTable
from smeltery.tables.append import Transform, unchanged
from smeltery.tables.base import StoredTable


class Warehouse(Layers):
    """Bronze and silver tables under `root`, with the gold views on top.

    All jobs are restartable, and each file and row is applied exactly once. Pass `bronze` to
    build silver from externally loaded tables instead of `root/bronze`. `feeds` lists the feeds
    to process; adding one only requires a `Feed` declaration.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | Location,
        run_date: date | None = None,
        bronze: BronzeSource | None = None,
        feeds: Sequence[Feed] = FEEDS,
    ):
        self.root = Location(spark, root)
        self._own_bronze = BronzeTables(self.root / "bronze")
        self._silver: dict[str, KeyedTable] = {}
        super().__init__(bronze or self._own_bronze, run_date, feeds=feeds)

    def update(self, landing_dir: str | Location, files_per_batch: int = 1) -> None:
        """Run the scheduled load: ingest `landing_dir/<feed>`, upsert new rows and publish gold.

        Feeds are independent and run in parallel.
        """
        if not Location(self.spark, landing_dir).exists():
            raise FileNotFoundError(f"no landing folder at {landing_dir}")

        def update_feed(feed: Feed) -> None:
            self.ingest(feed, landing_dir, files_per_batch)
            self.refine(feed)

        run_in_parallel(self.spark, update_feed, self.feeds)
        self.publish()

    def refresh(self) -> None:
        """Fully rebuild silver from bronze, for example after a rule change, and publish gold.

        Existing silver rows and streaming progress are ignored. Each table is replaced atomically.
        """

        def rebuild_feed(feed: Feed) -> None:
            self._upsert(feed, self.silver_table(feed).anew())

        run_in_parallel(self.spark, rebuild_feed, self.feeds)
        self.publish()

    def adopt(self, source: BronzeSource) -> None:
        """Run a one-time backfill of bronze and silver from externally loaded bronze tables."""

        def backfill_feed(feed: Feed) -> None:
            table = self.bronze_table(feed).create(bronze_schema(feed.schema))
            if not table.counter("adopted"):
                # With one segment per month, deleting a time range rewrites at most two segments.
                month_segment = F.concat(
                    F.lit("adopted-"), utc_month("ingest_datetime")
                )
                table.append_in_segments(source.read(feed), month_segment)
                self.refine(feed)
                table.record(adopted=1)

        run_in_parallel(self.spark, backfill_feed, self.feeds)

    def compact(self) -> None:
        """Compact each silver table into one part so the gold views can read it without merging."""
        run_in_parallel(
            self.spark, lambda feed: self.silver_table(feed).compact(), self.feeds
        )

    def ingest(
        self, feed: Feed, landing_dir: str | Location, files_per_batch: int = 1
    ) -> None:
        """Append new CSV files from `landing_dir/<feed>` to the feed's bronze table."""
        folder = LandingFolder(Location(self.spark, landing_dir) / feed.name)
        ingest_files(folder, self.bronze_table(feed), feed.schema, files_per_batch)

    def refine(self, feed: Feed) -> None:
        """Cleanse and validate the feed's new bronze rows and upsert them into silver."""
        self._upsert(feed, self.silver_table(feed))

    def promote(self, feed: Feed, column_name: str, sql_type: str = "string") -> None:
        """Add a rescued column to the bronze schema. The next `refine` propagates it to silver."""
        promote_column(self.bronze_table(feed), column_name, sql_type)

    def purge(self, feed: Feed, cutoff: date | datetime) -> None:
        """Delete the feed's bronze rows ingested before `cutoff`, retaining their data in silver.

        Silver is brought up to date first. A later `refresh` sees only the remaining bronze rows.
        """
        self._delete_bronze(feed, is_before("ingest_datetime", cutoff))

    def withdraw(
        self, feed: Feed, condition: Column, prepare: Transform = unchanged
    ) -> None:
        """Delete matching rows from bronze and silver, as if they had never been ingested.

        A key whose silver row is deleted falls back to its top-ranked remaining bronze row, if any;
        only those keys are re-ranked. The condition is evaluated after `prepare` and must match a
        silver row if and only if it matches the source bronze row. If interrupted, repeat the call
        to resume.
        """
        self._delete_bronze(feed, condition, prepare)
        table = self.silver_table(feed)
        predicate = condition.eqNullSafe(True)
        silver_df = prepare(table.read())
        deleted_keys_df = materialize(silver_df.filter(predicate).select(*feed.keys))
        if not deleted_keys_df.isEmpty():
            fallback_df = lookup_join(
                self.cleansed(feed),
                deleted_keys_df,
                feed.keys,
                "left_semi",
                nulls_match=True,
            )
            dfs = [silver_df.filter(~predicate), table.rule.apply(fallback_df)]
            table.overwrite(union_all(df.to(table.schema) for df in dfs))

    def publish_sql(self) -> Location:
        """Write a SQL script defining the `silver_<feed>` and gold views at their current versions.

        The script is the next numbered file in `root/sql` and can run in any Spark session. It
        stays valid until the directories it references are removed as `unused_paths`.
        """
        silver_queries = {
            f"silver_{feed.name}": view_sql.build_silver_query(
                feed, self.silver_table(feed), self.silver_order(feed)
            )
            for feed in self.feeds
        }
        sql_dir = self.root / "sql"
        staging_file = (self.root / "_drafts").new_child("views")
        staging_file.write_text(
            view_sql.build_view_script(silver_queries | view_sql.build_gold_queries())
        )
        return staging_file.publish_as(sql_dir / f"{len(sql_dir.names()) + 1:09d}.sql")

    def bronze_table(self, feed: Feed) -> AppendTable:
        """Return the table at `root/bronze/<feed>`."""
        return self._own_bronze.table(feed)

    def silver_table(self, feed: Feed) -> KeyedTable:
        """Return the table at `root/silver/<feed>`, with its version history and change feed."""
        if feed.name not in self._silver:
            self._silver[feed.name] = self.keyed_table(
                feed, self.root / "silver" / feed.name
            )
        return self._silver[feed.name]

    def silver(self, feed: Feed) -> DataFrame:
        return self.silver_table(feed).read()

    def expectation_log(self) -> DataFrame:
        """Return the recorded counts for each expectation, by feed (`dataset`) and merged batch."""
        tables = {feed.name: self.silver_table(feed) for feed in self.feeds}
        metrics = {
            name: read_expectation_metrics(table)
            for name, table in tables.items()
            if table.exists()
        }
        if not metrics:
            raise FileNotFoundError(f"no silver table under {self.root}")
        return union_with_label("dataset", metrics)

    def unused_paths(self, keep_versions: int = 2) -> list[str]:
        """List the directories referenced only by older table versions, without deleting them."""
        return [
            path
            for table in self._tables()
            for path in table.unused_paths(keep_versions)
        ]

    def vacuum(self, keep_versions: int = 1) -> list[str]:
        """Delete the `unused_paths` written by this instance and return those from earlier runs."""
        return [
            path for table in self._tables() for path in table.vacuum(keep_versions)
        ]

    def _tables(self) -> list[StoredTable]:
        tables = [
            *map(self.bronze_table, self.feeds),
            *map(self.silver_table, self.feeds),
        ]
        return [table for table in tables if table.exists()]

    def _history(self) -> None:
        """Return None, as gold reads the persisted silver tables and never bronze."""

    def _delete_bronze(
        self, feed: Feed, condition: Column, prepare: Transform = unchanged
    ) -> None:
        """Update silver before deleting from bronze, so it need not reprocess rewritten rows."""
        self.refine(feed)
        bronze = self.bronze_table(feed)
        previous_rewrites = bronze.describe().parts
        bronze.delete(condition, prepare)
        if bronze.describe().parts.keys() - previous_rewrites:
            self.silver_table(feed).record(bronze_version=bronze.version)

    def _upsert(self, feed: Feed, table: KeyedTable) -> None:
        if processed_version := table.counter("bronze_version"):
            stream_df = self.bronze_table(feed).stream(known_version=processed_version)
        else:
            stream_df = self.bronze_stream(feed)
        upsert_stream(feed.cleanse(stream_df, self.run_date), table, feed.expectations)


def open_layers(spark: SparkSession, path: str, run_date: date | None = None) -> Layers:
    """Open `path` as a persisted warehouse or a directory of `<feed>.parquet` bronze tables."""
    root = Location(spark, path)
    if (root / "bronze").exists() and (root / "silver").exists():
        return Warehouse(spark, root, run_date)
    return Layers(BronzeExports(root), run_date)
