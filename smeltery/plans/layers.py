"""Bronze, silver and gold layers as DataFrames, computed on demand from bronze."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import Location
from smeltery.functions.columns import ColumnOrName, quoted
from smeltery.functions.times import is_before, utc_today
from smeltery.operators.merge_rules import UpsertLatest
from smeltery.operators.ranking import latest_per_key
from smeltery.plans import star
from smeltery.plans.feeds import CRM_PRODUCTS, CRM_SALES, FEEDS, PROCESSED_AT, Feed
from smeltery.sources.bronze import BronzeSource
from smeltery.tables import KeyedTable

SILVER_PROPERTIES = {"layer": "silver", "quality": "silver"}
ORDER_LINE_KEY = ("sls_ord_num", "sls_prd_key")


class Layers:
    """A read-only, non-materialized view of all three layers.

    Cleansing rules use `run_date` as the current date. Set `before` for a point-in-time view that
    excludes rows ingested at or after that time.
    """

    def __init__(
        self,
        source: BronzeSource,
        run_date: date | None = None,
        before: date | datetime | None = None,
        feeds: Sequence[Feed] = FEEDS,
    ):
        self.source = source
        self.feeds = tuple(feeds)
        self.spark = source.spark
        self.run_date = run_date or utc_today()
        self._before = before

    @property
    def sequence(self) -> Sequence[ColumnOrName]:
        """Columns that order bronze rows from earliest to latest."""
        return self.source.sequence

    def bronze(self, feed: Feed) -> DataFrame:
        """Return the feed's raw ingested rows."""
        return self._loaded_so_far(self.source.read(feed))

    def bronze_stream(self, feed: Feed) -> DataFrame:
        """Return `bronze` as a streaming DataFrame."""
        return self._loaded_so_far(self.source.stream(feed))

    def conformed(self, feed: Feed) -> DataFrame:
        """Return all conformed rows, with `usable` false for those that cleansing would drop."""
        return feed.conform_all(self.bronze(feed), self.run_date)

    def cleansed(self, feed: Feed) -> DataFrame:
        """Return the cleansed rows before deduplication."""
        return feed.cleanse(self.bronze(feed), self.run_date)

    def cleansed_stream(self, feed: Feed) -> DataFrame:
        """Return `cleansed` as a streaming DataFrame."""
        return feed.cleanse(self.bronze_stream(feed), self.run_date)

    def silver(self, feed: Feed) -> DataFrame:
        """Return the latest cleansed row per key."""
        return latest_per_key(
            self.cleansed(feed), feed.keys, [*feed.sequence_by, *self.sequence]
        )

    def order_lines(self) -> DataFrame:
        """Return the latest row per order and product; silver keeps only one line per order."""
        return latest_per_key(self.cleansed(CRM_SALES), ORDER_LINE_KEY, self.sequence)

    def baskets(self) -> DataFrame:
        """Return distinct non-null order (`basket`) and product (`item`) pairs in cleansed sales."""
        lines_df = (
            self.cleansed(CRM_SALES).select(*ORDER_LINE_KEY).toDF("basket", "item")
        )
        return lines_df.filter("basket IS NOT NULL AND item IS NOT NULL").distinct()

    def product_versions(self) -> DataFrame:
        """Return the latest row per product and start date, giving at most one version per day."""
        products_df = self.cleansed(CRM_PRODUCTS).filter("prd_sk != ''")
        return latest_per_key(products_df, ["prd_sk", "prd_start_dt"], self.sequence)

    def silver_order(self, feed: Feed) -> list[str]:
        """Return the SQL sort expressions for deduplicating silver; the greatest row is kept."""
        return [*map(quoted, feed.sequence_by), *self.source.order, PROCESSED_AT]

    def keyed_table(
        self, feed: Feed, location: Location, sorted_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table that materializes `silver` from the cleansed rows upserted into it.

        If a row is reprocessed, for example after bronze is rewritten, the later copy is kept.
        """
        rule = UpsertLatest(
            feed.keys, [F.expr(expr) for expr in self.silver_order(feed)]
        )
        properties = {**SILVER_PROPERTIES, "comment": feed.description}
        return KeyedTable(location, rule, properties, sorted_by=sorted_by)

    def publish(self, views: Sequence[str] = tuple(star.VIEWS)) -> None:
        """Register the given gold views as temporary views in the session."""
        read_silver = cache(self.silver)
        for name in views:
            star.VIEWS[name](read_silver, self._history()).createOrReplaceTempView(name)

    def publish_tables(self) -> None:
        """Register `bronze_<feed>` and `silver_<feed>` temporary views for each feed."""
        for feed in self.feeds:
            self.bronze(feed).createOrReplaceTempView(f"bronze_{feed.name}")
            self.silver(feed).createOrReplaceTempView(f"silver_{feed.name}")

    def _history(self) -> star.FeedHistory | None:
        return star.FeedHistory(self.cleansed, self.sequence)

    def _loaded_so_far(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(is_before("ingest_datetime", self._before))
            if self._before
            else df
        )
