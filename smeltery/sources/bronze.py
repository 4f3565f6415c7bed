"""Bronze sources: external Parquet exports and warehouse-managed tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from smeltery.files import Location
from smeltery.functions.columns import ColumnOrName
from smeltery.sources.records import RESCUED_DATA
from smeltery.tables import AppendTable
from smeltery.tables.append import ANY_FILE_AGE

#: A load is identified by its ingestion time and file name.
LOAD_ORDER = ("ingest_datetime", "file_name")

#: Orders rows by arrival. Rows that match on all of these columns are duplicates.
ARRIVAL_ORDER = (*LOAD_ORDER, "line_no")

BRONZE_PROPERTIES = {"layer": "bronze", "quality": "bronze", "source_format": "csv"}

#: Stored with every ingested row for ranking in silver; most readers do not need them.
ORDERING_COLUMNS = ("line_no", "source_path", "run_no")

_LINEAGE_FIELDS = [
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("ingest_datetime", TimestampType()),
]


class FeedLike(Protocol):
    """The feed attributes that this module requires."""

    name: str
    description: str
    schema: StructType


def bronze_schema(source_schema: StructType) -> StructType:
    """Return the source schema followed by the columns added during ingestion."""
    rescued = StructField(RESCUED_DATA, StringType())
    path = StructField("source_path", StringType())
    return StructType(
        [
            *source_schema,
            rescued,
            *_LINEAGE_FIELDS,
            path,
            StructField("run_no", LongType()),
        ]
    )


def to_source_schema(bronze_schema: StructType) -> StructType:
    """Return the bronze schema without the columns added during ingestion."""
    return bronze_schema[: bronze_schema.names.index(RESCUED_DATA)]


class BronzeSource(ABC):
    """Base class for a folder containing one bronze table per feed."""

    #: SQL expressions used to build `sequence`.
    order: Sequence[str]

    def __init__(self, folder: Location):
        self.folder = folder
        self.spark = folder.spark

    @property
    def sequence(self) -> Sequence[ColumnOrName]:
        """Sort expressions that order rows from earliest to latest."""
        return [F.expr(expression) for expression in self.order]

    @abstractmethod
    def read(self, feed: FeedLike) -> DataFrame:
        """Read all rows of the feed."""

    @abstractmethod
    def stream(self, feed: FeedLike, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a stream. With no limit, one micro-batch reads all available files."""

    def traced_stream(self, feed: FeedLike) -> DataFrame:
        """Like `stream`, but include the `DELIVERY` column if this source can redeliver rows."""
        return self.stream(feed)


class BronzeExports(BronzeSource):
    """Read-only, externally loaded tables stored as `<feed>.parquet` files or folders."""

    order = ARRIVAL_ORDER

    def read(self, feed: FeedLike) -> DataFrame:
        return self.spark.read.schema(self._schema(feed)).parquet(
            self._table(feed).pattern
        )

    def stream(self, feed: FeedLike, files_per_batch: int | None = None) -> DataFrame:
        if not self._table(feed).exists():
            raise FileNotFoundError(self._table(feed).path)
        reader = self.spark.readStream.schema(self._schema(feed)).option(
            "maxFileAge", ANY_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects a single file path, but accepts a glob that matches one file.
        return reader.parquet(f"{self.folder.stream_path}/{{{feed.name}.parquet}}")

    def _table(self, feed: FeedLike) -> Location:
        return self.folder / f"{feed.name}.parquet"

    @staticmethod
    def _schema(feed: FeedLike) -> StructType:
        return StructType([*feed.schema, *_LINEAGE_FIELDS])


class BronzeTables(BronzeSource):
    """Append-only bronze tables managed by the warehouse."""

    # Later runs take precedence. Within a run, files rank by name and path, so the order does not
    # depend on the clock or batching. Imported history has no run and sorts first, by load time.
    order = (
        "run_no",
        "IF(run_no IS NULL, ingest_datetime, NULL)",
        "file_name",
        "source_path",
        "line_no",
    )

    def __init__(self, folder: Location, labels: Mapping[str, str] | None = None):
        super().__init__(folder)
        self._labels = {**BRONZE_PROPERTIES, **(labels or {})}
        self._tables: dict[str, AppendTable] = {}

    def table(self, feed: FeedLike) -> AppendTable:
        """Return the feed's bronze table, which may not exist yet."""
        table = AppendTable(
            self.folder / feed.name, {**self._labels, "comment": feed.description}
        )
        return self._tables.setdefault(feed.name, table)

    def read(self, feed: FeedLike) -> DataFrame:
        return self.table(feed).read()

    def stream(self, feed: FeedLike, files_per_batch: int | None = None) -> DataFrame:
        return self.table(feed).stream(files_per_batch)

    def traced_stream(self, feed: FeedLike) -> DataFrame:
        return self.table(feed).stream(traced=True)
