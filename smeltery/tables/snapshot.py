"""Tables that are fully overwritten on every run."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from smeltery.files import Location
from smeltery.tables.base import StoredTable


class SnapshotTable(StoredTable):
    """A table with one Parquet directory per version. Failed runs leave the last version intact."""

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> SnapshotTable:
        """Write `df` as the next version. `notes` must be JSON-serializable."""
        base = self._latest()
        parts = self._write_part(base, df, partition_by)
        self._commit(base, schema=df.schema, parts=parts, notes=notes)
        return self

    def folder(self, version: int | None = None) -> Location:
        """Return a version's data directory, for tools that read Parquet directly."""
        (part_name,) = self.describe(version).parts
        return self._data / part_name

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        metadata = self.describe(version)
        reader = self.spark.read.schema(metadata.schema)
        # Spark puts partition columns last, so restore the original column order.
        return reader.parquet(self.folder(metadata.number).pattern).to(metadata.schema)
