"""Tables that support atomic batch appends and streaming reads."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.files import Location
from smeltery.operators.stacking import union_with_label
from smeltery.tables.base import StoredTable, Version, no_rows

SEGMENT = "_segment"

#: Column holding the number of the change that appended each row. Preserved across rewrites.
APPENDED_IN = "_appended_in"

#: Lineage column for streamed rows: the source `table`, the `change` that appended the row, and
#: whether it comes from a `rewrite` and so may have been delivered before.
DELIVERY = "_delivery"

#: Overrides `maxFileAge`: by default, a file stream ignores files a week older than its newest.
ANY_FILE_AGE = "36500d"

#: Table properties that enable the change feed, which retains deleted rows.
CHANGE_FEED_PROPERTIES = {"change_feed": "on"}

Transform = Callable[[DataFrame], DataFrame]

_REWRITE_PREFIX = "rewrite-"
_CHANGE_COUNTER_KEY = "changes"


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


class AppendTable(StoredTable):
    """A table that stores each append as a named *segment*, a directory published by atomic rename.

    Appending under a previously used name is a no-op, which makes batch replays idempotent.
    Appends and deletes are *changes*, numbered from 1. The schema is fixed at creation unless
    `rewrite` widens it.
    """

    def create(self, schema: StructType) -> AppendTable:
        """Create the table with the given schema if it does not exist."""
        if not self.exists():
            self._data.make_folder()
            self._commit(Version(), schema=schema)
        return self

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location for a stream that writes to this table."""
        return self.location / "_checkpoints" / stream_name

    @property
    def last_change(self) -> int:
        """The number of the latest change fully visible to readers, or 0 if there is none."""
        metadata = self.describe()
        final_segment = metadata.notes.get("awaits")
        in_progress = final_segment is not None and not self._holds(final_segment)
        return metadata.progress.get(_CHANGE_COUNTER_KEY, 0) - in_progress

    def append(self, rows: DataFrame, segment: str | None = None) -> None:
        """Append rows as one segment, uniquely named by default. Missing columns become null."""
        segment = segment or uuid.uuid4().hex
        metadata = self.create(rows.schema).describe()
        if not self._holds(segment):
            self._publish(
                metadata,
                {
                    segment: self._store(
                        _with_change_number(rows, metadata), self._draft()
                    )
                },
            )

    def append_in_segments(self, rows: DataFrame, segment_col: Column) -> None:
        """Append rows in a single pass, writing one segment per value of `segment_col`.

        Values must contain only letters, digits and dashes.
        """
        metadata = self.create(rows.schema).describe()
        rows = _with_change_number(rows, metadata).withColumn(SEGMENT, segment_col)
        staging_dir = self._store(rows, self._draft(), [SEGMENT])
        staged_segments = staging_dir.partitions()
        new_segments = {
            name: folder
            for name, folder in staged_segments.items()
            if not self._holds(name)
        }
        if new_segments or not staged_segments:
            self._publish(metadata, new_segments)
        staging_dir.discard()

    def read(self, with_segment: bool = False) -> DataFrame:
        """Return the current rows, optionally with the `APPENDED_IN` and `SEGMENT` columns."""
        df = self._open(self.spark.read, self._data.pattern)
        return df if with_segment else df.drop(APPENDED_IN, SEGMENT)

    def stream(
        self,
        files_per_batch: int | None = None,
        traced: bool = False,
        known_version: int = 0,
    ) -> DataFrame:
        """Stream rows as they are appended. Deletes are ignored; rewritten rows are redelivered.

        Set `traced` to add the `DELIVERY` column for consumers that need to deduplicate.
        A consumer that already has all rows of a version can pass it as `known_version` to skip
        the rewrites up to that version.
        """
        reader = self.spark.readStream.options(
            maxFileAge=ANY_FILE_AGE, ignoreMissingFiles=True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = self._open(reader, self._data.stream_path)
        if known_version:
            df = df.filter(
                ~F.col(SEGMENT).isin(list(self.describe(known_version).parts))
            )
        if traced:
            delivery = F.struct(
                F.lit(self.location.name).alias("table"),
                F.col(APPENDED_IN).alias("change"),
                F.col(SEGMENT).startswith(_REWRITE_PREFIX).alias("rewrite"),
            )
            df = df.withColumn(DELIVERY, delivery)
        return df.drop(APPENDED_IN, SEGMENT)

    def delete(self, condition: Column, prepare: Transform = unchanged) -> None:
        """Delete matching rows, rewriting only the segments that partially match.

        `prepare` may add columns for the condition to use, for example through a lookup join.
        """
        metadata = self.describe()
        predicate = condition.eqNullSafe(True)
        affected_segments = self._segments_matching(predicate, prepare)
        segments_to_rewrite = [
            name for name, all_match in affected_segments.items() if not all_match
        ]
        stored_schema = _stored_schema(metadata)
        change_number = _next_change_number(metadata)
        updates: dict[str, Any] = {
            "progress": {**metadata.progress, _CHANGE_COUNTER_KEY: change_number}
        }
        if self._has_change_feed(metadata):
            deleted_df = (
                prepare(self._rows_of(list(affected_segments)))
                .filter(predicate)
                .to(stored_schema)
            )
            partition = self.location / "deleted" / f"change_no={change_number}"
            deleted_dir = self._store(
                deleted_df, partition.new_child(f"{SEGMENT}=rows")
            )
            updates["notes"] = {"deleted": deleted_dir.name, "change_no": change_number}
        retained_df = (
            prepare(self._rows_of(segments_to_rewrite))
            .filter(~predicate)
            .to(stored_schema)
            if segments_to_rewrite
            else None
        )
        self._replace(metadata, list(affected_segments), retained_df, **updates)

    def rewrite(self, condition: Column, transform: Transform) -> None:
        """Apply `transform` to the segments that contain a matching row and adopt its schema.

        Data and schema are committed atomically. Added columns read as null in other segments.
        `transform` must preserve any columns it does not recognise.
        """
        metadata = self.describe()
        affected_segments = list(self._segments_matching(condition.eqNullSafe(True)))
        df = transform(self._rows_of(affected_segments))
        schema = df.drop(APPENDED_IN).schema
        self._replace(
            metadata,
            affected_segments,
            df if affected_segments else None,
            schema=schema,
        )

    def changes(self, since: int, until: int) -> DataFrame:
        """Return the change feed from `since` (exclusive) to `until` (inclusive).

        Rows include `change_no` and `change_type` (`insert` or `delete`). The table must have been
        created with `CHANGE_FEED_PROPERTIES`.
        """
        metadata = self.describe()
        if not self._has_change_feed(metadata):
            raise ValueError(f"{self.location} was not created with a change feed")
        deleted_df = self._deleted_since(metadata, since)
        appended_df = (
            self.read(with_segment=True)
            .drop(SEGMENT)
            .union(deleted_df.drop("change_no"))
        )
        changes_by_type = {
            "insert": appended_df.withColumnRenamed(APPENDED_IN, "change_no"),
            "delete": deleted_df.drop(APPENDED_IN),
        }
        return union_with_label("change_type", changes_by_type).filter(
            F.col("change_no").between(since + 1, until)
        )

    def unused_paths(self, keep_versions: int = 1) -> list[str]:
        """List deleted or rewritten segment paths unused by the last `keep_versions` versions."""
        oldest_retained_version = max(self.version - max(keep_versions, 1), 0) + 1
        folders = map(self._folder, self.describe(oldest_retained_version).retired)
        return [folder.path for folder in folders if folder.exists()]

    def _open(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        metadata = self.describe()
        segment_col = F.col(SEGMENT)
        df = reader.schema(_stored_schema(metadata).add(SEGMENT, "string")).parquet(
            path
        )
        # A rewrite is visible only once committed; until then, readers see the original segments.
        is_committed = ~segment_col.startswith(_REWRITE_PREFIX) | segment_col.isin(
            list(metadata.parts)
        )
        return df.filter(is_committed & ~segment_col.isin(list(metadata.retired)))

    def _segments_matching(
        self, predicate: Column, prepare: Transform = unchanged
    ) -> dict[str, bool]:
        """Map each segment that contains a matching row to whether all of its rows match."""
        segment_matches_df = (
            prepare(self.read(with_segment=True))
            .groupBy(SEGMENT)
            .agg(
                F.bool_or(predicate).alias("partly"),
                F.bool_and(predicate).alias("wholly"),
            )
        )
        return {
            row[SEGMENT]: row.wholly
            for row in segment_matches_df.filter("partly").collect()
        }

    def _rows_of(self, segments: Sequence[str]) -> DataFrame:
        return (
            self.read(with_segment=True)
            .filter(F.col(SEGMENT).isin(segments))
            .drop(SEGMENT)
        )

    def _deleted_since(self, metadata: Version, since: int) -> DataFrame:
        deleted_dir = self.location / "deleted"
        schema = _stored_schema(metadata).add("change_no", "integer")
        if not deleted_dir.exists():
            return no_rows(self.spark, schema)
        if any(name.startswith("rows-") for name in deleted_dir.names()):
            raise ValueError(
                f"{deleted_dir} is not partitioned by change_no; load the table again"
            )
        df = self.spark.read.schema(schema.add(SEGMENT, "string")).parquet(
            deleted_dir.pattern
        )
        # Skip orphaned directories left by deletes that failed before committing.
        commits_df = (
            self.history("struct<deleted: string>").select("notes.deleted").dropna()
        )
        is_committed = (
            F.concat(F.lit(f"{SEGMENT}="), df[SEGMENT]) == commits_df["deleted"]
        )
        return (
            df.filter(df["change_no"] > since)
            .join(commits_df, is_committed, "semi")
            .drop(SEGMENT)
        )

    def _publish(
        self, metadata: Version, staged_segments: Mapping[str, Location]
    ) -> None:
        """Publish staged segments, committing their change number first so it is never reused."""
        progress = {
            **metadata.progress,
            _CHANGE_COUNTER_KEY: _next_change_number(metadata),
        }
        self._commit(
            metadata,
            progress=progress,
            notes={"awaits": next(reversed(staged_segments), None)},
        )
        for segment, staging_dir in staged_segments.items():
            self._show(staging_dir, segment)

    def _replace(
        self,
        metadata: Version,
        segments: list[str],
        rows: DataFrame | None,
        **updates: Any,
    ) -> None:
        parts = {
            name: size for name, size in metadata.parts.items() if name not in segments
        }
        if rows is not None:
            name = _REWRITE_PREFIX + uuid.uuid4().hex
            parts[name] = self._show(self._store(rows, self._draft()), name).size()
        for segment in segments:
            self._tombstone(segment).make_folder()
        # A retired segment only needs filtering out until its directory is removed.
        retired_on_disk = [
            name for name in metadata.retired if self._folder(name).exists()
        ]
        self._commit(
            metadata, parts=parts, retired=[*retired_on_disk, *segments], **updates
        )
        self.vacuum()

    def _show(self, staging_dir: Location, segment: str) -> Location:
        segment_dir = staging_dir.publish_as(self._folder(segment))
        self._written_here[segment_dir.path] = segment_dir
        return segment_dir

    def _holds(self, segment: str) -> bool:
        return self._folder(segment).exists() or self._tombstone(segment).exists()

    def _folder(self, segment: str) -> Location:
        return self._data / f"{SEGMENT}={segment}"

    def _tombstone(self, segment: str) -> Location:
        return self.location / "_retired" / segment

    @staticmethod
    def _has_change_feed(metadata: Version) -> bool:
        return CHANGE_FEED_PROPERTIES.items() <= metadata.labels.items()


def _next_change_number(metadata: Version) -> int:
    return metadata.progress.get(_CHANGE_COUNTER_KEY, 0) + 1


def _stored_schema(metadata: Version) -> StructType:
    return StructType([*metadata.schema]).add(APPENDED_IN, "integer")


def _with_change_number(rows: DataFrame, metadata: Version) -> DataFrame:
    return rows.to(metadata.schema).withColumn(
        APPENDED_IN, F.lit(_next_change_number(metadata))
    )
