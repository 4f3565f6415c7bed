"""Tables that store the current state of each key and are updated by merges."""

from __future__ import annotations

import copy
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from smeltery.files import Location, materialize
from smeltery.operators.changes import diff_snapshots
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import MergeRule
from smeltery.operators.pruning import build_pushdown_filter
from smeltery.operators.stacking import union_all
from smeltery.tables.base import Batch, StoredTable, Version, no_rows

#: Parts up to this size are cheaper to rewrite than to keep separate.
SMALL_BYTES = 16 * 1024 * 1024

#: A part is compacted once the total size of newer parts reaches this fraction of its size.
LARGE_COMPACTION_RATIO = 0.25


class KeyedTable(StoredTable):
    """A merge-on-read table whose amortized merge cost scales with batch size, not table size.

    Each batch is reduced by the table's merge rule and written as a new *part*; readers combine
    the parts using the same rule. A merge also compacts small parts, and any part whose newer
    parts total at least `LARGE_COMPACTION_RATIO` of its size. This keeps the part count low and
    write amplification logarithmic in the table size. With `defer_folds`, large compactions are
    left to `fold_due`, which the writer calls after its last batch, so a backlog is compacted
    once rather than on every batch.

    Reading a single part, or a large part followed by small changes, needs only a scan. Other
    reads require a shuffle; call `compact` before read-heavy workloads to avoid it. Earlier
    versions stay readable until their `unused_paths` are removed.
    """

    def __init__(
        self,
        location: Location,
        rule: MergeRule,
        labels: Mapping[str, str] | None = None,
        small_bytes: int | None = None,
        sorted_by: Sequence[str] = (),
        defer_folds: bool = False,
    ):
        super().__init__(
            location, {**(labels or {}), "keys": ", ".join(rule.keys)}, sorted_by
        )
        self.rule = rule
        self._small_bytes = SMALL_BYTES if small_bytes is None else small_bytes
        self._defer_folds = defer_folds
        self._generation = 0

    def anew(self) -> KeyedTable:
        """Return the next generation of this table, with no data or streaming progress.

        Readers continue to see the old rows until the returned table commits its first version.
        """
        new_table = copy.copy(self)
        new_table._generation = self._base().generation + 1
        return new_table

    def create(self, input_schema: StructType) -> KeyedTable:
        """Create an empty, readable table if nothing has been merged yet."""
        base = self._base()
        if not base.schema:
            state_df = self.rule.combine(
                self.rule.prepare(no_rows(self.spark, input_schema))
            )
            self._commit(base, schema=state_df.schema)
        return self

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location for a stream that writes to this table."""
        return (
            self.location / "_checkpoints" / f"{stream_name}-{self._base().generation}"
        )

    def merge(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        notes: Callable[[], Mapping[str, Any]] = dict,
    ) -> int:
        """Merge rows using the table's rule, reading them once, and return the resulting version.

        The data, batch number and notes are committed atomically, so replayed batches are skipped.
        `notes` is called after the rows are written; if it raises, nothing is committed.
        """
        base = self._base()
        if batch and batch.number <= base.progress.get(batch.stream, -1):
            return base.number
        if base.schema and base.labels["keys"] != self._labels["keys"]:
            raise ValueError(
                f"{self.location} is keyed on {base.labels['keys']}; rebuild it anew"
            )

        parts_to_compact = self._parts_to_fold(base.parts)
        if self._defer_folds and _is_large_compaction(base.parts, parts_to_compact):
            parts_to_compact = [
                name
                for name in parts_to_compact
                if base.parts[name] <= self._small_bytes
            ]
        state_df = self.rule.combine(
            union_all([self.rule.prepare(rows), self._scan(base, parts_to_compact)])
        )
        retained_parts = {
            name: size
            for name, size in base.parts.items()
            if name not in parts_to_compact
        }
        parts = retained_parts | self._write_part(base, state_df)
        progress = (
            {**base.progress, batch.stream: batch.number} if batch else base.progress
        )
        return self._commit(
            base, schema=state_df.schema, parts=parts, progress=progress, notes=notes()
        )

    def compact(self) -> int:
        """Compact all parts into one so reads need only a scan. The data is unchanged."""
        base = self._latest()
        if len(base.parts) <= 1:
            return base.number
        return self._commit(base, parts=self._write_part(base, self._combined(base)))

    def fold_due(self) -> None:
        """Run any pending large compaction so a backlog's cost does not fall on a later run."""
        base = self._latest()
        parts_to_compact = self._parts_to_fold(base.parts)
        retained_parts = {
            name: size
            for name, size in base.parts.items()
            if name not in parts_to_compact
        }
        if len(parts_to_compact) > 1 and _is_large_compaction(
            base.parts, parts_to_compact
        ):
            state_df = self.rule.combine(self._scan(base, parts_to_compact))
            self._commit(base, parts=retained_parts | self._write_part(base, state_df))

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` (one per key), preserving streaming progress."""
        base = self._latest()
        return self._commit(base, parts=self._write_part(base, self.rule.prepare(rows)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        return self.rule.present(self._combined(self.describe(version)))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for `keys`. Needs only a scan if Spark can broadcast them."""
        metadata = self.describe()
        return self._presented(
            self._state_of(metadata, metadata.parts, keys), len(metadata.parts)
        )

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose first `sorted_by` value is in `lookup_df`.

        This is only a scan, so it may include non-matching rows and superseded rows that have not
        been compacted yet.
        """
        metadata = self.describe()
        return self._scan_near(metadata, metadata.parts, lookup_df)

    def turnover(
        self, since: int, until: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for the keys written between two versions.

        Version 0 is the empty table. Keys rewritten without a change appear in both results.
        Parts shared by both versions are read only once, and only for the written keys.
        """
        new_metadata = self.describe(until)
        old_parts = self.describe(since).parts if since else {}
        shared_parts = [name for name in new_metadata.parts if name in old_parts]
        removed_df = self._scan(
            new_metadata, [name for name in old_parts if name not in shared_parts]
        )
        added_df = self._scan(
            new_metadata,
            [name for name in new_metadata.parts if name not in shared_parts],
        )
        shared_dfs = (
            [materialize(self._state_of(new_metadata, shared_parts, added_df))]
            if shared_parts
            else []
        )
        return (
            self._presented(union_all([*shared_dfs, removed_df]), len(old_parts)),
            self._presented(
                union_all([*shared_dfs, added_df]), len(new_metadata.parts)
            ),
        )

    def changes(
        self, since: int, until: int | None = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the change feed between two versions. The table must have one row per key."""
        return diff_snapshots(*self.turnover(since, until), self.rule.keys, columns)

    def _base(self) -> Version:
        latest = self._latest()
        if latest.generation >= self._generation:
            return latest
        return Version(latest.number, labels=latest.labels, generation=self._generation)

    def _parts_to_fold(self, parts: Mapping[str, int]) -> list[str]:
        names, sizes = list(parts), list(parts.values())
        for index, size in enumerate(sizes):
            if (
                size <= self._small_bytes
                or sum(sizes[index + 1 :]) >= LARGE_COMPACTION_RATIO * size
            ):
                return names[index:]
        return []

    def _combined(self, metadata: Version) -> DataFrame:
        if len(metadata.parts) <= 1:
            return self._scan(metadata, metadata.parts)
        base_part, *delta_parts = metadata.parts
        if sum(metadata.parts[name] for name in delta_parts) > self._small_bytes:
            return self.rule.combine(self._scan(metadata, metadata.parts))
        # The changed keys are small enough to broadcast, so all other rows avoid the shuffle.
        base_df = self._scan(metadata, [base_part])
        delta_df = self._scan(metadata, delta_parts)
        merged_df = self.rule.combine(
            union_all([self._matching(base_df, delta_df, "left_semi"), delta_df])
        )
        return union_all([self._matching(base_df, delta_df, "left_anti"), merged_df])

    def _presented(self, state_df: DataFrame, part_count: int) -> DataFrame:
        return self.rule.present(
            self.rule.combine(state_df) if part_count > 1 else state_df
        )

    def _state_of(
        self, metadata: Version, parts: Collection[str], keys: DataFrame
    ) -> DataFrame:
        state_df = self._scan_near(metadata, parts, keys.select(*self.rule.keys))
        return self._matching(state_df, keys, "left_semi")

    def _scan_near(
        self, metadata: Version, parts: Collection[str], lookup_df: DataFrame
    ) -> DataFrame:
        state_df = self._scan(metadata, parts)
        total_bytes = sum(metadata.parts[name] for name in parts)
        if (
            self.sorted_by
            and self.sorted_by[0] in lookup_df.columns
            and total_bytes > self._small_bytes
        ):
            return state_df.filter(build_pushdown_filter(self.sorted_by[0], lookup_df))
        return state_df

    def _matching(self, state_df: DataFrame, others: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            state_df,
            others.select(*self.rule.keys),
            self.rule.keys,
            how,
            nulls_match=True,
        )

    def _scan(self, metadata: Version, parts: Collection[str]) -> DataFrame:
        if not parts:
            return no_rows(self.spark, metadata.schema)
        paths = [(self._data / name).pattern for name in parts]
        return self.spark.read.schema(metadata.schema).parquet(*paths)


def _is_large_compaction(
    parts: Mapping[str, int], parts_to_compact: Collection[str]
) -> bool:
    compaction_bytes = sum(parts[name] for name in parts_to_compact)
    return compaction_bytes > LARGE_COMPACTION_RATIO * (
        sum(parts.values()) - compaction_bytes
    )
