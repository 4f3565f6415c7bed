"""Rules for merging incoming rows into per-key state.

A rule works in three steps. `prepare` converts incoming rows to the state schema, `combine` merges
stored and incoming state, and `present` builds the reader-facing view. The state retains enough
information to handle late-arriving rows, so the result does not depend on merge order or batching.
The same rule serves a batch query (`apply`) and a stored table (`KeyedTable`).
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import ColumnOrName, to_comparable_struct, column
from smeltery.operators.ranking import (
    KEY_HASH,
    group_by_key,
    latest_per_key_sorted,
    latest_per_key,
)


@dataclass(frozen=True, eq=False)
class MergeRule(ABC):
    """Base class for merge rules. Keys are compared with exact, null-safe equality."""

    keys: Sequence[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Convert incoming rows to the state schema."""
        return df

    @abstractmethod
    def combine(self, state: DataFrame) -> DataFrame:
        """Merge stored and prepared rows into the new state for each key."""

    def present(self, state: DataFrame) -> DataFrame:
        """Return the reader-facing view of the merged state."""
        return state

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the result of merging `df` into an empty table."""
        return self.present(self.combine(self.prepare(df)))


@dataclass(frozen=True, eq=False)
class UpsertLatest(MergeRule):
    """SCD Type 1 upsert: the row with the greatest `sequence` overwrites all columns for its key.

    A row matching the SQL condition `delete_when` deletes its key. It stays in the state as a
    tombstone, so that an older row arriving later cannot restore the key. `except_columns` are
    excluded from the output.
    """

    sequence: Sequence[ColumnOrName]
    delete_when: str | None = None
    except_columns: Sequence[str] = ()

    def combine(self, state: DataFrame) -> DataFrame:
        return latest_per_key_sorted(state, self.keys, self.sequence)

    def present(self, state: DataFrame) -> DataFrame:
        if self.delete_when:
            state = state.filter(~F.expr(self.delete_when).eqNullSafe(True))
        return state.drop(*self.except_columns)


@dataclass(frozen=True, eq=False)
class UpsertByVersion(MergeRule):
    """SCD Type 1 upsert that keeps the highest business `version`, breaking ties by latest arrival.

    The output includes `late_row_ignored`, which is true if a row with a lower version arrived
    after the retained row.
    """

    version: str
    arrival: Sequence[ColumnOrName]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_last_arrival", to_comparable_struct(self.arrival))

    def combine(self, state: DataFrame) -> DataFrame:
        values = F.struct(*map(column, state.drop(*self.keys, "_last_arrival").columns))
        aggregated_df = group_by_key(state, self.keys).agg(
            F.max_by(values, to_comparable_struct([self.version, *self.arrival])).alias(
                "_winner"
            ),
            F.max("_last_arrival").alias("_last_arrival"),
        )
        return aggregated_df.select(*self.keys, "_winner.*", "_last_arrival")

    def present(self, state: DataFrame) -> DataFrame:
        late_row_ignored = F.col("_last_arrival") > to_comparable_struct(self.arrival)
        return state.withColumn("late_row_ignored", late_row_ignored).drop(
            "_last_arrival"
        )


@dataclass(frozen=True, eq=False)
class UpsertNonNull(MergeRule):
    """Partial upsert that keeps the latest non-null value of each of `columns`."""

    columns: Sequence[str]
    sequence: Sequence[ColumnOrName]

    def prepare(self, df: DataFrame) -> DataFrame:
        sequence_col = to_comparable_struct(self.sequence).alias("sent_at")

        def attach_sequence(name: str) -> Column:
            value = column(name)
            return F.when(
                value.isNotNull(), F.struct(sequence_col, value.alias("value"))
            ).alias(name)

        return df.select(*self.keys, *map(attach_sequence, self.columns))

    def combine(self, state: DataFrame) -> DataFrame:
        agg_exprs = (F.max(column(name)).alias(name) for name in self.columns)
        return group_by_key(state, self.keys).agg(*agg_exprs).drop(KEY_HASH)

    def present(self, state: DataFrame) -> DataFrame:
        values = (column(name)["value"].alias(name) for name in self.columns)
        return state.select(*self.keys, *values)


@dataclass(frozen=True, eq=False)
class ScdType2(MergeRule):
    """SCD Type 2 history: start a new version whenever any of `columns` changes over `time`.

    The output includes `version_no`, `valid_from`, `valid_to` and `is_current`. Unchanged rows are
    excluded from the output but kept in the state: if a late-arriving change falls between two
    identical rows, the second one starts a new version.

    Rows are deduplicated by key and `time` before the shuffle, so each window partition holds at
    most one row per load, regardless of how many duplicates were received.
    """

    columns: Sequence[str]
    time: str
    tie_breakers: Sequence[str]

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, *self.columns, self.time, *self.tie_breakers)

    def combine(self, state: DataFrame) -> DataFrame:
        values = F.struct(*self.columns)
        is_new_version = F.col("_opens")
        key_window = Window.partitionBy(*self.keys).orderBy(self.time)
        version_window = Window.partitionBy(*self.keys, is_new_version).orderBy(
            self.time
        )
        deduped_df = latest_per_key(
            self.prepare(state), [*self.keys, self.time], self.tie_breakers
        )
        return deduped_df.withColumn(
            "_opens", ~values.eqNullSafe(F.lag(values).over(key_window))
        ).withColumns(
            {
                "version_no": F.when(
                    is_new_version, F.row_number().over(version_window)
                ),
                "valid_to": F.when(
                    is_new_version, F.lead(self.time).over(version_window)
                ),
            }
        )

    def present(self, state: DataFrame) -> DataFrame:
        return state.filter("_opens").select(
            *self.keys,
            *self.columns,
            "version_no",
            F.col(self.time).alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )


@dataclass(frozen=True, eq=False)
class RunningAggregate(MergeRule):
    """Running aggregates: `measures` maps each column to `F.sum`, `F.min` or `F.max`."""

    measures: Mapping[str, Callable[[str], Column]]

    def combine(self, state: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return state.groupBy(*self.keys).agg(*agg_exprs)
