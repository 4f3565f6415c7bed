"""Flows that write a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.expectations import (
    COUNTS_TYPE,
    Expectation,
    ExpectationObserver,
    get_quarantined_rows,
    get_valid_rows,
)
from smeltery.operators.joins import lookup_join
from smeltery.operators.pruning import build_pushdown_filter
from smeltery.streaming.runner import run_available_now
from smeltery.tables import AppendTable, Batch, KeyedTable
from smeltery.tables.append import DELIVERY, Transform, unchanged


def upsert_stream(
    source: DataFrame,
    table: KeyedTable,
    rules: Sequence[Expectation] = (),
    quarantine: AppendTable | None = None,
    transform: Transform = unchanged,
) -> None:
    """Validate each micro-batch against `rules` and upsert it into `table`.

    Expectation metrics are committed with the merge; see `read_expectation_metrics`. Violating a
    `fail` rule stops the stream without committing any of the batch. Rows rejected by a `drop`
    rule are written to `quarantine`, if given. `transform` is applied to the valid rows.
    """

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        observer = ExpectationObserver(batch_df, rules)
        valid_df = transform(get_valid_rows(observer.rows, rules))
        table.merge(valid_df, batch, notes=lambda: {"expectations": observer.check()})
        if quarantine:
            quarantine.append(get_quarantined_rows(batch_df, rules), batch.label)

    if quarantine:
        quarantine.create(get_quarantined_rows(source, rules).schema)
    run_available_now(source, table.checkpoint("upsert"), upsert_batch)
    table.create(transform(source.drop(DELIVERY)).schema)


def read_expectation_metrics(table: KeyedTable) -> DataFrame:
    """Return the expectation metrics for every batch merged since the table was last rebuilt."""
    return (
        table.history(notes_type=f"struct<expectations:array<{COUNTS_TYPE}>>")
        .filter(F.col("generation") == table.describe().generation)
        .select("version", "committed_at", F.inline("notes.expectations"))
    )


def append_stream(
    source: DataFrame, table: AppendTable, transform: Transform = unchanged
) -> None:
    """Apply `transform` to each micro-batch and append the result to `table`."""
    run_available_now(
        source,
        table.checkpoint("append"),
        lambda batch_df, batch: table.append(transform(batch_df), batch.label),
    )
    if not table.exists():
        table.create(transform(source.drop(DELIVERY)).schema)


def append_deduplicated(source: DataFrame, table: AppendTable) -> None:
    """Append each distinct row once, regardless of how late its duplicates arrive.

    Deduplicates against the target table. Unlike streaming `dropDuplicates`, this keeps no second
    copy of the rows in a state store and reduces duplicates before the shuffle. If the table has a
    `sorted_by` column, each batch reads only the Parquet pages that could contain its values.
    """

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        distinct_df = batch_df.distinct()
        existing_df = table.read()
        if table.sorted_by and table.last_change:
            existing_df = existing_df.filter(
                build_pushdown_filter(table.sorted_by[0], batch_df)
            )
        # Semi-join the table to the batch first, so a small batch does not shuffle the table.
        duplicates_df = lookup_join(
            existing_df, distinct_df, distinct_df.columns, "left_semi", nulls_match=True
        )
        return lookup_join(
            distinct_df,
            duplicates_df,
            distinct_df.columns,
            "left_anti",
            nulls_match=True,
        )

    append_stream(source, table.create(source.schema), deduplicate)


def copy_changes(source: AppendTable, target: AppendTable) -> None:
    """Incrementally append new changes from `source` to `target`, exactly once."""
    since = target.counter("copied")
    until = source.last_change
    if until > since:
        segment = F.concat(F.lit("change-"), "change_no")
        target.append_in_segments(source.changes(since, until), segment)
        target.record(copied=until)
