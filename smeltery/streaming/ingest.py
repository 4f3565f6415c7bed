"""Incremental ingestion of landed CSV files into a bronze table."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.sources import records
from smeltery.sources.bronze import bronze_schema, to_source_schema
from smeltery.sources.landing import LINEAGE_COLUMNS, LandingFolder
from smeltery.streaming.runner import run_available_now
from smeltery.tables import AppendTable, Batch

# The JVM does not JIT-compile methods above this size. A wide feed's parser would exceed it and
# run several times slower, unless the stream's session is set to generate smaller methods.
_HUGE_METHOD_LIMIT = 8000


def ingest_files(
    folder: LandingFolder,
    table: AppendTable,
    schema: StructType | None = None,
    files_per_batch: int = 1,
    after_write: Callable[[Batch], None] | None = None,
) -> None:
    """Append new files from the landing folder to `table`, oldest first, exactly once.

    The first run stores `schema`, or infers one from the oldest file. After that the stored schema
    is enforced and mismatched fields go to `_rescued_data`. Every row gets its file name, source
    path, line number, load time and `run_no`. An interrupted run keeps its `run_no` when it is
    restarted. `after_write` is called after a batch is written to the table but before it is
    committed to the checkpoint.
    """
    if schema:
        table.create(bronze_schema(schema))
    run_no = table.counter("runs") + 1
    audit_columns = {"ingest_datetime": F.current_timestamp(), "run_no": F.lit(run_no)}

    @cache
    def get_parser() -> records.RecordParser:
        return records.RecordParser(
            to_source_schema(table.schema), keep=LINEAGE_COLUMNS
        )

    def ingest_batch(files: DataFrame, batch: Batch) -> None:
        # Collects at most `files_per_batch` names. The stream repeats them if one looks like a glob.
        names = sorted({row.name for row in files.collect()})
        if names:
            spark = files.sparkSession
            spark.conf.set("spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT)
            if not table.exists():
                oldest_file = folder.first_file()
                lines = folder.data_lines(spark, [oldest_file])
                table.create(_infer_bronze_schema(lines, folder.header(oldest_file)))
            parsed_df = get_parser().parse(folder.data_lines(spark, names))
            table.append(parsed_df.withColumns(audit_columns), batch.label)
        if after_write:
            after_write(batch)

    run_available_now(
        folder.new_files(files_per_batch), table.checkpoint("landing"), ingest_batch
    )
    if table.exists() and table.last_change > table.counter("changes_in_runs"):
        table.record(runs=run_no, changes_in_runs=table.last_change)


def promote_column(table: AppendTable, name: str, sql_type: str = "string") -> None:
    """Add a bronze column and backfill it from rescued data, without rereading source files.

    Later files load directly into the new column. No-op if the column already exists.
    """
    if name.lower() not in map(str.lower, table.schema.names):
        has_rescued_value = F.map_contains_key(
            records.parse_rescued_data(), name.lower()
        )
        table.rewrite(
            has_rescued_value, lambda df: records.promote_rescued(df, name, sql_type)
        )


def _infer_bronze_schema(lines: DataFrame, header: list[str]) -> StructType:
    # Unnamed fields and fields with names reserved for ingestion go to `_rescued_data`.
    reserved = {"", *bronze_schema(StructType()).names}
    inferred = records.infer_schema(lines, header)
    source_fields = [
        field
        for field in inferred
        if field.name not in reserved and field.name[0] != "_"
    ]
    return bronze_schema(StructType(source_fields))
