"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import FEEDS
from smeltery.jobs.plain_sql import build_query

_LINEAGE_FIELDS = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("ingest_datetime", pa.timestamp("us", "UTC")),
]
ARROW_SCHEMAS = {
    feed.name: pa.schema([*to_arrow_schema(feed.schema), *_LINEAGE_FIELDS])
    for feed in FEEDS
}
ARROW_SCHEMAS["landing_lines"] = pa.schema(
    {
        "file_name": pa.string(),
        "feed": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    }
)
ARROW_SCHEMAS["events"] = pa.schema(
    {"event_id": pa.int64(), "ts": pa.timestamp("us"), "user_id": pa.int64()}
    | {"event_type": pa.string(), "value": pa.float64(), "props": pa.string()}
)


def make_load_time(
    month: int, day: int = 1, hour: int = 0, microsecond: int = 0
) -> datetime:
    """Return a UTC load timestamp in 2025."""
    return datetime(2025, month, day, hour, microsecond=microsecond, tzinfo=UTC)


def customer(number: int | None, key: str | None = None, **columns) -> dict:
    """Build a CRM customer row that passes cleansing if `number` is set."""
    return {
        "cst_id": number,
        "cst_key": key,
        "cst_create_date": date(2025, 1, 1),
        **columns,
    }


def order(number: str | None, date_key: int | None = 20250101, **columns) -> dict:
    """Build a sales row that passes cleansing if `date_key` is set."""
    return {"sls_ord_num": number, "sls_order_dt": date_key, **columns}


def load(
    rows: Iterable[Mapping], loaded_at: datetime, file_name: str = "export.csv"
) -> list[dict]:
    """Build bronze rows with the lineage of a single file load. Omitted columns are null."""
    lineage = {"file_name": file_name, "ingest_datetime": loaded_at}
    return [
        {**row, **lineage, "line_no": line_no} for line_no, row in enumerate(rows, 2)
    ]


def make_archive_rows(feed: str, files: Mapping[str, Sequence[str]]) -> list[dict]:
    """Build `landing_lines` rows from a mapping of file names to lines."""
    return [
        {"feed": feed, "file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each given table and create any other missing tables empty."""
    for name, schema in ARROW_SCHEMAS.items():
        table_path = folder / f"{name}.parquet"
        if name in tables or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
            pq.write_table(
                table, table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
            )
    return str(folder)


def write_csv(folder: Path, name: str, *lines: str) -> None:
    """Write a CSV file with a modification time one second after the previous file's."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    arrived_at = make_load_time(1).timestamp() + len(list(folder.iterdir()))
    os.utime(folder / name, (arrived_at, arrived_at))


def list_parquet_files(folder: Path) -> set[Path]:
    """Recursively list the Parquet files under `folder`."""
    return {file for file in folder.rglob("*.parquet") if file.is_file()}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in ARROW_SCHEMAS:
        table_path = Path(data_dir) / f"{name}.parquet"
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def run_reference_sql(data_dir: str, relation: str) -> pa.Table:
    """Run a relation's reference SQL in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(build_query(relation)).to_arrow_table()


def select(data_dir: str, query: str, **relations: str) -> list[tuple]:
    """Run a DuckDB query with each `alias=relation` keyword argument available as a CTE."""
    ctes = ", ".join(
        f"{alias} AS ({build_query(name)})" for alias, name in relations.items()
    )
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {ctes} {query}" if ctes else query)
        .fetchall()
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN equals NaN."""
    actual_rows = sorted(collect_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_match, actual_rows, expected_rows)
    ):
        actual_rows = Counter(map(_row_sort_key, actual_rows))
        expected_rows = Counter(map(_row_sort_key, expected_rows))
        unexpected = list((actual_rows - expected_rows).elements())
        missing = list((expected_rows - actual_rows).elements())
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"
        )


def assert_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_rows(table, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Override Spark session configuration for the duration of a `with` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def event_log(spark: SparkSession, folder: Path):
    """Write Spark's event log to a new directory for the duration of a `with` block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()


def read_task_metrics(folder: Path) -> list[dict]:
    """Return the metrics of each task recorded by `event_log`."""
    events = map(json.loads, (folder / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_rows_read(folder: Path) -> int:
    """Count the rows read from files by the tasks recorded by `event_log`."""
    return sum(
        task["Input Metrics"]["Records Read"] for task in read_task_metrics(folder)
    )


def total_shuffle_write(folder: Path, unit: str) -> int:
    """Return the total shuffle write recorded by `event_log`, in `Records` or `Bytes`."""
    write_metrics = (
        task["Shuffle Write Metrics"] for task in read_task_metrics(folder)
    )
    return sum(metrics[f"Shuffle {unit} Written"] for metrics in write_metrics)


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [
        _format_value(value) for value in row if not isinstance(value, float)
    ]
    return (
        *non_float_values,
        *(f"{value + 0:.7g}" for value in row if isinstance(value, float)),
    )


def _format_value(value) -> str:
    return value.isoformat() if isinstance(value, datetime) else repr(value)


def _rows_match(ours: tuple, theirs: tuple) -> bool:
    return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
