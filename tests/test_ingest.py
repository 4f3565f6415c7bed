"""Tests for landing CSV files and exactly-once streaming ingestion into bronze."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql.types import StructType

from smeltery import jobs
from smeltery.sources.archive import ARCHIVE_SCHEMA, land_files
from smeltery.sources.landing import LandingFolder
from smeltery.streaming.ingest import ingest_files, promote_column
from smeltery.tables import AppendTable
from smeltery.tables.append import SEGMENT
from tests.support import (
    assert_rows,
    list_parquet_files,
    make_df,
    select,
    collect_tuples,
    write_csv,
)


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing" / "feed"


@pytest.fixture
def table(folder) -> AppendTable:
    return AppendTable(folder / "bronze")


@pytest.fixture
def ingest(folder, table):
    def run(
        schema_ddl: str | None = "id int, note string",
        min_split_bytes=1 << 22,
        **options,
    ) -> None:
        landing = LandingFolder(folder / "landing" / "feed", min_split_bytes)
        ingest_files(
            landing, table, schema_ddl and StructType.fromDDL(schema_ddl), **options
        )

    return run


def test_each_run_ingests_only_new_files(inbox, table, ingest, tmp_path):
    write_csv(inbox, "b.csv", "id,note", "1,x", "", "1,x")
    ingest()
    write_csv(inbox, "a.csv", "NOTE,ID,shop", "y,2,web")
    ingest("id string")
    files_before = list_parquet_files(tmp_path)
    ingest()

    assert list_parquet_files(tmp_path) == files_before
    assert_rows(
        table.read().drop("ingest_datetime"),
        [
            (1, "x", None, "b.csv", 2, f"file:{inbox}/b.csv", 1),
            (1, "x", None, "b.csv", 4, f"file:{inbox}/b.csv", 1),
            (2, "y", '{"shop":"web"}', "a.csv", 2, f"file:{inbox}/a.csv", 2),
        ],
    )


def test_batches_process_oldest_files_first_and_skip_empty_files(inbox, table, ingest):
    for name in ("d", "c", "b", "a"):
        write_csv(inbox, f"{name}.csv", "id", *(["1"] if name != "b" else []))
    write_csv(inbox, "nothing.csv")
    ingest(files_per_batch=2)
    batches_df = table.read(with_segment=True).selectExpr(
        f"int(right({SEGMENT}, 9))", "file_name"
    )
    assert_rows(batches_df, [(0, "d.csv"), (0, "c.csv"), (1, "a.csv")])


def test_batch_replay_after_crash_is_idempotent(inbox, table, ingest):
    batch_ids = []

    def crash_once(batch):
        batch_ids.append(batch.number)
        if batch_ids == [0, 1]:
            raise SimulatedCrash

    for file_no in range(3):
        write_csv(inbox, f"{file_no}.csv", "id", str(file_no))
    with pytest.raises(SimulatedCrash):
        ingest(after_write=crash_once)
    assert_rows(table.read().select("id"), [(0,), (1,)])

    ingest(after_write=crash_once)
    assert batch_ids == [0, 1, 1, 2]
    assert_rows(table.read().select("id", "run_no"), [(0, 1), (1, 1), (2, 1)])


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_file_chunks_and_input_splits_preserve_rows_and_line_numbers(
    spark, folder, table, ingest, files_per_batch
):
    line_counts = {"long.csv": 3000, "_odd: 100%+é.csv": 1500, "short.csv": 2}
    expected = [
        (n, name, n)
        for name, count in line_counts.items()
        for n in range(2, count + 1)
        if n % 7
    ]
    lines = [
        (
            "feed",
            name,
            n,
            "note,id" if n == 1 else f"{'x' * (n % 50)},{n}" if n % 7 else "",
        )
        for name, count in line_counts.items()
        for n in range(count, 0, -1)
    ]
    for _ in range(2):
        land_files(
            make_df(spark, ARCHIVE_SCHEMA, lines),
            folder / "landing",
            lines_per_piece=250,
        )
    ingest(min_split_bytes=1000, files_per_batch=files_per_batch)
    assert_rows(table.read().select("id", "file_name", "line_no"), expected)


def test_chunks_are_valid_csv_files_and_load_from_subdirectory(
    spark, folder, table, ingest
):
    lines = [("2026", "a.csv", n, str(n) if n > 1 else "id") for n in range(1, 300_001)]
    land_files(make_df(spark, ARCHIVE_SCHEMA, lines), folder / "landing" / "feed")
    csv_df = spark.read.csv(f"{folder}/landing/feed/2026", header=True)
    assert_rows(
        csv_df.selectExpr("count(DISTINCT int(id))", "count(*)"), [(299_999, 299_999)]
    )

    ingest()
    bronze_df = table.read(with_segment=True).filter(
        "id = line_no AND file_name = 'a.csv'"
    )
    chunks_df = bronze_df.selectExpr(
        f"int(right({SEGMENT}, 9))", "substring_index(source_path, '/', -2)"
    )
    assert_rows(
        chunks_df.toDF("batch", "piece").groupBy("batch", "piece").count(),
        [(0, "2026/a.csv", 249_998), (0, "2026/a.csv~000001~piece.csv", 50_001)],
    )


def test_files_with_chunk_like_names_load_as_separate_files(
    spark, folder, table, ingest
):
    names = ["piece.csv", "a.csv", "a.csv~000001~piece.csv", "v"]
    lines = [
        ("feed", name, n, text) for name in names for n, text in ((1, "id"), (2, "7"))
    ]
    land_files(make_df(spark, ARCHIVE_SCHEMA, lines), folder / "landing")
    ingest(files_per_batch=9)
    assert_rows(
        table.read().select("file_name", "line_no"), [(name, 2) for name in names]
    )


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_schema_is_inferred_from_oldest_nonempty_file(
    inbox, table, ingest, files_per_batch
):
    write_csv(inbox, "empty.csv")
    write_csv(inbox, "b.csv", "id,v", "1,2")
    write_csv(inbox, "a.csv", "id,w", "one,2.5")
    ingest(schema_ddl=None, files_per_batch=files_per_batch)
    assert table.read().dtypes[:2] == [("id", "int"), ("v", "int")]


def test_large_file_is_read_in_parallel(spark, inbox, table, ingest):
    write_csv(inbox, "long.csv", "id", *map(str, range(2, 5000)))
    ingest(min_split_bytes=1000)
    assert_rows(table.read().select("id", "line_no"), [(n, n) for n in range(2, 5000)])
    assert len(table.read().inputFiles()) >= min(
        spark.sparkContext.defaultParallelism, 20
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_handles_bom_and_crlf_in_plain_and_gzip_files(
    inbox, table, ingest, files_per_batch
):
    content = "\ufeffid,note\r\n1,é\r\n".encode()
    inbox.mkdir(parents=True)
    (inbox / "a.csv").write_bytes(content)
    (inbox / "b.csv.gz").write_bytes(gzip.compress(content))
    ingest(files_per_batch=files_per_batch)
    assert_rows(
        table.read().select("id", "note", "_rescued_data"), [(1, "é", None)] * 2
    )


def test_inferred_schema_is_persisted_and_enforced_on_later_files(inbox, table, ingest):
    write_csv(inbox, "1.csv", "Unit.Price,id,file_name,_own", "2.5,1,theirs,z")
    ingest(schema_ddl=None)
    write_csv(inbox, "2.csv", "id,unit.price", "two,3")
    ingest(schema_ddl=None)
    assert table.read().dtypes[:2] == [("unit.price", "double"), ("id", "int")]
    assert_rows(
        table.read().drop("line_no", "ingest_datetime", "source_path", "run_no"),
        [
            (2.5, 1, '{"file_name":"theirs","_own":"z"}', "1.csv"),
            (3.0, None, '{"id":"two"}', "2.csv"),
        ],
    )


def test_promoted_column_is_backfilled_then_loaded_directly(inbox, table, ingest):
    write_csv(inbox, "1.csv", "id", "1")
    write_csv(inbox, "2.csv", "id,shop,more", "2,web,", "3,,m")
    ingest()
    write_csv(inbox, "2.csv", "id", "404")
    promote_column(table, "shop")
    version = table.version
    promote_column(table, "SHOP")
    assert table.version == version
    write_csv(inbox, "3.csv", "shop,id", "phone,4")
    ingest()

    assert_rows(
        table.read().select("id", "shop", "_rescued_data"),
        [
            (1, None, None),
            (2, "web", None),
            (3, None, '{"more":"m"}'),
            (4, "phone", None),
        ],
    )


def test_undeclared_feed_without_files_is_empty(spark, empty):
    assert jobs.ingest_undeclared_feed(spark, empty).isEmpty()


def test_undeclared_feed_infers_types_from_first_file(spark, tiny_data):
    df = jobs.ingest_undeclared_feed(spark, tiny_data, feed_name="crm_products")
    assert df.dtypes[:-3] == select(
        tiny_data,
        """SELECT column_name, first_type FROM types
           WHERE feed = 'crm_products' AND position IS NOT NULL ORDER BY position""",
        types="ingest_infer_schema",
    )
    expected = select(
        tiny_data, "SELECT prd_nm, file_name FROM t", t="landed_crm_products"
    )
    assert sorted(collect_tuples(df.select("prd_nm", "file_name")), key=repr) == sorted(
        expected, key=repr
    )
