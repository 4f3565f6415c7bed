"""Table storage tests: atomic writes, idempotent replays, time travel and merge cost."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.files import Location, materialize
from smeltery.files.scratch import get_shared_dir
from smeltery.operators import pruning
from smeltery.operators.merge_rules import RunningAggregate, UpsertLatest
from smeltery.streaming.flows import append_stream, copy_changes
from smeltery.tables import AppendTable, KeyedTable, SnapshotTable
from smeltery.tables.append import CHANGE_FEED_PROPERTIES
from tests.support import assert_rows, list_parquet_files, make_df

LATEST_WINS_RULE = UpsertLatest(["key"], ["step"], delete_when="value = 'gone'")


def make_updates_df(spark, *rows) -> DataFrame:
    return make_df(spark, "key string, step int, value string", rows)


def make_bulk_updates_df(spark, start: int, end: int, step: int = 0) -> DataFrame:
    ids_df = spark.range(start, end, numPartitions=2)
    return ids_df.selectExpr(
        "string(id) AS key", f"{step} AS step", "md5(string(id)) AS value"
    )


def make_failing_df(spark) -> DataFrame:
    return make_bulk_updates_df(spark, 0, 100).withColumn(
        "value", F.expr("IF(key = '99', raise_error('x'), '')")
    )


class TestKeyedTable:

    @pytest.mark.parametrize("small_bytes", [0, 10_000, 1 << 24])
    def test_time_travel_and_change_feed_survive_compaction(
        self, spark, folder, small_bytes
    ):
        table = KeyedTable(folder, LATEST_WINS_RULE, small_bytes=small_bytes)
        first_batch = [
            ("same", 1, "x"),
            (None, 1, "x"),
            ("old", 1, "x"),
            ("late", 5, "x"),
        ]
        first_version = table.merge(
            make_updates_df(spark, *first_batch).union(
                make_bulk_updates_df(spark, 0, 2000)
            )
        )
        second_batch = [
            ("same", 2, "x"),
            (None, 2, None),
            ("old", 2, "gone"),
            ("late", 4, "y"),
        ]
        table.merge(make_updates_df(spark, *second_batch, ("new", 2, "z")))
        expected_changes = [
            (None, "x", "update_preimage"),
            (None, None, "update_postimage"),
            ("old", "x", "delete"),
            ("new", "z", "insert"),
        ]
        expected_rows = [
            ("same", 2, "x"),
            (None, 2, None),
            ("late", 5, "x"),
            ("new", 2, "z"),
        ]
        keys_df = make_df(
            spark, "key string", zip([None, "old", "late", "late", "never"])
        )
        assert_rows(table.read_keys(keys_df), expected_rows[1:3])

        for version in (table.version, table.compact()):
            assert_rows(table.read(version).filter("step > 0"), expected_rows)
            assert_rows(
                table.changes(first_version, version, ["key", "value"]),
                expected_changes,
            )
        assert_rows(table.read(first_version).filter("step > 0"), first_batch)
        assert len(table.describe().parts) == 1

    @pytest.mark.parametrize("listed_keys", [0, 9])
    def test_sorted_table_looks_up_keys_by_in_list_or_range_filter(
        self, spark, folder, monkeypatch, listed_keys
    ):
        monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", listed_keys)
        table = KeyedTable(folder, LATEST_WINS_RULE, small_bytes=0, sorted_by=["key"])
        table.merge(
            make_bulk_updates_df(spark, 0, 5000).union(
                make_updates_df(spark, (None, 0, "x"))
            )
        )
        for keys in ([], [None], [None, "17", "4999"]):
            keys_df = make_df(spark, "key string", zip(keys))
            assert_rows(table.read_keys(keys_df).select("key"), zip(keys))

    def test_small_merges_do_not_rewrite_base_part(self, spark, folder):
        table = KeyedTable(folder, LATEST_WINS_RULE, small_bytes=20_000)
        table.merge(make_bulk_updates_df(spark, 0, 20_000))
        (base_part,) = table.describe().parts.items()
        for step in range(1, 4):
            table.merge(
                make_bulk_updates_df(spark, 0, 20_000, step).filter(
                    f"hash(key) % 500 = {step}"
                )
            )
            oldest_part, newest_part = table.describe().parts.items()
            assert oldest_part == base_part
            assert newest_part[1] < oldest_part[1] / 50
        assert table.read().count() == 20_000

    def test_merges_bound_part_count_and_write_amplification(self, spark, folder):
        table = KeyedTable(folder, LATEST_WINS_RULE, small_bytes=0)
        num_merges = 24
        batch_size = 1000
        for i in range(num_merges):
            table.merge(
                make_bulk_updates_df(spark, i * batch_size, (i + 1) * batch_size)
            )
            assert len(table.describe().parts) <= 4
        total_rows_written = spark.read.parquet(f"{folder}/data/*").count()
        full_rewrite_rows = batch_size * num_merges * (num_merges + 1) / 2
        assert total_rows_written < full_rewrite_rows / 2
        assert table.read().count() == num_merges * batch_size

    def test_added_column_is_null_in_existing_rows(self, spark, folder):
        table = KeyedTable(folder, LATEST_WINS_RULE, small_bytes=0)
        table.merge(make_updates_df(spark, ("a", 1, "x")))
        table.merge(
            make_updates_df(spark, ("b", 1, "y")).withColumn("shop", F.lit("web"))
        )
        assert_rows(table.read().select("key", "shop"), [("a", None), ("b", "web")])

    def test_rejects_mismatched_merge_keys(self, spark, folder):
        KeyedTable(folder, LATEST_WINS_RULE).merge(make_updates_df(spark))
        with pytest.raises(ValueError, match="keyed on key"):
            KeyedTable(folder, UpsertLatest(["value"], ["step"])).merge(
                make_updates_df(spark)
            )

    def test_concurrent_write_conflict_fails_later_commit(self, spark, folder):
        table = KeyedTable(folder, LATEST_WINS_RULE)

        def commit_concurrent_merge() -> dict:
            KeyedTable(folder, LATEST_WINS_RULE).merge(
                make_updates_df(spark, ("fast", 1, "x"))
            )
            return {}

        with pytest.raises(FileExistsError):
            table.merge(
                make_updates_df(spark, ("slow", 1, "x")), notes=commit_concurrent_merge
            )
        assert_rows(table.read().select("key"), [("fast",)])

    def test_unused_paths_are_listed_but_not_deleted(self, spark, folder):
        table = KeyedTable(folder, LATEST_WINS_RULE)
        for step in range(3):
            table.merge(make_updates_df(spark, ("a", step, "x")))
        (unused_path,) = table.unused_paths(keep_versions=2)
        assert [Path(unused_path).name] == list(table.describe(1).parts)
        assert table.read(1).count() == 1
        assert_rows(table.history().select("version"), [(1,), (2,), (3,)])


class TestAppendTable:
    def test_segment_append_is_idempotent_even_after_delete(self, spark, folder):
        table = AppendTable(folder)
        for segment in ("one", "one", "two"):
            table.append(make_updates_df(spark, (segment, 1, "x")), segment)
        table.delete(F.col("key") == "one")
        table.append(make_updates_df(spark, ("one", 1, "x")), "one")
        assert_rows(table.read().select("key"), [("two",)])

    def test_delete_keeps_rows_where_predicate_is_false_or_null(self, spark, folder):
        table = AppendTable(folder)
        df = make_updates_df(
            spark, ("a", 1, "x"), ("a", None, "x"), ("a", 3, "x"), ("b", 1, "x")
        )
        table.append_in_segments(df, F.col("key"))
        table.delete(F.col("step") < 2)
        assert_rows(table.read(), [("a", None, "x"), ("a", 3, "x")])
        assert spark.read.parquet(f"{folder}/data").count() == 2

    def test_files_from_previous_run_are_only_logically_deleted(
        self, spark, folder, tmp_path
    ):
        AppendTable(folder).append(make_updates_df(spark, ("a", 1, "x")), "earlier")
        files_before = list_parquet_files(tmp_path)
        reopened_table = AppendTable(folder)
        reopened_table.delete(F.lit(True))
        assert reopened_table.read().isEmpty()
        assert list_parquet_files(tmp_path) == files_before
        assert [Path(path).name for path in reopened_table.unused_paths()] == [
            "_segment=earlier"
        ]

    def test_stream_resumes_after_segment_deletion(self, spark, folder):
        source = AppendTable(folder / "source")
        sink = AppendTable(folder / "copy")
        source.append(make_updates_df(spark, ("a", 1, "x")))
        append_stream(source.stream(), sink)
        source.delete(F.col("key") == "a")
        source.append(make_updates_df(spark, ("b", 2, "y")))
        append_stream(source.stream(), sink)
        assert_rows(sink.read().select("key"), [("a",), ("b",)])

    def test_segment_tombstone_is_pruned_after_directory_removal(self, spark, folder):
        table = AppendTable(folder)
        for key in "abc":
            table.append(make_updates_df(spark, (key, 1, "x")), key)
            table.delete(F.col("key") == key)
        assert table.describe().retired == ["c"]

    def test_late_change_feed_consumer_gets_insert_and_delete_events(
        self, spark, folder
    ):
        table = AppendTable(folder / "t", CHANGE_FEED_PROPERTIES)
        sink = AppendTable(folder / "r")
        table.append(make_updates_df(spark, ("a", 1, "x"), ("b", 2, "y")))
        table.delete(F.col("key") == "a")
        copy_changes(table, sink)
        table.append(make_updates_df(spark, ("c", 3, "z")))
        for _ in range(2):
            copy_changes(table, sink)
        inserts = [("a", 1, "x", 1), ("b", 2, "y", 1), ("c", 3, "z", 3)]
        expected = [("delete", "a", 1, "x", 2), *(("insert", *row) for row in inserts)]
        assert_rows(sink.read(), expected)
        with pytest.raises(ValueError, match="change feed"):
            sink.changes(0, 1)

    def test_change_feed_reads_only_committed_deletes_with_constant_scan_count(
        self, spark, folder, monkeypatch
    ):
        table = AppendTable(folder, CHANGE_FEED_PROPERTIES)
        scan_counts = []
        table.append(
            make_updates_df(spark, ("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x"))
        )
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(table, "_replace", None)
            table.delete(F.col("key") == "c")
        for key in "ab":
            table.delete(F.col("key") == key)
            plan = table.changes(0, 3)._jdf.queryExecution().optimizedPlan()
            scan_counts.append(plan.collectLeaves().size())
        assert scan_counts[0] == scan_counts[1]
        changes_df = table.changes(1, 3).select("change_type", "key", "change_no")
        assert_rows(changes_df, [("delete", "a", 2), ("delete", "b", 3)])

    def test_append_path_lookups_do_not_grow_with_version_count(
        self, spark, folder, monkeypatch
    ):
        table = AppendTable(folder)
        lookups = []
        original_exists = Location.exists
        table.create(make_updates_df(spark).schema)
        monkeypatch.setattr(Location, "names", None)
        monkeypatch.setattr(
            Location,
            "exists",
            lambda path: lookups.append(path) or original_exists(path),
        )
        lookup_counts = []
        for _ in range(2):
            for i in range(20):
                table.record(filler=i)
            lookups.clear()
            table.append(make_updates_df(spark))
            lookup_counts.append(len(lookups))
        assert lookup_counts[0] == lookup_counts[1] < 8
        assert AppendTable(folder).version == 43


@pytest.mark.parametrize(
    ("table_type", "arguments", "write"),
    [
        (AppendTable, [], "append"),
        (KeyedTable, [LATEST_WINS_RULE], "merge"),
        (SnapshotTable, [], "replace"),
    ],
)
def test_failed_write_is_not_visible_to_readers(
    spark, folder, table_type, arguments, write
):
    table = table_type(folder / "odd [name] {here}", *arguments)
    with pytest.raises(FileNotFoundError):
        table.read()
    getattr(table, write)(make_updates_df(spark, ("a", 1, "x")))
    with pytest.raises(PySparkException):
        getattr(table, write)(make_failing_df(spark))
    assert_rows(table.read(), [("a", 1, "x")])


def test_snapshot_replaces_previous_version_and_preserves_column_order(spark, folder):
    table = SnapshotTable(folder).replace(make_updates_df(spark, ("old", 1, "x")))
    rows = [("a", 2024, ""), ("b", None, None)]
    table.replace(make_updates_df(spark, *rows), partition_by=["step"], reason="rerun")
    assert_rows(table.read(), rows)
    assert len(table.folder().partitions()) == 2
    assert table.describe().notes == {"reason": "rerun"}
    assert_rows(table.read(1), [("old", 1, "x")])


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_discard_rejects_caller_supplied_paths(folder):
    (folder / "theirs").write_text("keep")
    for external_path in (folder, folder / "theirs"):
        with pytest.raises(PermissionError):
            external_path.discard()
    folder.new_child("ours").make_folder().publish_as(folder / "renamed").discard()
    assert folder.names() == ["theirs"]


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
