"""Tests for the shuffle and storage size of a merge, using synthetic orders."""

from __future__ import annotations

from smeltery.operators.merge_rules import UpsertLatest
from smeltery.operators.ranking import latest_per_key
from smeltery.tables import KeyedTable
from tests.support import assert_rows, event_log, total_shuffle_write, collect_tuples


def test_merge_clusters_adjacent_keys_for_better_compression(spark, folder, tmp_path):
    lines_df = spark.range(40_000, numPartitions=2).selectExpr(
        "format_string('OR%08d', id DIV 2) AS key",
        "id AS line",
        "md5(string(id DIV 400)) AS file",
    )
    table = KeyedTable(folder / "table", UpsertLatest(["key"], ["line"]))
    baseline_dir = folder / "plain"
    with event_log(spark, tmp_path / "merge"):
        table.merge(lines_df)
    with event_log(spark, tmp_path / "scatter"):
        latest_per_key(lines_df, ["key"], ["line"]).write.parquet(baseline_dir.path)
    assert_rows(table.read(), collect_tuples(lines_df.filter("line % 2 = 1")))
    assert total_shuffle_write(tmp_path / "merge", "Bytes") < 0.7 * total_shuffle_write(
        tmp_path / "scatter", "Bytes"
    )
    assert sum(table.describe().parts.values()) < 0.7 * baseline_dir.size()
