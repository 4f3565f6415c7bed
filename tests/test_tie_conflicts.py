"""Tests for task sizing in upsert tie conflict detection, using synthetic rows."""

from __future__ import annotations

from smeltery import jobs
from smeltery.operators import spreading
from tests.support import (
    assert_rows,
    make_load_time,
    event_log,
    load,
    read_task_metrics,
    write_tables,
)


def test_shuffle_records_per_task_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 500, raising=False)
    locations = [{"cid": f"CU{n}", "cntry": "DE"} for n in range(10_000)]
    locations += [{"cid": "CU1", "cntry": "US"}, {"cid": "CU2", "cntry": "DE"}]
    data_dir = write_tables(
        tmp_path / "data", erp_locations=load(locations, make_load_time(1))
    )
    with event_log(spark, tmp_path / "log"):
        conflicts_df = jobs.upsert_tie_conflicts(spark, data_dir).drop(
            "ingest_datetime", "file_name"
        )
        assert_rows(conflicts_df, [("erp_locations", "CU1", 2, 2, True)])
    shuffle_reads = [
        task["Shuffle Read Metrics"] for task in read_task_metrics(tmp_path / "log")
    ]
    assert 0 < max(metrics["Total Records Read"] for metrics in shuffle_reads) < 750
