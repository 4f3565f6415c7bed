"""Tests for expectation metrics and violation handling in batch and streaming jobs."""

from __future__ import annotations

import pytest

from smeltery import jobs
from smeltery.operators import expectations
from smeltery.operators.expectations import (
    Expectation,
    ExpectationFailed,
    ExpectationObserver,
)
from smeltery.operators.merge_rules import UpsertLatest
from smeltery.streaming.flows import read_expectation_metrics, upsert_stream
from smeltery.tables import AppendTable, KeyedTable
from tests.support import assert_rows, make_load_time, make_df, load, write_tables

AMOUNTS = [(1, 5), (2, -5), (3, None), (4, 500)]
EXPECTED_COUNTS = {
    "rule": "positive",
    "total": 4,
    "passed": 2,
    "failed": 1,
    "null_rows": 1,
}


@pytest.fixture
def source(spark, folder) -> AppendTable:
    table = AppendTable(folder / "source")
    table.append(make_df(spark, "id int, amount int", AMOUNTS))
    return table


@pytest.fixture
def target(folder) -> KeyedTable:
    return KeyedTable(folder / "target", UpsertLatest(["id"], ["amount"]))


def expect_positive_amount(on_violation: str) -> Expectation:
    return Expectation("positive", "amount > 0", on_violation)


def get_rule_counts(table: KeyedTable):
    return read_expectation_metrics(table).drop("version", "committed_at")


def test_warn_keeps_all_rows_and_records_metrics_without_second_scan(
    source, target, monkeypatch
):
    monkeypatch.delattr(expectations, "measure")
    for _ in range(2):
        upsert_stream(source.stream(), target, [expect_positive_amount("warn")])
    assert_rows(target.read(), AMOUNTS)
    assert_rows(get_rule_counts(target), [tuple(EXPECTED_COUNTS.values())])


def test_dropped_rows_are_quarantined_with_first_violated_rule(source, target, folder):
    rules = [
        expect_positive_amount("drop"),
        Expectation("modest", "abs(amount) < 10 AND id != 2", "drop"),
    ]
    quarantine = AppendTable(folder / "quarantine")
    upsert_stream(source.stream(), target, rules, quarantine)
    assert_rows(target.read(), [(1, 5)])
    assert_rows(
        quarantine.read(),
        [(2, -5, "positive"), (3, None, "positive"), (4, 500, "modest")],
    )


@pytest.mark.parametrize("condition", ["id > 100", "false"])
def test_metrics_are_recorded_when_all_rows_are_dropped(source, target, condition):
    upsert_stream(source.stream(), target, [Expectation("never", condition, "drop")])
    assert target.read().isEmpty()
    assert_rows(get_rule_counts(target), [("never", 4, 0, 4, 0)])


def test_failed_batch_is_not_committed_and_is_retried_on_next_run(source, target):
    with pytest.raises(ExpectationFailed, match="2 of 4 rows break positive"):
        upsert_stream(source.stream(), target, [expect_positive_amount("fail")])
    assert not target.exists()
    upsert_stream(source.stream(), target, [expect_positive_amount("drop")])
    assert_rows(target.read(), [(1, 5), (4, 500)])


def test_recomputed_tasks_are_not_double_counted(source):
    observer = ExpectationObserver(source.read(), [expect_positive_amount("warn")])
    # A global sort evaluates its input twice: once to sample range boundaries and once to sort.
    observer.rows.orderBy("amount").write.format("noop").mode("append").save()
    assert observer.check() == [EXPECTED_COUNTS]


def test_rejects_unknown_violation_action():
    with pytest.raises(ValueError, match="on_violation"):
        expect_positive_amount("ignore")


def test_quality_gate_accepts_load_exactly_at_failure_threshold(spark, tmp_path):
    def make_sales(num_failing: int) -> list[dict]:
        date_keys = [0] * num_failing + [20250101] * (1000 - num_failing)
        return [
            {"sls_ord_num": str(n), "sls_order_dt": key}
            for n, key in enumerate(date_keys)
        ]

    data_dir = write_tables(
        tmp_path,
        crm_sales=load(make_sales(7), make_load_time(1))
        + load(make_sales(8), make_load_time(2)),
    )
    result_df = jobs.expectation_fail_gate(spark, data_dir, max_failing_percent=0.7)
    assert_rows(
        result_df.select("failing_rows", "accepted", "silver_rows"),
        [(7, True, 1000), (8, False, 0)],
    )
