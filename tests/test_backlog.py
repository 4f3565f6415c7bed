"""Tests for write amplification when processing a backlog of synthetic orders."""

from __future__ import annotations

from smeltery import jobs
from smeltery.tables import keyed
from tests.support import (
    assert_table,
    make_load_time,
    load,
    order,
    run_reference_sql,
    write_tables,
)


def test_order_backlog_is_rewritten_once_not_per_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    orders = [order(f"O{n}", sls_cust_id=n) for n in range(1000)]
    data_dir = write_tables(
        tmp_path / "data", crm_sales=load(orders, make_load_time(1))
    )
    facts_df = jobs.stream_facts_late_customers(
        spark, data_dir, str(tmp_path / "root"), batches=4
    )
    assert_table(facts_df, run_reference_sql(data_dir, "stream_facts_late_customers"))
    written_files = (tmp_path / "root" / "sales_fact" / "fact" / "data").rglob(
        "*.parquet"
    )
    assert spark.read.parquet(*map(str, written_files)).count() == 2 * len(orders)
