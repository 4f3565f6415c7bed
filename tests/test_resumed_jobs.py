"""Test that stateful jobs produce the same result from incremental loads as from a full load."""

from __future__ import annotations

import math
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery import FEEDS, jobs
from smeltery.tables import KeyedTable, keyed
from tests import hostile_data
from tests.support import (
    make_archive_rows,
    assert_rows,
    assert_table,
    make_load_time,
    customer,
    event_log,
    list_parquet_files,
    load,
    order,
    count_rows_read,
    run_reference_sql,
    write_tables,
)

RESUMABLE_JOBS = [
    "silver_crm_sales",
    "silver_erp_locations",
    "upsert_order_lines",
    "upsert_products_by_start_date",
    "upsert_products_with_deletes",
    "upsert_customers_keep_known",
    "customer_history_type2",
    "expectation_quarantine",
    "stream_daily_revenue",
    "stream_dim_customers",
    "stream_facts_late_customers",
    "stream_drop_resent_rows",
    "stream_feed_health",
]


class SimulatedCrash(Exception):
    pass


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_out_of_order_incremental_loads_match_full_load(spark, tmp_path, name):
    tables = hostile_data.generate_tables(seed=2)
    job = getattr(jobs, name)
    root = tmp_path / "root"
    for offset in range(2):
        batch = {feed.name: tables[feed.name][offset::2] for feed in FEEDS}
        data_dir = write_tables(tmp_path / "data", **batch)
        job(spark, data_dir, root=str(root))

    files_before_rerun = list_parquet_files(root)
    result_df = job(spark, data_dir, root=str(root))
    assert list_parquet_files(root) == files_before_rerun
    assert_table(
        result_df.drop("silver_processed_timestamp"), run_reference_sql(data_dir, name)
    )


@pytest.mark.parametrize(
    ("name", "last_table"),
    [
        ("stream_daily_revenue", "totals"),
        ("stream_dim_customers", "dimension"),
        ("stream_facts_late_customers", "fact"),
        ("stream_feed_health", "feed_health"),
    ],
)
def test_rows_are_applied_exactly_once_despite_crash_before_or_after_merge(
    spark, hostile, tmp_path, monkeypatch, name, last_table
):
    job = getattr(jobs, name)
    original_merge = KeyedTable.merge

    def crash_before(table, *args, **kwargs):
        if table.location.path.endswith(last_table):
            raise SimulatedCrash
        return original_merge(table, *args, **kwargs)

    def crash_after(table, *args, **kwargs):
        version = original_merge(table, *args, **kwargs)
        if table.location.path.endswith(last_table):
            raise SimulatedCrash
        return version

    for failing_merge in (crash_before, crash_after):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(KeyedTable, "merge", failing_merge)
            job(spark, hostile, root=str(tmp_path))
    assert_table(
        job(spark, hostile, root=str(tmp_path)), run_reference_sql(hostile, name)
    )


def test_correction_retracts_extreme_amounts_without_precision_loss(spark, tmp_path):
    def run(month: int, *orders: dict):
        data_dir = write_tables(
            tmp_path / "data", crm_sales=load(orders, make_load_time(month))
        )
        return jobs.stream_daily_revenue(spark, data_dir, str(tmp_path / "root"))

    amounts = {
        "small": 0.1,
        "huge": 1e12,
        "absurd": 1e300,
        "nan": math.nan,
        "endless": math.inf,
    }
    run(
        1,
        *(order(name, sls_sales=amounts[name]) for name in amounts),
        order("alone", 20250102),
    )
    corrected = [
        order(name, 20250103, sls_sales=1.0) for name in [*amounts, "alone"][1:]
    ]
    assert_rows(
        run(2, *corrected),
        [(date(2025, 1, 1), 1, 0, 0.1), (date(2025, 1, 3), 5, 0, 5.0)],
    )


def test_order_is_published_immediately_and_repaired_when_customer_arrives_late(
    spark, tmp_path
):
    def run(**tables):
        data_dir = write_tables(tmp_path / "data", **tables)
        facts_df = jobs.stream_facts_late_customers(
            spark, data_dir, str(tmp_path / "root"), batches=1
        )
        return facts_df.select("customer_key", "status")

    assert_rows(
        run(crm_sales=load([order("O1", sls_cust_id=7)], make_load_time(3))),
        [(None, "unresolved")],
    )
    assert_rows(
        run(crm_customers=load([customer(7)], make_load_time(5))), [(7, "repaired")]
    )
    assert_rows(
        run(crm_customers=load([customer(7)], make_load_time(3))), [(7, "direct")]
    )


def test_small_batches_rewrite_only_affected_customers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    keys = [uuid4().hex for _ in range(5000)]
    initial_locations = [{"cid": key, "cntry": "DE"} for key in keys]
    initial_customers = [customer(n, key) for n, key in enumerate(keys)] + [
        customer(-1, keys[1])
    ]
    updates = [customer(2, keys[3]), customer(4, None)]

    def run(month: int, customers: list[dict], locations: list[dict]):
        data_dir = write_tables(
            tmp_path / "data",
            crm_customers=load(customers, make_load_time(month)),
            erp_locations=load(locations, make_load_time(month)),
        )
        result_df = jobs.stream_dim_customers(
            spark, data_dir, str(tmp_path / "root"), batches=1
        )
        assert_table(result_df, run_reference_sql(data_dir, "stream_dim_customers"))
        return list_parquet_files(
            tmp_path / "root" / "customer_dimension" / "dimension"
        )

    initial_files = run(1, initial_customers, initial_locations)
    new_files = (
        run(2, updates, [{"cid": keys[1], "cntry": "US"}, {"cid": None}])
        - initial_files
    )
    rewritten_df = spark.read.parquet(*map(str, new_files)).select("customer_id")
    assert_rows(rewritten_df, [(-1,), (1,), (2,), (4,)])


def test_single_export_file_is_processed_in_multiple_micro_batches(
    spark, tiny_data, tmp_path
):
    jobs.stream_facts_late_customers(spark, tiny_data, str(tmp_path))
    checkpoints = list((tmp_path / "sales_fact" / "fact" / "_checkpoints").iterdir())
    assert [len(list(path.glob("commits/[0-9]*"))) for path in checkpoints] == [3, 3]


def test_single_part_directory_is_processed_in_multiple_micro_batches(
    spark, hostile, tmp_path
):
    jobs.stream_dim_customers(spark, hostile, str(tmp_path))
    checkpoints = list(
        (tmp_path / "customer_dimension" / "dimension" / "_checkpoints").iterdir()
    )
    assert [len(list(path.glob("commits/[0-9]*"))) for path in checkpoints] == [3, 3, 3]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("stream_daily_revenue", {}),
        ("stream_drop_resent_rows", {}),
        ("stream_dim_customers", {"batches": 1}),
        ("stream_facts_late_customers", {"batches": 1}),
    ],
)
def test_small_batch_avoids_full_table_scan(
    spark, tmp_path, monkeypatch, name, options
):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    num_rows = 100_000

    def run(month: int, ids: range) -> DataFrame:
        orders = [order(f"O{n}", sls_cust_id=n, sls_quantity=month) for n in ids]
        locations = [{"cid": f"CU{n}", "cntry": str(month)} for n in ids]
        data_dir = write_tables(
            tmp_path / "data",
            crm_sales=load(orders, make_load_time(month)),
            crm_customers=load(
                [customer(n, f"CU{n}") for n in ids], make_load_time(month, 2)
            ),
            erp_locations=load(locations, make_load_time(month)),
        )
        return getattr(jobs, name)(spark, data_dir, str(tmp_path / "root"), **options)

    run(1, range(num_rows))
    with event_log(spark, tmp_path / "log"):
        result_df = run(2, range(0, num_rows, num_rows // 5))
    assert 0 < count_rows_read(tmp_path / "log") < num_rows / 8
    assert_table(result_df, run_reference_sql(str(tmp_path / "data"), name))


def test_enriched_lines_keep_dimension_values_from_append_time(spark, tmp_path):
    for month, customers in ((1, []), (2, [customer(7)])):
        data_dir = write_tables(
            tmp_path / "data",
            crm_sales=load([order(f"O{month}", sls_cust_id=7)], make_load_time(month)),
            crm_customers=load(customers, make_load_time(month)),
        )
        enriched_df = jobs.stream_sales_enriched(
            spark, data_dir, str(tmp_path / "root")
        )
    assert_rows(
        enriched_df.select("sls_ord_num", "customer_key"), [("O1", None), ("O2", 7)]
    )


def test_customer_surrogate_keys_are_stable_across_runs(spark, tmp_path):
    for month, customer_ids in ((6, [30, 10]), (1, [10, 20]), (2, [])):
        customers = load(map(customer, customer_ids), make_load_time(month))
        data_dir = write_tables(tmp_path / "data", crm_customers=customers)
        keys_df = jobs.customer_surrogate_keys(spark, data_dir, str(tmp_path / "root"))
    assert_rows(
        keys_df.select("customer_sk", "customer_id"),
        [(0, None), (1, 30), (2, 10), (3, 20)],
    )


def test_initial_schema_is_preserved_when_earlier_file_arrives_late(spark, tmp_path):
    for file_name, value in (("b.csv", "1"), ("a.csv", "one")):
        lines = make_archive_rows("feed", {file_name: ["id", value]})
        data_dir = write_tables(tmp_path / "data", landing_lines=lines)
        types_df = jobs.ingest_infer_schema(spark, data_dir, str(tmp_path / "root"))
    assert_rows(types_df, [("feed", "id", 0, "int", "string", 2)])


def test_export_is_partitioned_by_year_and_idempotent(spark, hostile, tmp_path):
    for _ in range(2):
        export_df = jobs.sales_wide_export(spark, hostile, str(tmp_path))
    assert_table(export_df, run_reference_sql(hostile, "sales_wide_export"))
    partitions = {file.split("/")[-2] for file in export_df.inputFiles()}
    assert (
        len(partitions)
        == export_df.agg(F.count_distinct(F.struct("order_year"))).first()[0]
        > 1
    )
