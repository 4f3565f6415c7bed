"""Job tests on small synthetic datasets with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyarrow.parquet import ParquetFile

from smeltery import FEEDS, Warehouse, jobs
from smeltery.jobs.building.extensions import EVENTS_FEED
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES
from tests.support import (
    make_archive_rows,
    assert_rows,
    make_load_time,
    customer,
    list_parquet_files,
    load,
    order,
    run_reference_sql,
    write_tables,
)


def test_volume_anomalies_report_every_day_of_outage(spark, tmp_path):
    def make_daily_loads(rows_per_day: dict[int, int]) -> list[dict]:
        return [
            row
            for day in rows_per_day
            for row in load(
                [{}] * rows_per_day[day], make_load_time(1) + timedelta(day)
            )
        ]

    def make_alert(
        feed: str, day: int, row_count: int = 0, anomaly_type: str = "silent"
    ) -> tuple:
        return feed, date(2025, 1, 1) + timedelta(day), row_count, 10.0, anomaly_type

    data_dir = write_tables(
        tmp_path,
        crm_sales=make_daily_loads(dict.fromkeys(range(40), 10)),
        crm_products=make_daily_loads(dict.fromkeys([*range(30), *range(91, 100)], 10)),
        crm_customers=make_daily_loads(
            dict.fromkeys(range(100), 10) | {3: 99, 50: 2, 60: 41, 70: 40}
        ),
        erp_customers=make_daily_loads(dict.fromkeys(range(0, 100, 7), 10)),
    )
    other_alerts = [
        make_alert("crm_customers", 50, 2, "drop"),
        make_alert("crm_customers", 60, 41, "spike"),
    ]
    other_alerts += [make_alert("crm_products", day) for day in range(30, 91)]
    sales_outage_alerts = [make_alert("crm_sales", day) for day in range(40, 100)]
    assert_rows(
        jobs.load_volume_anomalies(spark, data_dir), other_alerts + sales_outage_alerts
    )

    next_day_df = jobs.load_volume_anomalies(spark, data_dir, until=date(2025, 4, 11))
    next_day_alerts = [
        make_alert(feed, 100) for feed in ("crm_sales", "crm_products", "crm_customers")
    ]
    assert_rows(next_day_df, other_alerts + sales_outage_alerts + next_day_alerts)


def test_duplicate_load_detection_requires_identical_rows_in_same_order(
    spark, tmp_path
):
    lines = [{"cid": "A", "cntry": None}, {"cid": "B", "cntry": "DE"}]
    loads = [
        lines,
        lines[::-1],
        [{"cid": None, "cntry": "A"}, lines[1]],
        lines[:1],
        lines,
    ]
    rows = [
        row
        for n, records in enumerate(loads, 1)
        for row in load(records, make_load_time(n), f"{n}.csv")
    ]
    assert_rows(
        jobs.repeated_loads(spark, write_tables(tmp_path, erp_locations=rows)),
        [
            (
                "erp_locations",
                make_load_time(5),
                "5.csv",
                2,
                1,
                make_load_time(1),
                "1.csv",
            )
        ],
    )


def test_repair_derives_sales_quantity_or_price_from_other_two(spark, tmp_path):
    cases = {
        (20.0, 2, 10.0): (20.0, 2, 10.0, "none"),
        (-20.0, -2, 10.0): (-20.0, -2, 10.0, "none"),
        (99.0, 2, 10.0): (20.0, 2, 10.0, "sls_sales"),
        (20.0, 2, None): (20.0, 2, 10.0, "sls_price"),
        (30.0, 0, 10.0): (30.0, 3, 10.0, "sls_quantity"),
        (25.0, None, 10.0): (25.0, None, 10.0, "impossible"),
    }
    columns = ("sls_sales", "sls_quantity", "sls_price")
    sales = [order(str(amounts), **dict(zip(columns, amounts))) for amounts in cases]
    data_dir = write_tables(tmp_path, crm_sales=load(sales, make_load_time(1)))
    repaired_df = jobs.order_lines_repaired(spark, data_dir)
    assert_rows(repaired_df.select(*columns, "repair"), cases.values())


def test_order_joins_customer_version_as_of_load_time(spark, tmp_path):
    status_by_month = {2: "S", 3: "S", 4: "M"}
    data_dir = write_tables(
        tmp_path,
        crm_customers=[
            load(
                [customer(7, cst_marital_status=status_by_month[n])], make_load_time(n)
            )[0]
            for n in status_by_month
        ],
        crm_sales=[
            load([order(f"O{n}", sls_cust_id=7)], make_load_time(n))[0]
            for n in (1, 3, 4)
        ],
    )
    orders_df = jobs.orders_with_customer_version(spark, data_dir)
    assert_rows(
        orders_df.select("sls_ord_num", "version_no", "cst_marital_status"),
        [("O1", None, None), ("O3", 1, "Single"), ("O4", 2, "Married")],
    )


def test_sales_change_feed_emits_updates_and_skips_unchanged_rows(spark, tmp_path):
    before = [
        order("same", sls_quantity=1),
        order("fixed", sls_quantity=1),
        order("old"),
    ]
    after = [
        order("same", sls_quantity=1),
        order("fixed", sls_quantity=2),
        order("new"),
    ]
    data_dir = write_tables(
        tmp_path,
        crm_sales=load(before, make_load_time(6, 30)) + load(after, make_load_time(7)),
    )
    changes_df = jobs.change_feed_sales(spark, data_dir)
    expected_updates = [
        ("fixed", 1, "update_preimage"),
        ("fixed", 2, "update_postimage"),
    ]
    assert_rows(
        changes_df.select("sls_ord_num", "sls_quantity", "change_type"),
        [*expected_updates, ("new", None, "insert")],
    )


def test_mid_month_purge_removes_rows_from_bronze_files_but_not_silver(spark, tmp_path):
    load_times = {
        "early": make_load_time(3, 14),
        "kept": make_load_time(3, 15),
        "late": make_load_time(8),
    }
    sales = [
        load([order(order_number)], loaded_at)[0]
        for order_number, loaded_at in load_times.items()
    ]
    data_dir = write_tables(tmp_path / "data", crm_sales=sales)
    root = tmp_path / "root"
    counts_df = jobs.bronze_retention_purge(
        spark, data_dir, str(root), keep_from=date(2025, 3, 15)
    )
    assert_rows(counts_df, [(date(2025, 3, 1), 1, 1, 2), (date(2025, 8, 1), 0, 1, 1)])
    on_disk_df = spark.read.parquet(*map(str, list_parquet_files(root / "bronze")))
    assert_rows(on_disk_df.select("sls_ord_num"), [("kept",), ("late",)])
    assert len(list(root.glob("silver/crm_sales/_checkpoints/*/commits/[0-9]*"))) == 2


def test_restart_replays_batch_without_duplicates(spark, tmp_path):
    header = "sls_ord_num,sls_order_dt,sls_quantity"
    files = {f"{n}.csv": [header, f"all,1,{n}", f"own{n},1,x"] for n in (1, 2, 3, 4)}
    data_dir = write_tables(
        tmp_path / "data", landing_lines=make_archive_rows("crm_sales", files)
    )
    assert_rows(
        jobs.warehouse_restart_after_stop(spark, data_dir, str(tmp_path / "root")),
        [*((f"{n}.csv", 2, 1, 1, 0) for n in (1, 2, 3)), ("4.csv", 2, 1, 2, 4)],
    )
    merge_totals_df = (
        Warehouse(spark, str(tmp_path / "root")).expectation_log().select("total")
    )
    assert_rows(merge_totals_df, [(4,), (4,)])


def test_load_rollback_restores_overwritten_rows(spark, tmp_path):
    sales = load(
        [order("back", sls_quantity=1), order("gone", None)],
        make_load_time(5),
        "may.csv",
    )
    sales += load(
        [order(key, sls_quantity=2) for key in ("back", "gone", None, "on")],
        make_load_time(6),
        "x",
    )
    sales += load([order("on", sls_quantity=3)], make_load_time(7), "x")
    data_dir = write_tables(tmp_path / "data", crm_sales=sales)
    root = tmp_path / "root"
    files_per_run = []
    for _ in range(2):
        assert_rows(
            jobs.warehouse_withdraw_loads(spark, data_dir, str(root)),
            [
                ("crm_sales", "back", "restored", "x", "may.csv", make_load_time(5)),
                ("crm_sales", "gone", "removed", "x", None, None),
                ("crm_sales", None, "removed", "x", None, None),
            ],
        )
        files_per_run.append(list_parquet_files(root))
    assert files_per_run[0] == files_per_run[1]
    facts_df = spark.sql("SELECT order_number, sales_quantity FROM gold_facts_sales")
    assert_rows(facts_df, [("back", 1), ("on", 3)])
    assert Warehouse(spark, str(root)).bronze(CRM_SALES).count() == 3


@pytest.mark.filterwarnings("error:erased rows may remain")
def test_erasure_removes_customer_from_all_data_files(spark, tmp_path):
    accounts = [
        customer(1, "CU-secret"),
        customer(1, "SHARED"),
        customer(None, " cusecret"),
    ]
    orders = [order("a", 20210131, sls_cust_id=1), order("b", 20210201, sls_cust_id=2)]
    data_dir = write_tables(
        tmp_path / "data",
        crm_customers=load(
            [*accounts, customer(2, "SHARED"), customer(3, "IDLE")], make_load_time(1)
        ),
        crm_sales=load(orders, make_load_time(1)),
        erp_customers=load(
            [{"cid": "ERXCUsecret"}, {"cid": "SHARED"}], make_load_time(1)
        ),
        erp_locations=load([{"cid": "cu–secret"}], make_load_time(2)),
    )
    for _ in range(2):
        assert_rows(
            jobs.warehouse_erase_customers(spark, data_dir, str(tmp_path / "root")),
            [
                ("crm_customers", make_load_time(1), "export.csv", 3, 2, 2),
                ("erp_customers", make_load_time(1), "export.csv", 1, 1, 1),
                ("erp_locations", make_load_time(2), "export.csv", 1, 0, 0),
            ],
        )
    files = list_parquet_files(tmp_path / "root")
    contents = str([ParquetFile(file).read().to_pylist() for file in files])
    assert "SHARED" in contents and "secret" not in contents

    with pytest.warns(UserWarning, match="erased rows may remain"):
        jobs.warehouse_erase_customers(
            spark, data_dir, str(tmp_path / "root"), date(2030, 1, 1)
        )


def test_custom_feed_is_validated_and_loaded_idempotently(spark, tmp_path):
    events = [
        {
            "event_id": n,
            "ts": datetime(2025, 1, day),
            "user_id": user_id,
            "value": value,
        }
        for n, (day, user_id, value) in enumerate(
            [(9, 1, 0.5), (2, 1, 7.0), (3, None, 7.0)]
        )
    ]
    data_dir = write_tables(tmp_path / "data", events=events)
    root = str(tmp_path / "root")
    for _ in range(2):
        latest_df = jobs.warehouse_add_feed(spark, data_dir, root)
        assert_rows(latest_df, [(1, None, 0, make_load_time(1, 9), 0.5, None)])
    log_df = Warehouse(spark, root, feeds=[EVENTS_FEED]).expectation_log()
    assert_rows(log_df.select("rule", "passed", "failed"), [("valid_value", 1, 1)])


def test_published_views_reflect_loads_as_of_each_publication(spark, hostile, tmp_path):
    rows_before_cutoff = {
        feed.name: spark.read.parquet(f"{hostile}/{feed.name}.parquet")
        .filter("ingest_datetime < '2025-07-01T00:00:00Z'")
        .toArrow()
        .to_pylist()
        for feed in FEEDS
    }
    expected = []
    for publication_no, data_dir in (
        (1, write_tables(tmp_path, **rows_before_cutoff)),
        (2, hostile),
    ):
        for view in [*(f"silver_{feed.name}" for feed in FEEDS), *star.VIEWS]:
            rows, is_silver = run_reference_sql(
                data_dir, view
            ).to_pylist(), view.startswith("silver")
            non_null_count = sum(
                is_silver + sum(value is not None for value in row.values())
                for row in rows
            )
            last_ingest_time = (
                max(row["ingest_datetime"] for row in rows) if is_silver else None
            )
            expected.append(
                (publication_no, view, len(rows), non_null_count, last_ingest_time)
            )
    assert_rows(jobs.warehouse_publish_for_sql(spark, hostile), expected)
