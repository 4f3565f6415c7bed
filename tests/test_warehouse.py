"""Tests for a persisted warehouse across multiple runs, via the Python API and the CLI.

All customer and order data is synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from smeltery import FEEDS, Warehouse, jobs
from smeltery.cli import main
from smeltery.plans import star
from smeltery.plans.feeds import CRM_SALES, ERP_CUSTOMERS
from smeltery.tables import keyed
from tests.support import assert_rows, assert_table, list_parquet_files, write_csv

RUN_DATE = date(2026, 2, 1)
SALES_HEADER = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_sales"
CUSTOMER_HEADER = "cst_id,cst_key,cst_lastname,cst_create_date"

FIRST_DELIVERY = {
    "crm_sales": [
        SALES_HEADER,
        "O1,P1,1,20260105,10",
        "O2,P1,2,20120101,20",
        "O3,P9,1,0,30",
    ],
    "crm_customers": [CUSTOMER_HEADER, "1,CU1, Lee ,2025-01-01"],
    "crm_products": ["prd_key,prd_nm,prd_start_dt", "AA-BB-P1,Bell,2001-01-01"],
    "erp_customers": ["CID,BDATE", "CU1,2026-03-01"],
    "erp_locations": ["CID,CNTRY", "CU-1,DE", "CU-2,US"],
}
SECOND_DELIVERY = {
    "crm_sales": [SALES_HEADER, "O1,P1,1,20260105,", "O3,P1,1,,99"],
    "crm_customers": [CUSTOMER_HEADER, "2,CU2,Kim,2025-06-01"],
    "erp_categories": ["ID,CAT", "AA_BB,Parts"],
}

STAR_QUERY = """
    SELECT order_number, sales, last_name, country, category
    FROM gold_facts_sales
    LEFT JOIN gold_dim_customers ON customer_key = customer_id
    LEFT JOIN gold_dim_products ON product_key = product_key_number"""
EXPECTED_INITIAL_STAR_ROWS = [
    ("O1", 10.0, "Lee", "Germany", None),
    ("O2", 20.0, None, None, None),
    ("O3", 30.0, "Lee", "Germany", None),
]


def write_landing_files(
    landing_dir: Path, file_name: str, lines_by_feed: dict[str, list[str]]
) -> str:
    for feed_name, lines in lines_by_feed.items():
        write_csv(landing_dir / feed_name, file_name, *lines)
    return str(landing_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    loaded_warehouse = Warehouse(spark, str(tmp_path / "root"), RUN_DATE)
    loaded_warehouse.update(
        write_landing_files(tmp_path / "landing", "1.csv", FIRST_DELIVERY)
    )
    return loaded_warehouse


def test_update_incrementally_propagates_new_files_to_gold(spark, warehouse, tmp_path):
    assert_rows(spark.sql(STAR_QUERY), EXPECTED_INITIAL_STAR_ROWS)
    landing_dir = write_landing_files(tmp_path / "landing", "2.csv", SECOND_DELIVERY)
    Warehouse(spark, warehouse.root, RUN_DATE).update(landing_dir)
    files_before = list_parquet_files(tmp_path)
    warehouse.update(landing_dir)

    assert list_parquet_files(tmp_path) == files_before
    assert_rows(
        spark.sql(STAR_QUERY),
        [
            ("O1", None, "Lee", "Germany", "Parts"),
            ("O2", 20.0, "Kim", "United States", "Parts"),
            ("O3", 30.0, "Lee", "Germany", None),
        ],
    )
    assert_rows(
        warehouse.expectation_log().drop("committed_at", "rule"),
        [
            ("crm_sales", 1, 3, 1, 1, 1),
            ("crm_sales", 2, 1, 1, 0, 0),
            ("crm_customers", 1, 1, 1, 0, 0),
            ("crm_customers", 2, 1, 1, 0, 0),
            ("crm_products", 1, 1, 0, 1, 0),
        ],
    )
    assert_rows(
        warehouse.silver_table(CRM_SALES).changes(
            since=1, columns=["sls_ord_num", "sls_sales"]
        ),
        [("O1", 10.0, "update_preimage"), ("O1", None, "update_postimage")],
    )
    for feed in FEEDS:
        assert warehouse.bronze_table(feed).describe().labels["layer"] == "bronze"
        assert warehouse.silver_table(feed).describe().labels["layer"] == "silver"


def test_refresh_reprocesses_existing_rows_without_modifying_bronze(
    spark, warehouse, tmp_path
):
    bronze_files = list_parquet_files(tmp_path / "root" / "bronze")
    assert_rows(warehouse.silver(ERP_CUSTOMERS).select("birthday"), [(None,)])

    later_warehouse = Warehouse(spark, warehouse.root, date(2026, 4, 1))
    later_warehouse.refresh()
    later_warehouse.update(str(tmp_path / "landing"))
    assert_rows(
        spark.table("gold_dim_customers").select("birth_date"), [(date(2026, 3, 1),)]
    )
    assert_rows(later_warehouse.expectation_log().select("total"), [(3,), (1,), (1,)])
    assert list_parquet_files(tmp_path / "root" / "bronze") == bronze_files


def test_column_promotion_propagates_to_silver_but_purge_does_not(
    warehouse, tmp_path, capsys
):
    extra_column_delivery = {
        "crm_sales": [f"{SALES_HEADER},sls_till", "O2,P1,2,20260106,25,7"]
    }
    warehouse.update(
        write_landing_files(tmp_path / "landing", "2.csv", extra_column_delivery)
    )
    root_args = ["--root", warehouse.root.path]
    main(["promote", "crm_sales", "sls_till", "--type", "int", *root_args])
    main(["purge", "crm_sales", "--before", "9999-01-01", *root_args])

    assert warehouse.bronze(CRM_SALES).isEmpty()
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert_rows(
        warehouse.silver(CRM_SALES).select("sls_ord_num", "sls_till", "_rescued_data"),
        [("O1", None, None), ("O2", 7, None), ("O3", None, None)],
    )


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_files_in_dated_subdirectories_are_ordered_by_path(
    spark, tmp_path, files_per_batch
):
    feed_dir = tmp_path / "landing" / "crm_sales"
    write_csv(
        feed_dir / "day=2026-01-02", "sales.csv", SALES_HEADER, "O1,P1,1,20260101,2"
    )
    write_csv(
        feed_dir / "day=2026-01-01", "sales.csv", SALES_HEADER, "", "O1,P1,1,20260101,1"
    )
    write_csv(
        feed_dir / "old" / "2025", "sales.csv", SALES_HEADER, "O2,P1,1,20250101,3"
    )
    warehouse = Warehouse(spark, str(tmp_path / "root"), RUN_DATE)
    warehouse.ingest(CRM_SALES, str(feed_dir.parent), files_per_batch)
    warehouse.refine(CRM_SALES)
    orders_df = warehouse.silver(CRM_SALES).select(
        "sls_ord_num", "sls_sales", "file_name"
    )
    assert_rows(orders_df, [("O1", 2.0, "sales.csv"), ("O2", 3.0, "sales.csv")])


def test_later_run_takes_precedence_regardless_of_file_name(spark, tmp_path):
    feed_dir = tmp_path / "landing" / "crm_sales"
    warehouse = Warehouse(spark, str(tmp_path / "root"))
    for amounts_by_file in ({"sales_9.csv": 1, "sales_8.csv": 5}, {"sales_10.csv": 99}):
        for file_name, amount in amounts_by_file.items():
            write_csv(feed_dir, file_name, SALES_HEADER, f"O1,P1,1,20260101,{amount}")
        warehouse.ingest(CRM_SALES, str(feed_dir.parent))
        warehouse.refine(CRM_SALES)
        assert (
            warehouse.silver(CRM_SALES).first().sls_sales
            == amounts_by_file[max(amounts_by_file)]
        )


def test_bronze_rewrites_do_not_duplicate_rows_downstream(spark, warehouse, tmp_path):
    def run_consumers(root: str) -> tuple[int, int]:
        job_args = (spark, warehouse.root.path, str(tmp_path / root))
        health_df = jobs.stream_feed_health(*job_args).filter(
            "table_name = 'crm_sales'"
        )
        enriched_df = jobs.stream_sales_enriched(*job_args)
        return enriched_df.count(), health_df.agg(F.sum("row_count")).first()[0]

    extra_column_delivery = {
        "crm_sales": [f"{SALES_HEADER},sls_till", "O4,P1,2,1,25,7", "O5,P1,2,1,25,8"]
    }
    warehouse.ingest(
        CRM_SALES,
        write_landing_files(tmp_path / "landing", "2.csv", extra_column_delivery),
    )
    assert run_consumers("early") == (5, 5)
    warehouse.ingest(
        CRM_SALES,
        write_landing_files(tmp_path / "landing", "3.csv", extra_column_delivery),
    )
    warehouse.promote(CRM_SALES, "sls_till")
    warehouse.bronze_table(CRM_SALES).delete(F.col("sls_ord_num") == "O1")
    assert run_consumers("early") == (7, 7)
    assert run_consumers("late") == (6, 6)


def test_purge_deletes_files_written_by_same_run(warehouse, tmp_path):
    warehouse.purge(CRM_SALES, date(9999, 1, 1))
    assert not list_parquet_files(tmp_path / "root" / "bronze" / "crm_sales")


def test_published_sql_reproduces_views_in_new_session(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "SMALL_BYTES", 0)
    warehouse = Warehouse(spark, str(tmp_path / "a root"), RUN_DATE)
    for file_name, delivery in (("1.csv", FIRST_DELIVERY), ("2.csv", SECOND_DELIVERY)):
        warehouse.update(write_landing_files(tmp_path / "landing", file_name, delivery))
        new_session = spark.newSession()
        for statement in warehouse.publish_sql().read_text().split(";")[:-1]:
            new_session.sql(statement)
        for view in star.VIEWS:
            assert_table(new_session.table(view), spark.table(view).toArrow())
    orders_df = new_session.sql(
        "SELECT sls_ord_num, sls_sales, file_name FROM silver_crm_sales"
    )
    assert_rows(
        orders_df, [("O1", None, "2.csv"), ("O2", 20.0, "1.csv"), ("O3", 30.0, "1.csv")]
    )


def test_update_raises_on_missing_landing_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        Warehouse(spark, str(tmp_path / "root")).update(str(tmp_path / "lading"))


def test_jobs_run_against_persisted_warehouse(spark, warehouse):
    root = warehouse.root.path
    assert_rows(
        jobs.fact_orphan_keys(spark, root),
        [("customer", "2", "unknown", 1, 20.0), ("product", "P9", "unknown", 1, 30.0)],
    )
    loads_df = jobs.load_reconciliation(spark, root).filter("table_name = 'crm_sales'")
    assert_rows(
        loads_df.select("file_name", "bronze_rows", "current_rows"), [("1.csv", 3, 3)]
    )
    assert jobs.upsert_order_lines(spark, root).count() == 3


def test_cli_builds_maintains_and_queries_warehouse(spark, tmp_path, capsys):
    root = str(tmp_path / "root")
    output_dir = str(tmp_path / "output")
    landing_dir = write_landing_files(tmp_path / "landing", "1.csv", FIRST_DELIVERY)
    main(["update", "--root", root, "--landing", landing_dir, "--files-per-batch", "5"])
    main(["refresh", "--root", root, "--run-date", "2026-02-01"])
    main(["compact", "--root", root, "--keep-versions", "1"])
    assert len(capsys.readouterr().out.splitlines()) == len(FIRST_DELIVERY)

    main(["sql", STAR_QUERY, "--data", root, "--output", output_dir])
    assert_rows(spark.read.parquet(output_dir), EXPECTED_INITIAL_STAR_ROWS)
    raw_and_cleansed_sql = "SELECT cntry || '>' || country FROM bronze_erp_locations"
    main(
        [
            "sql",
            f"{raw_and_cleansed_sql} JOIN silver_erp_locations USING (line_no)",
            "--data",
            root,
        ]
    )
    assert "DE>Germany" in capsys.readouterr().out
    main(["expectations", "--root", root])
    assert capsys.readouterr().out.count("valid_date") == 3


def test_cli_lists_jobs_and_passes_parameters(spark, tiny_data, tmp_path, capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(jobs.__all__)

    run_args = ["run", "top_products_by_country", "--data", tiny_data]
    main([*run_args, "--set", "top=2", "--output", str(tmp_path / "top")])
    positions_df = (
        spark.read.parquet(str(tmp_path / "top")).select("position").distinct()
    )
    assert_rows(positions_df, [(1,), (2,)])
    for setting, expected_error in {
        "best=2": "no parameter 'best'",
        "top=two": "bad value",
    }.items():
        with pytest.raises(SystemExit, match=expected_error):
            main([*run_args, "--set", setting])
