"""Ingestion, silver and change feed tests on synthetic rows with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from smeltery import jobs
from tests.support import (
    make_archive_rows,
    assert_rows,
    make_load_time,
    customer,
    load,
    order,
    write_tables,
)

# These files are intentionally malformed.
SALES_FILES = {
    "a.csv": ["sls_ord_num,sls_quantity,sls_price", "O1,2,1.5", "", "O2,n/a,3", "O3,1"],
    "b.csv": ["sls_ord_num,sls_quantity,sls_price"],
    "c.csv": [
        'SLS_QUANTITY,"sls_ord_num",sls_channel',
        'n/a,O4,"Web, app"',
        "x,O5,Shop,more",
    ],
}


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> str:
    lines = make_archive_rows("crm_sales", SALES_FILES)
    return write_tables(tmp_path_factory.mktemp("landed"), landing_lines=lines)


def test_rows_are_parsed_with_per_file_headers(spark, landed):
    bronze_df = jobs.bronze_crm_sales(spark, landed)
    assert_rows(
        bronze_df.selectExpr(
            "sls_ord_num", "sls_quantity", "sls_price", "_rescued_data IS NULL"
        ),
        [
            ("O1", 2, 1.5, True),
            ("O2", None, 3.0, False),
            ("O3", 1, None, True),
            ("O4", None, None, False),
            ("O5", None, None, False),
        ],
    )


def test_header_only_file_gets_no_batch_number(spark, landed):
    log_df = jobs.ingest_one_file_per_batch(spark, landed)
    assert_rows(log_df, [(1, "a.csv", 3, 3), (2, "c.csv", 2, 5)])


def test_header_drift_reports_changes_from_first_file_and_field_count_mismatches(
    spark, landed
):
    assert_rows(
        jobs.ingest_header_drift(spark, landed).drop("feed"),
        [
            ("a.csv", "", "", False, 3, 1, 0),
            ("b.csv", "", "", False, 0, 0, 0),
            ("c.csv", "sls_price", "sls_channel", True, 2, 0, 1),
        ],
    )


def test_rescued_values_are_reported_with_their_reason(spark, landed):
    assert_rows(
        jobs.ingest_rescue_report(spark, landed).drop("feed"),
        [
            ("sls_quantity", "type_mismatch", 3, 2, 2, "a.csv", "n/a"),
            ("sls_channel", "new_column", 2, 2, 1, "c.csv", "Shop"),
            ("_c3", "surplus_field", 1, 1, 1, "c.csv", "more"),
        ],
    )


def test_column_promotion_preserves_other_rescued_values(spark, landed):
    promoted_df = jobs.ingest_promote_rescued_column(spark, landed)
    assert_rows(
        promoted_df.selectExpr(
            "sls_ord_num", "sls_channel", "json_object_keys(_rescued_data)"
        ),
        [
            ("O1", None, None),
            ("O2", None, ["sls_quantity"]),
            ("O3", None, None),
            ("O4", "Web, app", ["sls_quantity"]),
            ("O5", "Shop", ["sls_quantity", "_c3"]),
        ],
    )


def test_column_profile_distinguishes_null_blank_and_padded_values(spark, tmp_path):
    countries = [
        {"cntry": name} for name in (None, "", "  ", " DE", "DE", "DE", "\t日本国")
    ]
    data_dir = write_tables(tmp_path, erp_locations=load(countries, make_load_time(1)))
    profile_df = jobs.bronze_column_profile(spark, data_dir)
    assert_rows(
        profile_df.filter("table_name = 'erp_locations' OR column_name = 'bdate'").drop(
            "table_name"
        ),
        [
            ("cntry", 7, 1, 5, 2, 1, 4),
            ("cid", 7, 7, 0, 0, 0, None),
            ("bdate", 0, 0, 0, None, None, None),
        ],
    )


def test_customer_change_feed_emits_update_only_when_cleansed_values_change(
    spark, tmp_path
):
    names_by_month = {1: ["Al", "Ann"], 2: [" Ann "], 3: [None]}
    loads = [
        load(
            [customer(7, cst_firstname=name) for name in names_by_month[n]],
            make_load_time(n),
        )
        for n in names_by_month
    ]
    data_dir = write_tables(
        tmp_path, crm_customers=[row for rows in loads for row in rows]
    )
    changes_df = jobs.change_feed_customers(spark, data_dir)
    assert_rows(
        changes_df.select("change_type", "cst_firstname", "ingest_datetime"),
        [
            ("insert", "Ann", make_load_time(1)),
            ("update_preimage", "Ann", make_load_time(3)),
            ("update_postimage", None, make_load_time(3)),
        ],
    )
    current_df = jobs.silver_crm_customers(spark, data_dir)
    assert_rows(current_df.select("cst_id", "cst_firstname"), [(7, None)])


def test_erp_change_feed_skips_locations_unchanged_after_normalization(spark, tmp_path):
    locations_by_month = {1: ("CU-1", "US"), 2: ("C-U1", "USA"), 3: ("CU1", "DE")}
    loads = [
        load([{"cid": cid, "cntry": country}], make_load_time(month))
        for month, (cid, country) in locations_by_month.items()
    ]
    data_dir = write_tables(tmp_path, erp_locations=[row for (row,) in loads])
    changes_df = jobs.change_feed_erp(spark, data_dir)
    assert_rows(
        changes_df.select("key_value", "change_type", "country", "ingest_datetime"),
        [
            ("CU1", "insert", "United States", make_load_time(1)),
            ("CU1", "update_preimage", "United States", make_load_time(3)),
            ("CU1", "update_postimage", "Germany", make_load_time(3)),
        ],
    )


@pytest.fixture(scope="module")
def corrected(tmp_path_factory) -> str:
    """Write March and May orders, plus a July load with an update, a duplicate and an insert."""
    march_load = load([order("A", sls_quantity=1)], make_load_time(3))
    may_load = load([order("B", sls_quantity=2)], make_load_time(5))
    july_load = load(
        [order("A", sls_quantity=9), order("B", sls_quantity=2), order("C")],
        make_load_time(7),
    )
    return write_tables(
        tmp_path_factory.mktemp("corrected"),
        crm_sales=march_load * 2 + may_load + july_load,
    )


def test_as_of_snapshot_flags_orders_changed_later(spark, corrected):
    snapshot_df = jobs.silver_sales_as_of(spark, corrected)
    expected = [("A", 1, True), ("B", 2, False)]
    assert_rows(
        snapshot_df.select("sls_ord_num", "sls_quantity", "changed_since"), expected
    )


def test_bronze_change_feed_preserves_duplicates_in_inserts_and_deletes(
    spark, corrected
):
    changes_df = jobs.change_feed_bronze(spark, corrected)
    keys_by_change = {(1, "insert"): "AAB", (2, "delete"): "AA", (3, "insert"): "ABC"}
    assert_rows(
        changes_df.select("change_no", "change_type", "key_value"),
        [(*change, key) for change in keys_by_change for key in keys_by_change[change]],
    )


def test_full_refresh_reports_row_and_non_null_counts(spark, corrected):
    report_df = jobs.warehouse_full_refresh(spark, corrected)
    columns = ("sls_quantity", "sales_quantity", "customer_key", "first_name")
    assert_rows(
        report_df.filter(report_df.column_name.isin(*columns)),
        [
            ("silver_crm_sales", "sls_quantity", 3, 2),
            ("gold_facts_sales", "sales_quantity", 3, 2),
            ("gold_facts_sales", "customer_key", 3, 0),
            ("gold_dim_customers", "first_name", 0, 0),
        ],
    )
