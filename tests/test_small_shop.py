"""Report and audit tests on a synthetic four-order dataset with hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from smeltery import jobs
from smeltery.plans.feeds import FEEDS_BY_NAME
from tests.support import assert_rows, make_load_time, load, write_tables

BORN = date(1980, 1, 1)
LAUNCH = date(2020, 1, 1)
END = date(2025, 7, 31)
DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)

#: Input rows keyed by (feed name, load month).
LOADS = {
    ("crm_customers", 1): [
        (1, "CU1", "Ann", "Lee", "M", "F", JANUARY),
        (2, "CU2", "Ann", "Le", "S", "x", JANUARY),
        (2, "CU2", "Anne", "Lee", "S", "x", JANUARY),
    ],
    ("crm_customers", 3): [(3, "CU1", "Bo", "Kim", "M", "M", JANUARY)],
    ("crm_products", 1): [
        (1, "AA-BB-P1", "Bell", 4, "R", LAUNCH, None),
        (2, "AA-BB-P2", "Nut", 1, "R", LAUNCH, None),
    ],
    ("crm_products", 8): [
        (3, "AA-BB-P1", "Bell", 6, "R", JANUARY, None),
        (2, "AA-BB-P2", "Nut", 1, "R", LAUNCH, END),
    ],
    ("crm_sales", 2): [
        ("O1", "P2", 1, 20241230, 20241231, 20241231, 3.0, 1, 3.0),
        ("O1", "P1", 1, 20241230, 20241231, 20241231, 10.0, 1, 10.0),
        ("O2", "P1", 1, 20250101, 20250104, 20250102, 20.0, 2, 10.0),
        ("O3", "P1", 3, 20250102, 20250103, 20250103, 35.0, 3, 10.0),
        ("O4", "P9", 8, 0, None, None, 5.0, 1, 5.0),
    ],
    ("erp_customers", 1): [("CU1", BORN, None), ("ERXCU2", BORN, None)],
    ("erp_locations", 1): [("CU-1", "DE"), ("CU-9", "France")],
    ("erp_categories", 1): [("AA_BB", "Parts", None, None)],
}

EXPECTED_FULL_RESULTS = {
    "monthly_sales_trend": [
        ("Parts", DECEMBER, 1, 10.0, 10.0, 10.0, None),
        ("Parts", JANUARY, 2, 55.0, 55.0, 65.0, None),
    ],
    "customer_order_summary": [
        (1, "Germany", 2, 1, 30.0, date(2024, 12, 30), JANUARY, 396, 2),
        (2, None, 0, 0, 0.0, None, None, None, None),
        (3, "Germany", 1, 1, 35.0, date(2025, 1, 2), date(2025, 1, 2), 395, None),
    ],
    "customer_cohort_retention": [
        (DECEMBER, 0, 1, 1, 1, 1.0),
        (DECEMBER, 1, 1, 1, 1, 1.0),
        (JANUARY, 0, 1, 1, 1, 1.0),
    ],
    "shipping_performance": [
        ("Germany", 2024, 1, 0, 0.0, 1.0, 1, 1),
        ("Germany", 2025, 2, 1, 0.5, 2.0, 1, 3),
    ],
    "open_order_backlog": [
        (JANUARY + timedelta(day), *counts)
        for day, counts in enumerate(
            [
                (1, 0, 1, 0),
                (0, 1, 0, 0),
                (1, 0, 1, 0),
                (1, 0, 2, 0),
                (0, 1, 1, 1),
                (0, 1, 0, 0),
            ],
            -2,
        )
    ],
    "product_margin_at_order_date": [
        ("P1", 2024, 1, 0, 10.0, 4.0, 6.0),
        ("P1", 2025, 2, 0, 55.0, 30.0, 25.0),
        ("P2", 2024, 1, 0, 3.0, 1.0, 2.0),
    ],
    "product_version_ranges": [
        ("P1", LAUNCH, date(2024, 12, 31), None, True, 1, "Bell", 4, "AA_BB"),
        ("P1", JANUARY, None, None, False, 3, "Bell", 6, "AA_BB"),
        ("P2", LAUNCH, END, END, False, 2, "Nut", 1, "AA_BB"),
    ],
    "overwritten_order_lines": [
        (DECEMBER, 1, 1, 1, 1, 10.0, 3.0),
        (JANUARY, 2, 0, 5, 0, 55.0, 0.0),
        (None, 1, 0, 1, 0, 5.0, 0.0),
    ],
    "late_arriving_customers": [
        (3, make_load_time(2), make_load_time(3), 1, 28 * 86_400),
        (8, make_load_time(2), None, 1, None),
    ],
    "crm_erp_key_match": [
        ("erp_customers", "CU2", "crm_only", True, 1),
        ("erp_customers", "ERXCU2", "erp_only", True, 0),
        ("erp_locations", "CU2", "crm_only", False, 1),
        ("erp_locations", "CU9", "erp_only", False, 0),
    ],
    "unmapped_codes": [
        ("cst_gndr", "x", "Other", 2, 0.5, make_load_time(1), make_load_time(1)),
        ("cntry", "France", "France", 1, 0.5, make_load_time(1), make_load_time(1)),
    ],
    "upsert_tie_conflicts": [
        ("crm_customers", "2", make_load_time(1), "export.csv", 2, 2, True)
    ],
    "expectation_metrics": [
        ("crm_customers", "valid_date", 4, 4, 0, 0),
        ("crm_products", "valid_date", 4, 4, 0, 0),
        ("crm_sales", "valid_date", 5, 4, 0, 1),
    ],
    "expectation_fail_gate": [(make_load_time(2), "export.csv", 5, 1, False, 0)],
    "customer_identity_clusters": [(1, 1, 2), (2, 2, 1), (3, 1, 2)],
    "customer_duplicate_pairs": [(1, 2, BORN, 1)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    tables: dict[str, list[dict]] = {}
    for (feed, month), rows in LOADS.items():
        records = (
            dict(zip(FEEDS_BY_NAME[feed].schema.names, row, strict=True))
            for row in rows
        )
        tables.setdefault(feed, []).extend(load(records, make_load_time(month)))
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_job_returns_expected_rows(spark, shop, name):
    assert_rows(getattr(jobs, name)(spark, shop), EXPECTED_FULL_RESULTS[name])


def test_sales_cube_distinguishes_null_dimensions_from_totals(spark, shop):
    assert_rows(
        jobs.sales_cube(spark, shop).filter("level IN (0, 7)"),
        [
            (0, 2024, "Germany", "Parts", 1, 1, 1, 10.0),
            (0, 2025, "Germany", "Parts", 2, 2, 5, 55.0),
            (0, None, None, None, 1, 0, 1, 5.0),
            (7, None, None, None, 4, 2, 7, 70.0),
        ],
    )


def test_basket_analysis_includes_lines_overwritten_in_fact_table(spark, shop):
    pairs_df = jobs.products_bought_together(spark, shop, min_orders=1)
    assert_rows(pairs_df, [("P1", "P2", 1, 3, 1, 4 / 3)])


def test_consistency_audit_reports_each_rule_violation(spark, shop):
    violations_df = jobs.sales_consistency_audit(spark, shop).select(
        "sls_ord_num", "rule"
    )
    assert_rows(violations_df, [("O3", "amount_mismatch"), ("O4", "missing_date")])


def test_end_dated_product_is_deleted_from_dimension(spark, shop):
    changes_df = jobs.change_feed_dim_products(spark, shop)
    assert_rows(
        changes_df.select("product_key_number", "product_cost", "change_type"),
        [
            ("P1", 4, "update_preimage"),
            ("P1", 6, "update_postimage"),
            ("P2", 1, "delete"),
        ],
    )


def test_reconciliation_counts_new_keys_for_superseded_load(spark, shop):
    loads_df = jobs.load_reconciliation(spark, shop).filter(
        "table_name = 'crm_products'"
    )
    counts_df = loads_df.drop("table_name", "file_name")
    assert_rows(
        counts_df,
        [(make_load_time(1), 2, 0, 2, 0, 2), (make_load_time(8), 2, 0, 0, 2, 0)],
    )
