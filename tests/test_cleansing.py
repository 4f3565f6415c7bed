"""Value-level tests for column cleansing rules, with and without ANSI mode."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from smeltery.functions import cleansing
from smeltery.functions.measures import is_finite
from smeltery.functions.times import is_before, utc_day
from smeltery.plans import feeds, star
from tests.support import assert_rows, make_df, settings

RUN_DATE = date(2026, 2, 1)

# Each case is (feed, raw column, cleansed column, {raw value: expected value}).
CLEANSING_CASES = [
    (
        feeds.CRM_CUSTOMERS,
        "cst_firstname",
        "cst_firstname",
        {" A b ": "A b", "\t a ": "\t a"},
    ),
    (feeds.CRM_CUSTOMERS, "cst_lastname", "cst_lastname", {"  ": "", None: None}),
    (
        feeds.CRM_CUSTOMERS,
        "cst_marital_status",
        "cst_marital_status",
        {
            " m ": "Married",
            "s": "Single",
            "\tM": "Other",
            "n/a": "Other",
            None: "Other",
        },
    ),
    (
        feeds.CRM_CUSTOMERS,
        "cst_gndr",
        "cst_gndr",
        {"F": "Female", " m": "Male", "": "Other"},
    ),
    (feeds.CRM_PRODUCTS, "prd_cost", "prd_cost", {None: 0, 3: 3, -1: -1}),
    (
        feeds.CRM_PRODUCTS,
        "prd_line",
        "prd_line",
        {
            "R": "Road Bike",
            " s": "Savy Bike",
            "m ": "Mountain Bike",
            "T": "Other",
            None: "Other",
        },
    ),
    (
        feeds.CRM_PRODUCTS,
        "prd_key",
        "prd_sk",
        {"CY-TD-YR-01": "YR-01", "AB-CD": "", None: None},
    ),
    (
        feeds.CRM_PRODUCTS,
        "prd_key",
        "prod_cat_sk",
        {"CY-TD-YR": "CY_TD", "-😀-": "_😀_"},
    ),
    (
        feeds.CRM_SALES,
        "sls_ship_dt",
        "sls_ship_dt",
        {
            20240229: date(2024, 2, 29),
            0: None,
            -2013011: None,
            2**31 - 1: None,
            None: None,
        },
    ),
    (
        feeds.ERP_CUSTOMERS,
        "bdate",
        "birthday",
        {
            date(1923, 12, 31): None,
            date(1924, 1, 1): date(1924, 1, 1),
            RUN_DATE: RUN_DATE,
            date(2026, 2, 2): None,
        },
    ),
    (
        feeds.ERP_CUSTOMERS,
        "cid",
        "cid_no",
        {"ERXCU01": "CU01", "CU01": "1", "AB": "", None: None},
    ),
    (feeds.ERP_CUSTOMERS, "gen", "gender", {" male ": " male ", None: None}),
    (feeds.ERP_LOCATIONS, "cid", "cid", {"C-U-1": "CU1", "CU–1": "CU–1", "--": ""}),
    (
        feeds.ERP_LOCATIONS,
        "cntry",
        "country",
        {"USA": "United States", "DE": "Germany", " US": " US", "": "", None: "Other"},
    ),
    (feeds.ERP_CATEGORIES, "maintenance", "Maintenance", {" yes": " yes", None: None}),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


@pytest.mark.parametrize(
    ("feed", "raw", "cleansed", "outcomes"),
    CLEANSING_CASES,
    ids=[r[2] for r in CLEANSING_CASES],
)
def test_cleansing_rule_returns_expected_values(
    either_mode, feed, raw, cleansed, outcomes
):
    raw_df = make_df(either_mode, feed.schema[raw].simpleString(), zip(outcomes)).to(
        feed.schema
    )
    conformed_df = feed.conform(raw_df.withColumn("given", F.col(raw)), RUN_DATE)
    assert_rows(conformed_df.select("given", cleansed), outcomes.items())


def test_parse_date_key_matches_python_reference(either_mode):
    def expected_date(key: int) -> date | None:
        try:
            return (
                date(key // 10_000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except (ValueError, OverflowError):
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10_000, 10**14)
    date_keys = [
        year * 10_000 + month_day for year in years for month_day in range(1400)
    ]
    df = make_df(either_mode, "code bigint", zip(date_keys))
    parsed_df = df.select("code", cleansing.parse_date_key("code"))
    assert_rows(parsed_df, [(key, expected_date(key)) for key in date_keys])


def test_decode_rejects_lowercase_mapping_keys(spark):
    with pytest.raises(ValueError, match="upper case"):
        cleansing.decode("code", {"m": "Married"})


def test_birth_date_range_check_accepts_strings(either_mode):
    df = make_df(
        either_mode, "born string", [("1980-05-17",), ("soon",), ("1800-01-01",)]
    )
    cleansed_df = df.select(
        cleansing.null_if_out_of_range("born", feeds.MIN_BIRTH_DATE, RUN_DATE)
    )
    assert_rows(cleansed_df, [(date(1980, 5, 17),), (None,), (None,)])


def test_is_finite_is_false_for_infinity_nan_and_null(spark):
    expected = {1e308: True, -0.0: True, math.inf: False, math.nan: False, None: False}
    df = make_df(spark, "amount double", zip(expected))
    assert_rows(df.select("amount", is_finite("amount")), expected.items())


def test_dates_and_cutoffs_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2025, 7, 1, tzinfo=UTC),
    ]
    df = make_df(spark, "at timestamp", zip(timestamps))
    assert_rows(
        df.select(utc_day("at"), is_before("at", date(2025, 7, 1))),
        [(date(1969, 12, 31), True), (date(2025, 7, 1), False)],
    )


def test_gender_falls_back_to_erp_only_when_missing_in_crm(spark):
    cases = [
        ("Male", "F", "Male"),
        ("Other", "F", "Other"),
        ("n/a", "F", "F"),
        (None, None, "n/a"),
    ]
    df = make_df(
        spark, "cst_gndr string, erp_gender string", [case[:2] for case in cases]
    )
    columns = ["cst_gndr", "erp_gender", "gender"]
    assert_rows(star.project_columns(df, star.CUSTOMER_COLUMNS, columns), cases)
