"""Tests for sketches against exact results, including data large enough to force approximation."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import pytest

from smeltery import jobs
from smeltery.jobs.reports.estimates import QUANTILES, SKEW_PRONE_KEYS
from tests.support import make_load_time, load, select, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write more distinct keys than any sketch can hold, some near the hot-key threshold."""
    rng = random.Random(6)
    folder = tmp_path_factory.mktemp("crowded")
    repeat_buyers = [None] * 70 + [1] * 10_000 + [2] * 61 + [3] * 45 + [4] * 29
    for load_no in range(1, 5):
        buyers = repeat_buyers + [
            rng.randrange(10, 10**6) for _ in range(30_000 - len(repeat_buyers))
        ]
        sales = [
            {
                "sls_ord_num": f"{load_no}-{order_no}",
                "sls_cust_id": buyer,
                "sls_order_dt": rng.choice([20241201, 20250101, 20250102, 20250201]),
                "sls_sales": rng.lognormvariate(3, 1),
            }
            for order_no, buyer in enumerate(rng.sample(buyers, len(buyers)))
        ]
        write_tables(folder, crm_sales=load(sales, make_load_time(load_no)))
    return str(folder)


@pytest.fixture(params=["sample_data", "hostile", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT grain, coalesce(left(sls_order_dt::VARCHAR, width), 'all'),
                  count(*), count(DISTINCT sls_cust_id)
           FROM sales, (VALUES ('month', 7), ('year', 4), ('all', NULL)) grains(grain, width)
           WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
        sales="cleansed_sales",
    )
    estimated = sorted(collect_tuples(jobs.approx_distinct_buyers(spark, data_dir)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_quantiles_are_input_values_within_half_percent_rank_error(spark, data_dir):
    groups = select(
        data_dir,
        """SELECT category, year(sales_oder_date), list(sales ORDER BY sales)
           FROM wide WHERE sales_oder_date IS NOT NULL AND isfinite(sales) GROUP BY ALL""",
        wide="sales_wide_export",
    )
    values_by_group = {(category, year): values for category, year, values in groups}
    for category, year, count, *estimates in collect_tuples(
        jobs.approx_sales_quantiles(spark, data_dir)
    ):
        values = values_by_group.pop((category, year))
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, value in zip(QUANTILES.values(), estimates, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not values_by_group


def test_reports_all_hot_keys_and_no_rare_keys(spark, data_dir):
    ((row_count,),) = select(data_dir, "SELECT count(*) FROM crm_sales")
    exact_counts = {
        (column, value): count
        for column in SKEW_PRONE_KEYS
        for value, count in select(
            data_dir, f"SELECT {column}::VARCHAR, count(*) FROM crm_sales GROUP BY ALL"
        )
    }
    for column, value, estimate, total_rows in collect_tuples(
        jobs.approx_hot_keys(spark, data_dir)
    ):
        count = exact_counts.pop((column, value))
        assert total_rows == row_count
        assert count >= 0.001 * row_count
        assert abs(estimate - count) <= 0.001 * row_count
    assert all(count < 0.002 * row_count for count in exact_counts.values())
