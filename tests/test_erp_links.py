"""Tests for linking ERP IDs to customer numbers, using synthetic IDs."""

from __future__ import annotations

from smeltery.jobs.identity.erp_links import link_erp_ids
from tests.support import assert_rows, event_log, make_df, settings, total_shuffle_write


def test_links_ids_with_single_edit_at_any_position(spark):
    customer_numbers = ["AB123", "KLM456"]
    expected = {None: None, "-": None, "AZZ23": None}
    for number in customer_numbers:
        for position in range(len(number) + 1):
            prefix = number[:position]
            suffix = number[position:]
            typos = {
                f"{prefix}Z{suffix}",
                f"{prefix}Z{suffix[1:]}",
                prefix + suffix[1:],
            } - {number}
            expected |= dict.fromkeys(typos, number)
    erp_ids_df = make_df(spark, "cid string", zip(expected))
    customers_df = make_df(spark, "number string", zip(customer_numbers))
    assert_rows(
        link_erp_ids(erp_ids_df, customers_df).select("cid", "number"), expected.items()
    )


def test_linking_does_not_shuffle_every_edit_variant(spark, tmp_path):
    num_customers = 2000
    customers_df = spark.range(num_customers).selectExpr(
        "format_string('CU%010d', id) AS number"
    )
    erp_ids_df = customers_df.filter("hash(number) % 25 != 0").toDF("cid")
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    with settings(spark, low_broadcast_conf), event_log(spark, tmp_path / "log"):
        match_counts_df = link_erp_ids(erp_ids_df, customers_df).groupBy("kind").count()
        assert_rows(match_counts_df, [("same", erp_ids_df.count())])
    assert total_shuffle_write(tmp_path / "log", "Records") < 25 * num_customers
