"""Test the physical plan properties that let the jobs scale."""

from __future__ import annotations

import re
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery import FEEDS, jobs
from smeltery.operators.joins import lookup_join
from smeltery.operators.merge_rules import UpsertLatest
from smeltery.operators.ranking import latest_per_key
from smeltery.sources.archive import extract_data_lines, extract_headers, read_archive
from smeltery.sources.records import RecordParser
from smeltery.streaming.runner import run_available_now
from smeltery.tables import AppendTable, KeyedTable
from tests.support import make_load_time, load, settings, write_tables

# Makes a few thousand rows look like a table that is too large to broadcast and badly skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_df(spark) -> DataFrame:
    ids_df = spark.range(30_000, numPartitions=8)
    return ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value")


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark):
    plan = get_final_plan(latest_per_key(make_skewed_df(spark), ["key"], ["value"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = make_skewed_df(spark)
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        plan = get_final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )
    assert "skew=true" in plan


@pytest.mark.parametrize("name", ["gold_dim_customers", "dim_customers_conformed"])
def test_hot_customer_number_triggers_skew_join_in_every_erp_lookup(
    spark, tmp_path, name
):
    customer_numbers = [f"CU{n}" if n % 3 else "CU0" for n in range(30_000)]
    customers = [
        {
            "cst_id": n,
            "cst_key": number,
            "cst_lastname": uuid4().hex,
            "cst_create_date": date.min,
        }
        for n, number in enumerate(customer_numbers)
    ]
    erp = load([{"cid": number} for number in customer_numbers], make_load_time(1))
    data_dir = write_tables(
        tmp_path,
        crm_customers=load(customers, make_load_time(1)),
        erp_customers=erp,
        erp_locations=erp,
    )
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(getattr(jobs, name)(spark, data_dir))
    assert plan.count("skew=true") == plan.count("SortMergeJoin") > 0


def test_customer_dimension_has_four_shuffles_and_reconciliation_scans_feeds_once(
    spark, tiny_data
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(jobs.gold_dim_customers(spark, tiny_data)).count("Exchange")
            == 4
        )
    assert get_final_plan(jobs.load_reconciliation(spark, tiny_data)).count(
        "FileScan"
    ) == len(FEEDS)


def test_customer_number_filter_is_pushed_down_to_both_erp_scans(spark, tiny_data):
    customer_df = jobs.gold_dim_customers(spark, tiny_data).filter(
        "customer_number = 'CU7'"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = customer_df._jdf.queryExecution().executedPlan().toString()
    filtered_tables = re.findall(
        r"FileScan.*DataFilters: [^\]]*= CU7.*/(\w+)\.parquet", plan
    )
    assert sorted(filtered_tables) == ["erp_customers", "erp_locations"]


def test_skew_join_applies_in_streaming_micro_batches(spark, folder):
    source, plans = AppendTable(folder / "source"), []
    source.append(make_skewed_df(spark))

    def capture_join_plan(df: DataFrame, _batch) -> None:
        plans.append(
            get_final_plan(lookup_join(df, df.groupBy("key").count(), ["key"]))
        )

    with settings(spark, LARGE_DATA_CONF):
        run_available_now(source.stream(), folder / "progress", capture_join_plan)
    assert "skew=true" in plans[0]


@pytest.mark.parametrize(
    "name", ["gold_dim_customers", "sales_cube", "fact_orphan_keys"]
)
def test_dimension_joins_do_not_force_broadcast(spark, tiny_data, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(getattr(jobs, name)(spark, tiny_data))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_fact_query_prunes_unused_tables_and_columns(spark, tiny_data):
    jobs.gold_facts_sales(spark, tiny_data)
    query = (
        "SELECT customer_key, sales FROM gold_facts_sales WHERE order_number != 'none'"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(spark.sql(query))
    lineage_columns = {"file_name", "line_no", "ingest_datetime"}
    assert [
        set(re.findall(r"(\w+):", scan)) for scan in re.findall("struct<(.*)>", plan)
    ] == [
        {"sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", *lineage_columns},
        {"cst_id", "cst_create_date"},
    ]
    assert "Not(EqualTo(sls_ord_num,none))" in plan


def test_read_after_small_merge_does_not_shuffle_base_data(spark, folder):
    table = KeyedTable(folder, UpsertLatest(["key"], ["value"]), small_bytes=10_000)
    table.merge(make_skewed_df(spark))
    assert "Exchange" not in get_final_plan(table.read())
    table.merge(make_skewed_df(spark).filter("key < 5"))
    plan = get_final_plan(table.read())
    assert re.search(r"Union\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftAnti", plan)


def test_parser_codegen_stays_below_jit_method_size_limit(spark, tiny_data, capsys):
    archive_df = read_archive(spark, tiny_data)
    lines_df = extract_data_lines(archive_df, extract_headers(archive_df))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for feed in FEEDS:
            RecordParser(feed.schema).parse(lines_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000
