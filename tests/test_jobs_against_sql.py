"""Tests that every job expressible in SQL matches the result of its reference query."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from smeltery import FEEDS, jobs
from smeltery.jobs.plain_sql import definitions, build_query
from smeltery.plans.star import FACT_COLUMNS
from smeltery.session import run_in_parallel
from tests.support import assert_table, connect_duckdb, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [name for name in jobs.__all__ if name in definitions()]


@pytest.fixture
def on_all_data(spark, sample_data, hostile, empty):
    """Run a check on the sample, edge-case and empty datasets in parallel, one session each."""

    def run(check: Callable[[SparkSession, str], None]) -> None:
        def check_dataset(data_dir: str) -> None:
            try:
                check(spark.newSession(), data_dir)
            except Exception as error:
                error.add_note(f"with the tables in {data_dir}")
                raise

        run_in_parallel(spark, check_dataset, [sample_data, hostile, empty])

    return run


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(on_all_data, name):
    def check(spark: SparkSession, data_dir: str) -> None:
        result_df = getattr(jobs, name)(spark, data_dir)
        assert_table(
            result_df.drop("silver_processed_timestamp"),
            run_reference_sql(data_dir, name),
        )

    on_all_data(check)


@pytest.mark.parametrize("files_per_batch", [1, 4])
@pytest.mark.parametrize("feed", [feed.name for feed in FEEDS])
def test_bronze_load_matches_reference_sql(on_all_data, feed, files_per_batch):
    def check(spark: SparkSession, data_dir: str) -> None:
        bronze_df = getattr(jobs, f"bronze_{feed}")(
            spark, data_dir, files_per_batch=files_per_batch
        )
        assert bronze_df.filter("ingest_datetime IS NULL").isEmpty()
        expected = run_reference_sql(data_dir, f"landed_{feed}").drop_columns("line_no")
        assert_table(bronze_df.drop("ingest_datetime"), expected)

    on_all_data(check)


@pytest.mark.parametrize(
    ("job", "with_history"),
    [(jobs.warehouse_first_load, False), (jobs.warehouse_incremental_update, True)],
)
def test_warehouse_run_matches_full_load(on_all_data, job, with_history):
    columns = [
        *FACT_COLUMNS,
        "last_name",
        "country",
        "birth_date",
        "product_name",
        "category",
    ]

    def check(spark: SparkSession, data_dir: str) -> None:
        connection = connect_duckdb(data_dir)
        for feed in FEEDS:
            connection.execute(f"""CREATE TABLE all_{feed.name} AS
                    SELECT * FROM {feed.name} WHERE {with_history}
                    UNION ALL BY NAME
                    SELECT * EXCLUDE (_rescued_data), TIMESTAMPTZ '9000-01-01' AS ingest_datetime
                    FROM ({build_query(f"landed_{feed.name}")});
                    CREATE OR REPLACE VIEW {feed.name} AS FROM all_{feed.name}""")
        expected = (
            connection.sql(build_query("sales_wide_export"))
            .to_arrow_table()
            .select(columns)
        )
        assert_table(job(spark, data_dir), expected)

    on_all_data(check)
