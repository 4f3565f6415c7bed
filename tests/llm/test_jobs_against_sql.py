"""Tests that jobs with a SQL equivalent match its output exactly on the sample documents."""

from __future__ import annotations

import duckdb
import pytest

from smeltery.llm import jobs
from smeltery.llm.plain_sql import load_query
from tests.support import assert_table


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicate_groups", "trigram_scores"]
)
def test_job_matches_reference_sql(spark, sample_data, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
    expected = connection.sql(load_query(name)).to_arrow_table()
    assert_table(getattr(jobs, name)(spark, sample_data), expected)
