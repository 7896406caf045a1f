"""Test that operator results are unchanged when all shuffle output and cached data are lost before each write."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.llm import jobs
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.near_duplicates, jobs.secret_findings]
)
def test_results_are_unchanged_after_executor_loss(
    spark, small, lose_executors_before, job
):
    expected = job(spark, small).toArrow()
    eviction_counts = lose_executors_before(DataFrameWriter, "parquet")
    assert_tables_equal(job(spark, small), expected)
    assert len(eviction_counts) >= 3
