"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfcast.catalog import get_all_jobs
from tests.support import assert_tables_equal, run_sql

JOBS = get_all_jobs()


def _find_sql_statement(job_name: str) -> str | None:
    sql_module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(sql_module_name), job_name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_sql_statement(name))
}

# Jobs that return rows even for empty input, or that compute intermediate results.
REPORT_ON_EMPTY_INPUT = [
    "baseline_forecast_export",
    "baseline_holdout_errors",
    "baseline_rolling_backtest",
    "category_sales_rollup",
    "cold_start_forecast",
    "feed_ingest",
    "forecast_summary",
    "forecast_table_upsert",
    "holiday_weather_features",
    "pair_abc_classes",
    "panel_summary",
    "profile_tables",
    "profile_text_columns",
    "stream_demand_spikes",
    "stream_feed_ingest",
    "training_split_sizes",
    "transaction_checks",
    "weekly_sales_upsert",
]

# Jobs that split their rows into slices or files, making them the most sensitive to partitioning.
SLICED = [
    "baseline_forecast_export",
    "forecast_summary",
    "outlier_capping",
    "pair_abc_classes",
    "profile_tables",
    "store_category_distribution",
    "top_down_forecast",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward, name):
    expected = run_sql(SQL_STATEMENTS[name], awkward)
    assert expected.num_rows > 0
    assert_tables_equal(JOBS[name](spark, awkward), expected)


@pytest.mark.parametrize("name", REPORT_ON_EMPTY_INPUT)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_tables_equal(JOBS[name](spark, empty), run_sql(SQL_STATEMENTS[name], empty))


@pytest.mark.parametrize("name", SLICED)
def test_matches_sql_across_many_partitions(spark, medium, as_if_large, name):
    assert_tables_equal(
        JOBS[name](spark, medium), run_sql(SQL_STATEMENTS[name], medium)
    )
