from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.config import Season
from shelfcast.operators.merging import build_initial_panel_rows
from shelfcast.plans import loading, loading_sql
from shelfcast.plans.common import read_panel
from shelfcast.sources.feed_store import FeedStore
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import read_feed
from tests.support import (
    assert_tables_equal,
    fail_once,
    run_sql,
    collect_sorted_rows,
    write_tables,
)

# Synthetic feed records, most deliberately malformed, with the expected status of each.
FEED_CASES = [
    ((" 007 ", "0", "2024-02-29T23:59:59", "-0.50"), "accepted"),
    (("9" * 18, "1", "1900-01-01", "999999999.999999999"), "accepted"),
    (("9" * 19, "x", "x", "x"), "bad_store"),
    (("7\n", "1", "2022-01-01", "1"), "bad_store"),
    ((" 7", "1", "2022-01-01", "1"), "bad_store"),
    (("7", "１", "2022-01-01", "1"), "bad_product"),
    (("7", "1", "2022-02-29", "1"), "bad_date"),
    (("7", "1", "2100-01-01", "1"), "bad_date"),
    (("7", "1", "2022-01-01 23:59:60", "1"), "bad_date"),
    (("7", "1", "2022-01-01  10:00:00", "1"), "bad_date"),
    (("7", "1", "2022-01-01", "1.0000000001"), "bad_quantity"),
    (("7", "1", "2022-01-01", None), "bad_quantity"),
]


def test_feed_validation_requires_full_field_match(spark, tmp_path, folder):
    feed = [
        (i, None, *fields, "1.00", f"remark {i}")
        for i, (fields, _) in enumerate(FEED_CASES)
    ]
    data = write_tables(tmp_path / "data", transaction_feed=feed * 2)
    rows = collect_sorted_rows(loading.feed_ingest(spark, data, folder.path))
    assert [row[-1] for row in rows] == [status for _, status in FEED_CASES]
    assert rows[0][1:5] == ("7", "0", datetime(2024, 2, 29, 23, 59, 59), -0.5)
    assert rows[3][1:5] == (None, "1", datetime(2022, 1, 1), 1.0)
    quarantined_df = FeedStore(folder).quarantined()
    assert collect_sorted_rows(quarantined_df, "line_id", "raw.*") == [
        (row[0], *row[2:]) for row in feed[2:]
    ]


def test_feed_ingest_is_idempotent_after_failure(spark, awkward, folder, monkeypatch):
    with fail_once(monkeypatch, FeedStore, "_read", on_call=2):
        loading.feed_ingest(spark, awkward, folder.path)
    loading.feed_ingest(spark, awkward, folder.path)
    assert_tables_equal(
        loading.feed_ingest(spark, awkward, folder.path),
        run_sql(loading_sql.FEED_INGEST, awkward),
    )


def test_upsert_handles_overlapping_and_out_of_order_batches(spark, awkward, folder):
    table = loading.panel_table(folder / "panel")
    feed_store = FeedStore(folder / "feed")
    table.upsert(build_initial_panel_rows(read_panel(spark, awkward, Season())))
    feed_df = read_feed(spark, awkward)
    for batch_filter in (
        F.col("line_id") >= 200,
        F.col("line_id") < 400,
        F.col("line_id") >= 200,
    ):
        loading.upsert_feed_batch(
            table, feed_store, feed_df.filter(batch_filter), Season()
        )
    assert_tables_equal(
        table.read().drop("booked_qty"),
        run_sql(loading_sql.WEEKLY_SALES_UPSERT, awkward),
    )


def test_single_week_batch_reads_and_compacts_only_its_partition(
    spark, awkward, tmp_path, folder, monkeypatch
):
    table = replace(loading.panel_table(folder / "panel"), compact_every=1)
    initial_df = table.upsert(
        build_initial_panel_rows(read_panel(spark, awkward, Season()))
    )
    initial_total = initial_df.groupBy().sum("quantidade").first()[0]
    loading.ingest_feed(
        FeedStore(folder / "feed"),
        read_feed(spark, awkward).filter("transaction_date LIKE '2022-1%'"),
    )
    other_week_files = {
        file for file in table.read().inputFiles() if "/part=10/" not in file
    }
    late_record = (9_999, "2023-01-05 10:00:00", "2", "100", "2022-03-08", "7", "1.00")
    batch_df = read_feed(
        spark, write_tables(tmp_path / "late", transaction_feed=[late_record])
    )

    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, *a: written_dfs.append(w._df) or original_write(w, *a),
    )
    loading.upsert_feed_batch(table, FeedStore(folder / "feed"), batch_df, Season())

    scanned_files = {
        file for df in written_dfs for file in df.inputFiles() if "/panel/" in file
    }
    assert scanned_files and all("/part=10/" in file for file in scanned_files)
    assert len(set(table.read().inputFiles()) ^ other_week_files) == 1
    feed_check_plan, _, totals_plan = (
        df._jdf.queryExecution().executedPlan().toString() for df in written_dfs[:3]
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*2023-01-05", feed_check_plan)
        and "2022-03-07" in totals_plan
    )
    assert table.read().groupBy().sum("quantidade").first()[0] == initial_total + 7


def test_rerun_completes_upsert_that_failed_before_commit(
    spark, awkward, folder, monkeypatch
):
    with fail_once(monkeypatch, Folder, "seal", on_call=2):
        loading.weekly_sales_upsert(spark, awkward, folder.path)
    merged_df = loading.weekly_sales_upsert(spark, awkward, folder.path)
    assert_tables_equal(merged_df, run_sql(loading_sql.WEEKLY_SALES_UPSERT, awkward))


@pytest.mark.parametrize("again", [46, 47])
def test_forecast_upsert_is_idempotent(spark, awkward, again):
    forecast_df = loading.forecast_table_upsert(spark, awkward, origins=(46, 47, again))
    assert_tables_equal(
        forecast_df, run_sql(loading_sql.FORECAST_TABLE_UPSERT, awkward)
    )


def test_failed_forecast_upsert_preserves_previous_forecast(
    spark, awkward, folder, monkeypatch
):
    previous_forecast = loading.forecast_table_upsert(
        spark, awkward, folder.path, origins=[46]
    ).toArrow()
    with fail_once(monkeypatch, Folder, "seal"):
        loading.forecast_table_upsert(spark, awkward, folder.path, origins=[47])
    assert_tables_equal(loading.forecast_table(folder).read(), previous_forecast)
    forecast_df = loading.forecast_table_upsert(
        spark, awkward, folder.path, origins=[47]
    )
    assert_tables_equal(
        forecast_df, run_sql(loading_sql.FORECAST_TABLE_UPSERT, awkward)
    )
