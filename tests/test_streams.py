"""Tests that streaming results are independent of arrival order, batch size, failures and restarts."""

from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import InputError, StoredDataError
from shelfcast.operators import joins
from shelfcast.plans import serving
from shelfcast.plans.common_sql import build_query
from shelfcast.sources.feed_store import FeedStore
from shelfcast.sources.folders import Folder
from shelfcast.sources.schemas import TABLES
from shelfcast.streaming import (
    monitoring,
    monitoring_sql,
    sales,
    sales_sql,
    series,
    series_sql,
)
from shelfcast.streaming.runner import StreamOptions
from tests.support import (
    build_arrow_table,
    assert_tables_equal,
    fail_once,
    run_sql,
    spearman_correlation,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


class FileStreamSource:
    """The input tables in ``source``, with ``table`` replaced by a directory that receives files incrementally."""

    def __init__(
        self, root: Path, source: str, table: str = "store_transactions"
    ) -> None:
        self._folder = root / "inbox"
        self._folder.mkdir()
        self._rows = pq.read_table(f"{source}/{table}.parquet")
        self.data = {name: f"{source}/{name}.parquet" for name in TABLES} | {
            table: str(self._folder)
        }

    def deliver_third(self, chunk_index: int, days_old: int = 0) -> None:
        self.deliver(
            self._rows.take(list(range(chunk_index, self._rows.num_rows, 3))), days_old
        )

    def deliver(self, rows, days_old: int = 0) -> None:
        """Add a file atomically so that a running stream never reads a partial write."""
        name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(rows, self._folder / f"_{name}")
        os.utime(self._folder / f"_{name}", 2 * (time.time() - 86_400 * days_old,))
        (self._folder / f"_{name}").rename(self._folder / name)


@pytest.mark.parametrize(
    ("job", "expected", "commits_per_batch"),
    [
        (sales.stream_weekly_sales, sales_sql.STREAM_WEEKLY_SALES, 1),
        (sales.stream_category_sales, sales_sql.STREAM_CATEGORY_SALES, 1),
        (series.stream_pair_history, series_sql.STREAM_PAIR_HISTORY, 2),
        (series.stream_demand_spikes, series_sql.STREAM_DEMAND_SPIKES, 2),
    ],
    ids=["weekly_sales", "category_sales", "pair_history", "demand_spikes"],
)
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, folder, monkeypatch, job, expected, commits_per_batch
):
    source = FileStreamSource(tmp_path, awkward)
    source.deliver_third(2)
    source.deliver_third(0)
    with fail_once(monkeypatch, Folder, "seal", on_call=2 * commits_per_batch):
        job(spark, source.data, folder.path, pace=ONE_FILE_PER_BATCH)
    source.deliver_third(1)
    assert_tables_equal(
        job(spark, source.data, folder.path, pace=ONE_FILE_PER_BATCH),
        run_sql(expected, awkward),
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (sales.stream_weekly_sales, sales_sql.STREAM_WEEKLY_SALES),
        (series.stream_pair_history, series_sql.STREAM_PAIR_HISTORY),
    ],
    ids=["weekly_sales", "pair_history"],
)
def test_replaying_written_batch_is_idempotent(spark, awkward, tmp_path, job, expected):
    job(spark, awkward, str(tmp_path / "run"))
    # Omit the commit log to simulate a failure right after the batch was written.
    restart_dir = shutil.copytree(
        tmp_path / "run", tmp_path / "copy", ignore=shutil.ignore_patterns("commits")
    )
    assert_tables_equal(
        job(spark, awkward, str(restart_dir)), run_sql(expected, awkward)
    )


def test_rejects_existing_aggregates_without_checkpoint(spark, worked, tmp_path):
    series.stream_pair_history(spark, worked, str(tmp_path / "run"))
    restart_dir = shutil.copytree(
        tmp_path / "run", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(StoredDataError, match="lost its checkpoint"):
        series.stream_pair_history(spark, worked, str(restart_dir))


def test_feed_ingest_deduplicates_across_batches_and_restarts(
    spark, awkward, tmp_path, folder, monkeypatch
):
    source = FileStreamSource(tmp_path, awkward, "transaction_feed")
    for chunk_index in (0, 1, 2, 0):
        source.deliver_third(chunk_index)
    with fail_once(monkeypatch, FeedStore, "_read", on_call=4):
        sales.stream_feed_ingest(spark, source.data, folder.path, ONE_FILE_PER_BATCH)
    counts_df = sales.stream_feed_ingest(
        spark, source.data, folder.path, ONE_FILE_PER_BATCH
    )
    assert_tables_equal(counts_df, run_sql(sales_sql.STREAM_FEED_INGEST, awkward))


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            sales.stream_weekly_sales,
            "store_transactions",
            sales_sql.STREAM_WEEKLY_SALES,
        ),
        (sales.stream_feed_ingest, "transaction_feed", sales_sql.STREAM_FEED_INGEST),
    ],
    ids=["weekly_sales", "feed"],
)
def test_processes_backfilled_files_regardless_of_age(
    spark, awkward, tmp_path, folder, job, table, expected
):
    source = FileStreamSource(tmp_path, awkward, table)
    source.deliver_third(0)
    job(spark, source.data, folder.path)
    source.deliver_third(1, days_old=30)
    source.deliver_third(2, days_old=15_000)
    assert_tables_equal(
        job(spark, source.data, folder.path), run_sql(expected, awkward)
    )


@pytest.mark.parametrize("intact_files", [0, 1])
def test_stream_fails_on_file_missing_required_column(
    spark, empty, tmp_path, intact_files
):
    source = FileStreamSource(tmp_path, empty)
    sale = build_arrow_table("store_transactions", [(1, 2, "2022-12-06", None, 2)])
    for rows in [*[sale] * intact_files, sale.rename_columns({"quantity": "qty"})]:
        source.deliver(rows)
    with pytest.raises(InputError, match="lacks column.* quantity"):
        sales.stream_weekly_sales(spark, source.data)


def test_stream_supports_nanosecond_timestamps(spark, empty, tmp_path):
    source = FileStreamSource(tmp_path, empty)
    sale = build_arrow_table("store_transactions", [(1, 2, "2022-12-06", None, 2)])
    source.deliver(
        sale.set_column(2, "transaction_date", sale[2].cast(pa.timestamp("ns")))
    )
    assert collect_sorted_rows(sales.stream_weekly_sales(spark, source.data)) == [
        (2022, 49, "1", "2", 1, 2)
    ]


def test_late_arriving_transaction_retracts_alert(spark, empty, tmp_path, folder):
    source = FileStreamSource(tmp_path, empty)
    qty_by_date = {
        "2022-12-05": 1,
        "2022-12-12": 1,
        "2022-12-19": 1,
        "2023-01-01": 1,
        "2023-01-02": 4,
    }
    source.deliver(
        build_arrow_table(
            "store_transactions",
            [(1, 2, day, None, q) for day, q in qty_by_date.items()],
        )
    )
    alerts_df = series.stream_demand_spikes(spark, source.data, folder.path)
    assert collect_sorted_rows(alerts_df, "quantidade", "usual_qty") == [(4, 1)]
    source.deliver(
        build_arrow_table("store_transactions", [(1, 2, "2022-12-06", None, 2)])
    )
    assert series.stream_demand_spikes(spark, source.data, folder.path).count() == 0


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, awkward, tmp_path, folder
):
    source = FileStreamSource(tmp_path, awkward)
    with ThreadPoolExecutor(1) as pool:
        options = StreamOptions(interval="100 milliseconds")
        future = pool.submit(
            sales.stream_weekly_sales, spark, source.data, folder.path, options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for chunk_index in range(3):
                source.deliver_third(chunk_index)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_tables_equal(
        future.result(), run_sql(sales_sql.STREAM_WEEKLY_SALES, awkward)
    )


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, worked, folder):
    original_conf = spark.conf.getAll
    sales.stream_weekly_sales(spark, worked, folder.path)
    assert any(Path(folder.path).glob("checkpoint/state/**/*.changelog"))
    assert spark.conf.getAll == original_conf


def test_stream_without_input_files_returns_empty_result(spark, empty, tmp_path):
    assert (
        sales.stream_weekly_sales(spark, FileStreamSource(tmp_path, empty).data).count()
        == 0
    )


def test_totals_match_when_dimension_tables_are_too_large_to_broadcast(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_STREAM_BROADCAST_BYTES", 0)
    expected = run_sql(sales_sql.STREAM_CATEGORY_SALES, awkward)
    assert_tables_equal(sales.stream_category_sales(spark, awkward), expected)


def test_monitor_compares_sales_against_forecast_snapshot(
    spark, awkward, tmp_path, folder, monkeypatch
):
    def select_transactions(condition: str):
        return run_sql(f"SELECT * FROM store_transactions WHERE {condition}", awkward)

    source = FileStreamSource(tmp_path, awkward)
    source.deliver(select_transactions("year(transaction_date) < 2023"))
    assert (
        monitoring.stream_forecast_monitor(spark, source.data, folder.path).count() == 0
    )
    for parity in (0, 1):
        source.deliver(
            select_transactions(
                f"year(transaction_date) = 2023 AND hour(transaction_date) % 2 = {parity}"
            )
        )
    source.deliver(
        build_arrow_table("store_transactions", [(2, 100, "2022-06-01", None, 1e9)])
    )
    with fail_once(monkeypatch, Folder, "seal", on_call=4):
        monitoring.stream_forecast_monitor(
            spark, source.data, folder.path, pace=ONE_FILE_PER_BATCH
        )
    result_df = monitoring.stream_forecast_monitor(
        spark, source.data, folder.path, pace=ONE_FILE_PER_BATCH
    )
    assert_tables_equal(
        result_df, run_sql(monitoring_sql.STREAM_FORECAST_MONITOR, awkward)
    )


def test_streaming_scores_match_saved_model_forecast(
    spark, small, tmp_path, folder, tiny_preset
):
    model_path = str(tmp_path / "model")
    serving.train_model(spark, small, model_path, preset=tiny_preset)
    source = FileStreamSource(tmp_path, small)
    source.deliver_third(1)
    monitoring.stream_model_scoring(spark, source.data, folder.path, model=model_path)
    source.deliver_third(0)
    source.deliver_third(2)
    scores_df = monitoring.stream_model_scoring(
        spark, source.data, folder.path, model=model_path
    )

    actuals_sql = """
        SELECT week, pdv, produto, quantidade AS actual_qty, units IS NOT NULL AS known_pair
        FROM actuals LEFT JOIN pairs USING (pdv, produto)
    """
    assert_tables_equal(
        scores_df.drop("forecast_qty"), run_sql(build_query(actuals_sql), small)
    )
    joined_df = scores_df.join(
        serving.score_model(spark, small, model_path), ["week", "pdv", "produto"]
    )
    assert (
        joined_df.where("forecast_qty = quantidade").count()
        == scores_df.where("known_pair").count()
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.forecast_qty.notna().all() and not scores_pdf.known_pair.all()
    assert spearman_correlation(scores_pdf.forecast_qty, scores_pdf.actual_qty) > 0.4


def test_scoring_stream_trains_model_only_once(spark, awkward, folder, monkeypatch):
    scores = monitoring.stream_model_scoring(spark, awkward, folder.path).toArrow()
    actuals_sql = "SELECT week, pdv, produto, quantidade AS actual_qty FROM actuals"
    assert_tables_equal(
        scores.select(range(4)), run_sql(build_query(actuals_sql), awkward)
    )
    assert min(scores["forecast_qty"].to_pylist()) >= 0
    monkeypatch.delattr(monitoring, "train_and_save")
    assert_tables_equal(
        monitoring.stream_model_scoring(spark, awkward, folder.path), scores
    )
