"""Tests for what jobs write, and that they only overwrite their own previous output."""

from __future__ import annotations

import shutil

import pytest

from shelfcast.errors import SettingsError, StoredDataError
from shelfcast.plans.baselines import baseline_forecast_export
from shelfcast.plans.planning import replenishment_suggestions
from shelfcast.plans.quality import transaction_checks
from shelfcast.plans.weekly import weekly_sales
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import FORECAST_INPUTS
from tests.samples import WORKED_EXAMPLE
from tests.support import assert_tables_equal, collect_sorted_rows, write_tables


@pytest.fixture
def raw(worked, tmp_path):
    """Copy the inputs into one directory as part files, and assert on teardown that it is unchanged."""
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    paths = {
        table: str(raw_dir / f"part-{index}.parquet")
        for index, table in enumerate(FORECAST_INPUTS)
    }
    for table, path in paths.items():
        shutil.copy(f"{worked}/{table}.parquet", path)
    (tmp_path / "link").symlink_to(raw_dir)
    before = {file: file.read_bytes() for file in raw_dir.iterdir()}
    yield paths
    assert {file: file.read_bytes() for file in raw_dir.iterdir()} == before


@pytest.mark.parametrize("job", [weekly_sales])
@pytest.mark.parametrize(
    "target", ["raw", "raw/", ".", "raw/part-1.parquet", "raw/part-0.parquet/x", "link"]
)
def test_rejects_output_path_overlapping_input(spark, raw, tmp_path, job, target):
    with pytest.raises(SettingsError, match="overlaps the input"):
        job(spark, raw, f"file://{tmp_path}/{target}")


@pytest.mark.parametrize("job", [weekly_sales])
def test_does_not_overwrite_part_files_from_another_writer(
    spark, raw, worked, tmp_path, job
):
    with pytest.raises(StoredDataError, match="not an earlier output"):
        job(spark, worked, str(tmp_path / "raw"))


def test_single_file_export_does_not_overwrite_unrelated_file(spark, raw, worked):
    with pytest.raises(StoredDataError, match="not an earlier output"):
        baseline_forecast_export(spark, worked, raw["stores"], single_file=True)


def test_failed_single_file_write_preserves_previous_output(
    spark, worked, folder, tmp_path
):
    baseline_forecast_export(spark, worked, folder.path, single_file=True)
    before = {file: file.read_bytes() for file in tmp_path.iterdir()}
    with pytest.raises(Exception, match="lost-part"):
        folder.replace_file(
            "header", followed_by=[Folder(spark, str(tmp_path / "lost-part"))]
        )
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == before


def test_replenishment_writes_only_positive_order_quantities(spark, awkward, folder):
    suggestions_df = replenishment_suggestions(spark, awkward, folder.path)
    assert_tables_equal(
        spark.read.parquet(folder.path), suggestions_df.filter("order_qty > 0")
    )
    assert 0 < spark.read.parquet(folder.path).count() < suggestions_df.count()


def test_transaction_checks_write_only_invalid_rows_with_failed_checks(
    spark, tmp_path, folder
):
    valid_row = (2, 100, "2022-05-02", "2022-05-02", 3, 1.0)
    transactions = [valid_row, (99, *valid_row[1:4], -0.5, 1.0), (*valid_row[:5], None)]
    data = write_tables(
        tmp_path / "data", **WORKED_EXAMPLE | {"store_transactions": transactions}
    )
    transaction_checks(spark, data, folder.path)
    assert collect_sorted_rows(
        spark.read.parquet(folder.path), "pdv", "quantity", "failed_checks"
    ) == [
        ("2", 3, ["missing_revenue"]),
        ("99", -0.5, ["unlisted_store", "negative_quantity", "fractional_quantity"]),
    ]
