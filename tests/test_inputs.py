from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.config import Season
from shelfcast.errors import InputError, SettingsError, StoredDataError
from shelfcast.plans.weekly import weekly_sales, weekly_sales_enriched
from tests.support import NAN, collect_sorted_rows

SUNDAY_NIGHT = datetime(2022, 1, 9, 23, 30)
MONDAY_MORNING = datetime(2022, 1, 10, 0, 30)


def write_sales_file(tmp_path, **columns) -> dict[str, str]:
    defaults = {
        "internal_store_id": [7, 7],
        "internal_product_id": [12, 12],
        "transaction_date": [SUNDAY_NIGHT, MONDAY_MORNING],
        "quantity": [1.0, 2.0],
    }
    path = tmp_path / "any-name.parquet"
    pq.write_table(
        pa.table({k: v for k, v in (defaults | columns).items() if v is not None}), path
    )
    return {"store_transactions": str(path)}


@pytest.mark.parametrize(
    "stored",
    [
        {"internal_store_id": ["7", "7"]},
        {"internal_store_id": [7.0, 7.0]},
        {"internal_product_id": pa.array([12, 12], pa.int32())},
        {"quantity": [1, 2]},
        {"transaction_date": [date(2022, 1, 9), date(2022, 1, 10)]},
        {"transaction_date": ["2022-01-09 23:30:00", "2022-01-10"]},
        {"transaction_date": ["2022-01-09T23:59:59.999999", " 2022-01-10T00:30 "]},
        {
            "transaction_date": pa.array(
                [SUNDAY_NIGHT, MONDAY_MORNING], pa.timestamp("us", "UTC")
            )
        },
        {
            "transaction_date": pa.array(
                [SUNDAY_NIGHT, MONDAY_MORNING], pa.timestamp("ms")
            )
        },
        {
            "transaction_date": pa.array(
                [SUNDAY_NIGHT, MONDAY_MORNING], pa.timestamp("ns")
            )
        },
        {
            "transaction_date": pa.array(
                [SUNDAY_NIGHT, MONDAY_MORNING], pa.timestamp("ns", "UTC")
            )
        },
    ],
    ids=lambda stored: next(iter(stored)),
)
def test_panel_is_independent_of_source_column_types(spark, tmp_path, stored):
    panel_df = weekly_sales(spark, write_sales_file(tmp_path, **stored))
    assert collect_sorted_rows(panel_df) == [
        (2022, 1, "7", "12", 1.0),
        (2022, 2, "7", "12", 2.0),
    ]


def test_nan_ids_become_null(spark, tmp_path):
    panel_df = weekly_sales(
        spark, write_sales_file(tmp_path, internal_store_id=[NAN, 7.0])
    )
    assert collect_sorted_rows(panel_df, "pdv") == [(None,), ("7",)]


def test_blank_date_string_is_treated_as_null(spark, tmp_path):
    assert (
        weekly_sales(
            spark, write_sales_file(tmp_path, transaction_date=["", None])
        ).count()
        == 0
    )


# Synthetic malformed dates.
@pytest.mark.parametrize(
    "text", ["oops", "2022", "2022-02-30", "09/01/2022", "2022-01-09 late"]
)
def test_malformed_date_error_includes_value(spark, tmp_path, text):
    with pytest.raises(Exception, match=f"transaction_date is not an ISO date: {text}"):
        weekly_sales(
            spark, write_sales_file(tmp_path, transaction_date=["2022-01-09", text])
        )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(InputError, match="lacks column.* quantity"):
        weekly_sales(spark, write_sales_file(tmp_path, quantity=None))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read table store_transactions"):
        weekly_sales(spark, str(tmp_path))


def test_rerun_overwrites_panel(spark, worked, folder):
    weekly_sales(spark, worked, folder.path)
    assert weekly_sales(spark, worked, folder.path).count() == 13


def test_folder_with_unrelated_files_is_not_overwritten(spark, worked, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(StoredDataError, match="notes.txt"):
        weekly_sales(spark, worked, str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_conflicting_dimension_columns_are_suffixed(spark, tmp_path):
    data = write_sales_file(tmp_path) | {
        name: str(tmp_path / name) for name in ("stores", "products")
    }
    store_columns = {
        "pdv": ["7"],
        "premise": ["on"],
        "categoria_pdv": ["bar"],
        "note": ["s"],
        "week": [9],
    }
    pq.write_table(pa.table(store_columns), data["stores"])
    pq.write_table(
        pa.table({"produto": [12], "categoria": ["beer"], "note": ["p"]}),
        data["products"],
    )
    enriched_df = weekly_sales_enriched(spark, data)
    assert collect_sorted_rows(
        enriched_df, "week", "week_store", "note", "note_product"
    )[0] == (1, 9, "s", "p")


def test_season_year_is_configurable(spark, worked):
    assert collect_sorted_rows(
        weekly_sales(spark, worked, season=Season(year=2023))
    ) == [(2023, 52, "2", "100", 99.0)]


@pytest.mark.parametrize(
    ("year", "iso_weeks", "last_week", "first_forecast_day"),
    [
        (2020, 53, 53, date(2021, 1, 4)),
        (2021, 52, 53, date(2022, 1, 3)),
        (2022, 52, 52, date(2023, 1, 2)),
    ],
)
def test_season_calendar(year, iso_weeks, last_week, first_forecast_day):
    season = Season(year)
    assert (season.iso_weeks, season.last_week) == (iso_weeks, last_week)
    assert season.horizon_days[0] == first_forecast_day


@pytest.mark.parametrize(
    "impossible", [{"split_week": 0}, {"split_week": 53}, {"horizon": 0}]
)
def test_invalid_season_settings_are_rejected(impossible):
    with pytest.raises(SettingsError):
        Season(**impossible)
