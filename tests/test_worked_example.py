"""Tests against hand-calculated values for rules that a naive Spark implementation would get wrong."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.columns import HISTORY_FEATURES
from shelfcast.config import SIMPLE, Season
from shelfcast.functions import metrics
from shelfcast.functions.numbers import sample_stddev, to_whole_units
from shelfcast.models.dataset import History
from shelfcast.plans import steps, training_data, weekly
from tests.support import NAN, collect_sorted_rows

MAIN_PAIR_FILTER = "pdv = '2' AND produto = '100'"


def test_early_january_is_aggregated_into_week_52(spark, worked):
    series_df = weekly.weekly_sales(spark, worked).filter(MAIN_PAIR_FILTER)
    assert collect_sorted_rows(series_df, "week", "quantidade") == [
        (1, 6),
        (2, 8),
        (5, -2),
        (10, 4),
        (40, 10),
        (41, 12),
        (52, 4),
    ]


def test_week_with_only_missing_quantities_sums_to_zero(spark, worked):
    panel_df = weekly.weekly_sales(spark, worked)
    assert collect_sorted_rows(
        panel_df.filter("pdv = '10' AND week = 1"), "quantidade"
    ) == [(0,)]


def test_panel_summary(spark, worked):
    assert collect_sorted_rows(weekly.panel_summary(spark, worked)) == [
        (19, 16, 13, 4, 3, 5, 1, 52, 60.5)
    ]


def test_store_stats_count_weekly_rows_and_use_sample_stddev(spark, worked):
    assert collect_sorted_rows(weekly.store_stats(spark, worked)) == [
        ("10", 2.5, 2.5, 0, 5, 3),
        ("2", 6, approx(4.618802), -2, 12, 7),
        ("3", 2, approx(1.414214), 1, 3, 2),
        ("99", 7, None, 7, 7, 1),
    ]


def test_lags_skip_missing_weeks_and_moving_averages_include_current_row(spark, worked):
    series_df = training_data.history_features(spark, worked).filter(MAIN_PAIR_FILTER)
    columns = (
        "week",
        "quantidade_lag_1",
        "quantidade_lag_4",
        "quantidade_ma_2",
        "quantidade_ma_8",
    )
    assert collect_sorted_rows(series_df, *columns) == [
        (1, None, None, 6, 6),
        (2, 6, None, 7, 7),
        (5, 8, None, 3, 4),
        (10, -2, None, 1, 4),
        (40, 4, 6, 7, 5.2),
        (41, 10, 8, 11, approx(6.333333)),
        (52, 12, -2, 8, 6),
    ]


def test_moving_averages_can_exclude_current_row(spark, worked):
    series_df = steps.panel_with_averages(spark, worked, include_current=False).filter(
        MAIN_PAIR_FILTER
    )
    assert collect_sorted_rows(series_df, "week", "quantidade_ma_2")[:4] == [
        (1, None),
        (2, 6),
        (5, 7),
        (10, 3),
    ]


def test_category_codes_use_code_point_order_and_ignore_stores_without_sales(
    spark, worked
):
    assert collect_sorted_rows(
        training_data.category_codes(spark, worked).filter("code >= 0")
    ) == [
        ("categoria", "Wine", 0),
        ("categoria", "beer", 1),
        ("categoria_pdv", "bar", 0),
        ("categoria_pdv", "market", 1),
        ("premise", "off", 0),
        ("premise", "on", 1),
    ]


def test_drops_rows_with_null_in_unused_column(spark, worked):
    sizes_df = training_data.training_split_sizes(spark, worked).filter(
        "panel_rows > 0 AND preset != 'quick'"
    )
    assert collect_sorted_rows(sizes_df, "preset", "outcome", "panel_rows") == [
        ("advanced", "null_attribute", 3),
        ("advanced", "short_history", 6),
        ("advanced", "train", 1),
        ("advanced", "unknown_store", 1),
        ("advanced", "validation", 2),
        ("simple", "null_attribute", 3),
        ("simple", "train", 7),
        ("simple", "unknown_store", 1),
        ("simple", "validation", 2),
    ]


def test_forecast_grid_includes_pairs_with_missing_data(spark, worked):
    grid_df = training_data.forecast_grid_features(spark, worked)
    assert grid_df.count() == grid_df.dropna().count() == 25
    unknown_store = grid_df.filter("pdv = '99'").first()
    assert (
        unknown_store.pdv_std_qty,
        unknown_store.premise_encoded,
        unknown_store.categoria_encoded,
    ) == (0, -1, 1)
    assert {unknown_store[name] for name in HISTORY_FEATURES} == {7}


def test_statistics_can_exclude_validation_weeks(spark, worked):
    history = History.read(spark, worked, Season())
    examples_df = history.examples(
        replace(SIMPLE, statistics_through_week=40)
    ).rows.filter(MAIN_PAIR_FILTER)
    assert examples_df.count() == 7
    assert set(
        collect_sorted_rows(examples_df, "pdv_mean_qty", "pdv_max_qty", "pdv_count")
    ) == {(5.2, 10, 5)}


def test_predictions_are_clamped_and_truncated(spark):
    df = spark.createDataFrame(
        [(v,) for v in (-1.5, 0.0, 0.99, 2.5, 2.9, None, NAN)], "v double"
    )
    assert [row[0] for row in df.select(to_whole_units("v")).collect()] == [
        0,
        0,
        0,
        2,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (metrics.mae, 1.5),
        (metrics.rmse, 1.870829),
        (metrics.bias, -0.5),
        (metrics.wmape, 6 / 18),
    ],
)
def test_error_metrics(spark, measure, expected):
    scored_df = spark.createDataFrame(
        [(3, 2), (0, 2), (5, 5), (10, 7)], "quantidade int, prediction int"
    )
    assert scored_df.agg(measure()).first()[0] == approx(expected)
    assert scored_df.limit(0).agg(measure()).first()[0] is None


def test_stddev_of_constant_values_is_exactly_zero(spark):
    assert (
        spark.range(0, 49, 1, 7).agg(sample_stddev(F.col("id") * 0 + 0.1)).first()[0]
        == 0
    )
