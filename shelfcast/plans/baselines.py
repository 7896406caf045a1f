"""Jobs that export the pair-mean baseline forecast and evaluate it alongside other naive forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PRODUCT
from shelfcast.config import Season
from shelfcast.operators.forecasts import (
    compute_accuracy_by_category,
    backtest_pair_mean,
    pair_mean_forecast,
    score_baselines,
    summarize_forecast,
)
from shelfcast.operators.panel import build_horizon_actuals, drop_null_keys
from shelfcast.plans.common import read_panel, read_series
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_csv import (
    read_forecast_csv,
    read_numbered_forecast_csv,
    write_forecast_csv,
)
from shelfcast.sources.inputs import Location, read_dimension, read_sale_lines
from shelfcast.workspace import resolve_output_folder


def baseline_forecast_export(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    single_file: bool = False,
) -> DataFrame:
    """Export the baseline forecast to CSV and read it back with line numbers for verification."""
    target = resolve_output_folder(spark, data, output, "baseline-forecast")
    write_forecast_csv(
        pair_mean_forecast(read_sale_lines(spark, data), season), target, single_file
    )
    return read_numbered_forecast_csv(target)


def forecast_summary(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    delivery: str | None = None,
) -> DataFrame:
    """Return a forecast's row count and its total, mean and exact median quantity.

    Use the forecast CSV at ``delivery`` if provided, otherwise the baseline forecast.
    """
    if delivery:
        return summarize_forecast(read_forecast_csv(Folder(spark, delivery)))
    first_week = pair_mean_forecast(
        read_sale_lines(spark, data), replace(season, horizon=1)
    )
    return summarize_forecast(first_week, repeats=season.horizon)


def baseline_holdout_errors(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Evaluate four naive predictors on the validation weeks as a benchmark for models."""
    return score_baselines(read_panel(spark, data, season), season.split_week)


def baseline_rolling_backtest(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    origins: Sequence[int] = (27, 32, 37, 42, 47),
) -> DataFrame:
    """Run a rolling-origin backtest of the baseline to show how its error grows with the horizon."""
    return backtest_pair_mean(read_series(spark, data, season), origins, season.horizon)


def january_forecast_accuracy(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    delivery: str | None = None,
) -> DataFrame:
    """Compare a forecast with actual sales, including sales with no matching forecast row.

    Use the forecast CSV at ``delivery`` if provided, otherwise the baseline forecast.
    """
    return compute_accuracy_by_category(
        drop_null_keys(_read_forecast_or_baseline(spark, data, season, delivery)),
        build_horizon_actuals(drop_null_keys(read_sale_lines(spark, data)), season),
        read_dimension(spark, data, PRODUCT),
    )


def _read_forecast_or_baseline(
    spark: SparkSession, data: Location, season: Season, delivery: str | None
) -> DataFrame:
    if delivery:
        return read_forecast_csv(Folder(spark, delivery))
    return pair_mean_forecast(read_sale_lines(spark, data), season)
