"""Deterministic statistical models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LABEL
from shelfcast.config import SIMPLE, Season
from shelfcast.models.dataset import History
from shelfcast.models.effects import fit_effects
from shelfcast.models.linear import Ridge, correlations
from shelfcast.models.training import ErrorMetrics
from shelfcast.operators.smoothing import (
    croston,
    damped_store_trend,
    exponential_smoothing,
    product_regression,
)
from shelfcast.plans.common import read_series
from shelfcast.sources.inputs import Location, read_sale_lines, read_table
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import materialize, release


def smoothing_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Apply exponential smoothing, selecting the best smoothing factor for each series."""
    return exponential_smoothing(read_series(spark, data, season))


def intermittent_demand_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Estimate the weekly demand rate of each store-product pair with Croston's method."""
    return croston(read_series(spark, data, season))


def store_trend_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Forecast each store's total weekly volume with a damped trend, for delivery planning."""
    return damped_store_trend(read_sale_lines(spark, data), season)


def trend_season_holiday_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Forecast each product's weekly total across stores from trend, seasonality and holiday effects."""
    holidays = read_table(spark, data, "holidays", ["holiday_date"])
    return product_regression(read_sale_lines(spark, data), holidays, season)


def store_product_week_effects(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Estimate store, product and week effects on demand, which simple means confound when assortments differ."""
    return fit_effects(read_series(spark, data, season))


def feature_correlations(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute pairwise correlations among the main model's features and the label."""
    train_df = _materialize_training_rows(
        History.read(spark, data, season).training_set(SIMPLE)
    )
    correlations_df = correlations(train_df, train_df.columns)
    release(train_df)
    return correlations_df


def linear_model_holdout(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Fit a ridge regression baseline for the random forest and return its weights and validation errors."""
    dataset = History.read(spark, data, season).training_set(SIMPLE)
    train_df = _materialize_training_rows(dataset)
    model = Ridge.fit(train_df, SIMPLE.features)
    release(train_df)
    metrics = ErrorMetrics.of(
        model.predict(dataset.filter("split = 'validation'")), model.intercept
    )
    records = [
        {"term": term, "weight": weight, "mae": metrics.mae, "rmse": metrics.rmse}
        for term, weight in {"intercept": model.intercept, **model.weights}.items()
    ]
    return records_to_dataframe(
        spark, records, "term string, weight double, mae double, rmse double"
    )


def _materialize_training_rows(rows: DataFrame) -> DataFrame:
    """Materialize the training split. Caching would leave a skewed join key in one task, and the rows are wide."""
    return materialize(
        rows.filter("split = 'train'").select(LABEL, *SIMPLE.features), "training-rows"
    )
