"""Recursive multi-step forecasting: each prediction feeds the next week's lag and moving average features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, LAGS, MOVING_AVERAGES, PAIR_KEY, PANEL_KEY
from shelfcast.functions.dates import cyclical_week
from shelfcast.functions.numbers import to_whole_units
from shelfcast.functions.series import tail, tail_mean
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators.features import fill_missing
from shelfcast.workspace import materialize


def forecast_recursively(model: Forecaster, series_df: DataFrame) -> DataFrame:
    """Forecast the output of ``collect_pair_series``, including each week's lag-1 and four-row moving average.

    Each pair is a single row holding the tail of its series, so the steps need no join or shuffle.
    """
    max_lookback = max(*LAGS, *MOVING_AVERAGES)
    history_features = {
        name: F.try_element_at("series", F.lit(-lag)) for lag, name in LAGS.items()
    }
    history_features |= {
        name: tail_mean("series", window_size)
        for window_size, name in MOVING_AVERAGES.items()
    }

    recent_history_df = series_df.select(
        *PAIR_KEY, tail("units", max_lookback).alias("series")
    )
    pairs_df = model.space.describe(recent_history_df)
    forecast_df = None
    for week in range(1, model.season.horizon + 1):
        features_df = pairs_df.withColumn("week", F.lit(week)).withColumns(
            history_features | cyclical_week()
        )
        scored_df = model.forest.predict(
            fill_missing(features_df, model.preset.features)
        )
        step_df = materialize(scored_df, f"week-{week}")
        forecast_df = (
            step_df if forecast_df is None else forecast_df.unionByName(step_df)
        )
        extended_series = F.array_append("series", F.col("prediction"))
        pairs_df = step_df.withColumn("series", extended_series).select(
            *pairs_df.columns
        )
    return forecast_df.select(
        *PANEL_KEY,
        F.col(LAGS[1]).alias("lag_1"),
        F.col(MOVING_AVERAGES[4]).alias("ma_4"),
        "prediction",
        to_whole_units("prediction").alias(LABEL),
    )
