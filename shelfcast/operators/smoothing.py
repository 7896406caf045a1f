"""Classical forecasting methods, fitted independently to each series.

Each recurrence is a fold over an array of at most 53 weeks, so millions of series can be
fitted inside the JVM without Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY
from shelfcast.config import Season
from shelfcast.functions.dates import WEEKS_PER_CYCLE, explode_weeks
from shelfcast.functions.numbers import ZERO_TOLERANCE, snap_to_zero, non_negative
from shelfcast.functions.series import (
    drop_first,
    units_in_week,
    collect_weekly_map,
    collect_weekly_points,
)
from shelfcast.operators.external import build_holiday_calendar
from shelfcast.operators.history import selling_rows
from shelfcast.operators.panel import (
    history_lines,
    drop_null_keys,
    filter_lines_by_date,
    sum_units,
)

SMOOTHING_FACTORS = (0.125, 0.25, 0.5, 0.75)


def exponential_smoothing(
    panel: DataFrame, factors: Sequence[float] = SMOOTHING_FACTORS
) -> DataFrame:
    """Fit simple exponential smoothing per pair, choosing the factor with the lowest one-step-ahead squared error.

    Errors within floating-point tolerance count as ties, which go to the smallest factor.
    """
    values = F.col("values")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state["level"]
            return _state(
                alpha=alpha,
                squared_error=state["squared_error"] + error * error,
                level=state["level"] + alpha * error,
            )

        initial_state = _state(alpha=alpha, squared_error=F.lit(0.0), level=values[0])
        return F.aggregate(values, initial_state, update_state)

    series = panel.groupBy(*PAIR_KEY).agg(
        collect_weekly_points()[LABEL].alias("values")
    )
    fitted = series.select(
        *PAIR_KEY, F.transform(F.lit(sorted(factors)), fit).alias("fits")
    )
    error_threshold = F.array_min("fits.squared_error") * (1 + ZERO_TOLERANCE)
    best_fit = F.filter(
        "fits", lambda candidate: candidate["squared_error"] <= error_threshold
    )[0]
    selected = fitted.select(*PAIR_KEY, F.inline(F.array(best_fit)))
    return selected.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("squared_error", "level")}
    )


def croston(panel: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Smooth each pair's demand sizes and inter-demand intervals separately (Croston, 1972)."""

    def update_state(state: Column, sale: Column) -> Column:
        return _state(
            size=(1 - alpha) * state["size"] + alpha * sale[LABEL],
            interval=(1 - alpha) * state["interval"]
            + alpha * (sale["week"] - state["week"]),
            week=sale["week"],
        )

    series = (
        selling_rows(panel)
        .groupBy(*PAIR_KEY)
        .agg(collect_weekly_points().alias("sales"))
    )
    first_sale = F.col("sales")[0]
    initial_state = _state(
        size=first_sale[LABEL],
        interval=first_sale["week"].cast("double"),
        week=first_sale["week"],
    )
    final_state = F.aggregate(drop_first("sales"), initial_state, update_state)
    fitted = series.select(
        *PAIR_KEY,
        F.size("sales").alias("selling_weeks"),
        F.inline(F.array(final_state)),
    )
    return fitted.select(
        *PAIR_KEY,
        "selling_weeks",
        F.col("size").alias("smoothed_size"),
        F.col("interval").alias("smoothed_interval"),
        (F.col("size") / F.col("interval")).alias("weekly_rate"),
    )


def damped_store_trend(
    lines: DataFrame,
    season: Season,
    alpha: float = 0.3,
    beta: float = 0.1,
    damping: float = 0.9,
) -> DataFrame:
    """Forecast each store's weekly units with a damped trend (Gardner and McKenzie, 1985)."""

    def update_state(state: Column, week: Column) -> Column:
        damped_trend = damping * state["trend"]
        level = alpha * units_in_week("sold", week) + (1 - alpha) * (
            state["level"] + damped_trend
        )
        return _state(
            level=level,
            trend=beta * (level - state["level"]) + (1 - beta) * damped_trend,
        )

    weekly = sum_units(
        drop_null_keys(history_lines(lines, season), ["pdv"]), ["pdv", "week"]
    )
    series = weekly.groupBy("pdv").agg(
        collect_weekly_map().alias("sold"), F.min("week").alias("opened")
    )
    weeks = drop_first(F.sequence("opened", F.lit(season.last_week)))
    final_state = F.aggregate(
        weeks,
        _state(level=units_in_week("sold", "opened"), trend=F.lit(0.0)),
        update_state,
    )
    fitted = series.select("pdv", F.inline(F.array(final_state)))

    trend_multipliers = np.cumsum(damping ** np.arange(1, season.horizon + 1))
    forecast = F.col("level") + F.col("trend") * _value_for_week(trend_multipliers)
    return fitted.withColumn("week", explode_weeks(1, season.horizon)).select(
        "pdv",
        "week",
        snap_to_zero(F.col("level")).alias("level"),
        snap_to_zero(F.col("trend")).alias("trend"),
        snap_to_zero(non_negative(forecast)).alias("forecast_qty"),
    )


def product_regression(
    lines: DataFrame, holidays: DataFrame, season: Season
) -> DataFrame:
    """Forecast each product's weekly units by regressing on time, annual seasonality and holidays.

    All products share the same weeks and therefore the same design matrix. Its pseudoinverse is
    computed once, so every coefficient and forecast is a weighted sum of a product's weekly units.
    """
    calendar = build_holiday_calendar(
        holidays, season.first_monday, season.iso_weeks + season.horizon
    )
    time = np.array([entry.week for entry in calendar], dtype=float)
    holiday_days = np.array([entry.holiday_days for entry in calendar], dtype=float)
    if np.ptp(holiday_days[: season.iso_weeks]) == 0:
        holiday_days[:] = 0  # A constant regressor is collinear with the intercept.
    angle = 2 * np.pi * time / WEEKS_PER_CYCLE
    design = np.column_stack(
        [time, holiday_days, np.ones_like(time), np.sin(angle), np.cos(angle)]
    )
    coefficient_weights = np.linalg.pinv(design[: season.iso_weeks])
    forecast_weights = design[season.iso_weeks :] @ coefficient_weights

    def weighted_sum(weights: np.ndarray) -> Column:
        return snap_to_zero(F.sum(F.col(LABEL) * _value_for_week(weights)))

    history = filter_lines_by_date(lines, (season.first_monday, season.horizon_days[0]))
    weekly = sum_units(drop_null_keys(history, ["produto"]), ["produto", "week"])
    fitted = weekly.groupBy("produto").agg(
        weighted_sum(coefficient_weights[0]).alias("trend"),
        weighted_sum(coefficient_weights[1]).alias("holiday_effect"),
        F.array(*map(weighted_sum, forecast_weights)).alias("forecasts"),
    )
    forecast = non_negative(F.element_at("forecasts", F.col("week")))
    return fitted.withColumn("week", explode_weeks(1, season.horizon)).select(
        "produto", "week", "trend", "holiday_effect", forecast.alias("forecast_qty")
    )


def _state(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _value_for_week(values: np.ndarray) -> Column:
    """Return the element of ``values`` at the row's 1-based week number."""
    return F.element_at(F.lit(np.ascontiguousarray(values, dtype=float)), F.col("week"))
