"""Model-agnostic forecast operators and baselines for model evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_COLUMNS, PANEL_KEY, PRODUCT
from shelfcast.config import Season
from shelfcast.functions import metrics
from shelfcast.functions.dates import explode_weeks
from shelfcast.functions.numbers import (
    non_negative,
    null_to_zero,
    total,
    to_whole_units,
)
from shelfcast.functions.series import units_in_week, collect_weekly_map
from shelfcast.operators.features import expand_over_horizon
from shelfcast.operators.joins import join_lookup, join_dimension_attributes
from shelfcast.operators.panel import history_lines, pair_totals
from shelfcast.operators.ranking import exact_percentiles
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import materialize


def format_forecast(scored: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Convert raw predictions to the output schema: non-negative integer units per week and pair."""
    return scored.select(*PANEL_KEY, to_whole_units(prediction_col).alias(LABEL))


def combine_forecasts(forecasts: Iterable[DataFrame]) -> DataFrame:
    """Union forecasts that were generated separately for different weeks or stores."""
    return reduce(
        DataFrame.unionByName,
        (forecast.select(*PANEL_COLUMNS) for forecast in forecasts),
    )


def pair_mean_forecast(lines: DataFrame, season: Season) -> DataFrame:
    """Build the baseline forecast: each pair's mean over the weeks in which it had sale lines."""
    pairs = pair_totals(history_lines(lines, season))
    return format_forecast(expand_over_horizon(pairs, season), "pair_mean")


def recent_mean_forecast(
    lines: DataFrame, season: Season, origin_week: int, lookback: int = 8
) -> DataFrame:
    """Forecast the weeks after ``origin_week`` with each pair's mean over the trailing ``lookback`` weeks."""
    is_recent = F.col("week").between(origin_week - lookback + 1, origin_week)
    grid = expand_over_horizon(
        pair_totals(history_lines(lines, season).filter(is_recent)), season
    )
    return format_forecast(
        grid.withColumn("week", F.col("week") + origin_week), "pair_mean"
    )


def summarize_forecast(forecast: DataFrame, repeats: int = 1) -> DataFrame:
    """Return one row with the count, total, mean and exact median, counting each forecast ``repeats`` times."""
    summary = exact_percentiles(forecast, [], LABEL, {"median": 0.5})
    return summary.select(
        (repeats * F.col("value_count")).alias("forecast_rows"),
        (repeats * F.col("value_total")).alias("total_quantity"),
        F.col("mean").alias("mean_quantity"),
        F.col("median").alias("median_quantity"),
    )


def score_baselines(panel: DataFrame, split_week: int) -> DataFrame:
    """Compute error metrics for four naive baselines on the panel rows after ``split_week``.

    Products and pairs without history fall back to the global mean.
    """
    is_train = F.col("week") <= split_week
    train_label = F.when(is_train, F.col(LABEL))
    per_pair = panel.groupBy(*PAIR_KEY).agg(
        F.sum(train_label).alias("units"),
        F.count(train_label).alias("rows"),
        F.max_by(LABEL, F.when(is_train, F.col("week"))).alias("last_value"),
        F.collect_list(F.when(~is_train, F.col(LABEL))).alias("actuals"),
    )
    pairs = materialize(per_pair.drop("pdv"), "pair-holdouts")
    pooled_mean = F.try_divide(F.sum("units"), F.sum("rows"))
    product_means = pairs.groupBy("produto").agg(pooled_mean.alias("product_mean"))

    global_mean = F.lit(pairs.agg(pooled_mean).first()[0]).cast("double")
    baselines = {
        "global_mean": global_mean,
        "product_mean": F.col("product_mean"),
        "pair_mean": F.try_divide("units", "rows"),
        "last_value": F.col("last_value"),
    }
    scored = join_lookup(pairs, product_means, ["produto"], match_nulls=True).select(
        F.explode("actuals").alias(LABEL),
        *[
            F.coalesce(prediction, global_mean).alias(name)
            for name, prediction in baselines.items()
        ],
    )

    def build_metrics(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("baseline"),
            F.count("*").alias("scored_rows"),
            metrics.mae(name).alias("mae"),
            metrics.rmse(name).alias("rmse"),
            metrics.bias(name).alias("bias"),
            metrics.wmape(name).alias("wmape"),
        )

    return scored.agg(F.array(*map(build_metrics, baselines)).alias("all")).select(
        F.inline("all")
    )


def backtest_pair_mean(
    panel: DataFrame, origins: Sequence[int], horizon: int
) -> DataFrame:
    """Backtest the pair-mean forecast from each origin, treating missing weeks as zero sales.

    All origins are evaluated in one pass: each pair's series is collected once and then exploded.
    """
    forecasts = [
        F.struct(
            F.lit(origin).alias("origin_week"),
            F.avg(F.when(F.col("week") <= origin, F.col(LABEL))).alias("mean"),
        )
        for origin in origins
    ]
    scored = (
        panel.groupBy(*PAIR_KEY)
        .agg(collect_weekly_map().alias("sold"), F.array(*forecasts).alias("forecasts"))
        .select("sold", F.inline("forecasts"))
        .filter(F.col("mean").isNotNull())
        .withColumn("horizon", explode_weeks(1, horizon))
        .withColumn("prediction", to_whole_units("mean"))
        .withColumn(
            LABEL, units_in_week("sold", F.col("origin_week") + F.col("horizon"))
        )
    )
    errors = scored.groupBy("origin_week", "horizon").agg(
        F.count("*").alias("pair_count"),
        F.sum("prediction").alias("forecast_qty"),
        F.sum(LABEL).alias("actual_qty"),
        metrics.mae().alias("mae"),
        metrics.rmse().alias("rmse"),
        metrics.wmape().alias("wmape"),
    )
    origin_horizon_grid = records_to_dataframe(
        panel.sparkSession,
        [
            {"origin_week": o, "horizon": h}
            for o in origins
            for h in range(1, horizon + 1)
        ],
        "origin_week int, horizon int",
    )
    report = origin_horizon_grid.join(errors, ["origin_week", "horizon"], "left")
    return report.fillna(0, subset=["pair_count", "forecast_qty", "actual_qty"])


def compute_accuracy_by_category(
    forecast: DataFrame, actuals: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare a forecast with actuals per week and product category; a missing side counts as 0."""
    joined = forecast.withColumnRenamed(LABEL, "prediction").join(
        actuals, list(PANEL_KEY), "full"
    )
    flagged = joined.withColumns(
        {"unforecast": F.col("prediction").isNull(), "unsold": F.col(LABEL).isNull()}
    ).fillna(0, subset=["prediction", LABEL])
    categorised = join_dimension_attributes(flagged, products, PRODUCT, "categoria")
    return categorised.groupBy("week", "categoria").agg(
        F.count("*").alias("cells"),
        F.count_if("unforecast").alias("unforecast_cells"),
        F.count_if("unsold").alias("unsold_cells"),
        total("prediction").alias("forecast_qty"),
        total(LABEL).alias("actual_qty"),
        metrics.mae().alias("mae"),
        metrics.wmape().alias("wmape"),
    )


def compute_excess_demand(actuals: DataFrame, weekly_forecast: DataFrame) -> DataFrame:
    """Count the pairs that exceeded their ``forecast_qty`` and sum the excess, per week and store.

    A store's forecast includes its pairs with no sales. A missing forecast is treated as 0.
    """
    excess = non_negative(F.col(LABEL) - null_to_zero("forecast_qty"))
    store_sales = (
        actuals.join(weekly_forecast, list(PAIR_KEY), "left")
        .groupBy("week", "pdv")
        .agg(
            F.sum(LABEL).alias("actual_qty"),
            F.count_if(excess > 0).alias("pairs_over"),
            F.sum(excess).alias("excess_qty"),
        )
    )
    store_forecast = weekly_forecast.groupBy("pdv").agg(
        F.sum("forecast_qty").alias("forecast_qty")
    )
    return store_sales.join(store_forecast, "pdv", "left").fillna({"forecast_qty": 0})
