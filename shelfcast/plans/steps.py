"""Individual steps of the forecast pipeline, for debugging unexpected values.

Each job runs the pipeline through one operator and returns the intermediate result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import columns
from shelfcast.columns import LABEL, PAIR_KEY, PANEL_COLUMNS, PANEL_KEY, PRODUCT, STORE
from shelfcast.config import QUICK, SIMPLE, Preset, Season
from shelfcast.functions import metrics
from shelfcast.functions.dates import cyclical_week
from shelfcast.functions.numbers import to_whole_units
from shelfcast.models.dataset import History, SeriesHistory
from shelfcast.models.forecaster import Forecaster
from shelfcast.operators import features, panel
from shelfcast.operators.forecasts import combine_forecasts, pair_mean_forecast
from shelfcast.operators.history import with_history_features
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.profiling import (
    compute_column_statistics,
    describe_schema,
    null_counts,
    with_quartiles,
)
from shelfcast.plans.common import read_history_lines, read_panel
from shelfcast.plans.forecast import PREVIEW_ROWS
from shelfcast.plans.planning import cold_start_forecast
from shelfcast.plans.validation import feature_importance
from shelfcast.sources.forecast_csv import (
    delivery_order,
    read_forecast_csv,
    write_forecast_csv,
)
from shelfcast.sources.inputs import (
    FORECAST_INPUTS,
    Location,
    read_raw_table,
    read_dimension,
    read_sale_lines,
    read_table,
)
from shelfcast.workspace import resolve_output_folder


def loaded_lines(spark: SparkSession, data: Location) -> DataFrame:
    """Load the sale lines, validating columns and converting NaN to null."""
    return read_table(spark, data, "store_transactions")


def lines_with_text_ids(spark: SparkSession, data: Location) -> DataFrame:
    """Return the sale lines with their join keys cast to strings."""
    return panel.with_string_ids(read_sale_lines(spark, data))


def parsed_dates(spark: SparkSession, data: Location) -> DataFrame:
    """Return each line's parsed sale and booking timestamps, regardless of source type."""
    return read_sale_lines(spark, data, "reference_date").select(
        "transaction_date", "reference_date"
    )


def sale_calendar(spark: SparkSession, data: Location) -> DataFrame:
    """Return the calendar year and ISO week assigned to each sale."""
    return panel.with_calendar(read_sale_lines(spark, data)).select(
        "transaction_date", "year", "week"
    )


def history_year_lines(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the sale lines used to build the panel."""
    return panel.with_string_ids(read_history_lines(spark, data, season))


def panel_week_range(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel's row count and its first and last week."""
    return panel.summarize_panel_range(read_panel(spark, data, season))


def panel_with_stores(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Join the panel to the store dimension."""
    return join_dimension(
        read_panel(spark, data, season), read_dimension(spark, data, STORE), STORE
    )


def panel_with_products(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Join the panel to the product dimension."""
    products_df = read_dimension(spark, data, PRODUCT)
    return join_dimension(read_panel(spark, data, season), products_df, PRODUCT)


def panel_with_season(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel with a cyclical (sine and cosine) encoding of the week."""
    return read_panel(spark, data, season).withColumns(cyclical_week())


def panel_with_lags(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel with lagged quantities for each store-product pair."""
    return with_history_features(read_panel(spark, data, season)).select(
        *PANEL_COLUMNS, *columns.LAGS.values()
    )


def panel_with_averages(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    include_current: bool = True,
) -> DataFrame:
    """Return the panel with each pair's moving averages, optionally including the current row."""
    features_df = with_history_features(
        read_panel(spark, data, season), include_current
    )
    return features_df.select(*PANEL_COLUMNS, *columns.MOVING_AVERAGES.values())


def panel_with_statistics(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel with store and product statistics."""
    features_df = History.read(spark, data, season).features(SIMPLE)
    return features_df.select(
        *PANEL_COLUMNS, *columns.statistics("mean", "std", "min", "max", "count")
    )


def panel_with_interaction(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel with the store mean, the product mean and their interaction term."""
    features_df = History.read(spark, data, season).features(QUICK)
    return features_df.select(
        *PANEL_COLUMNS, *columns.statistics("mean"), columns.INTERACTION
    )


def panel_split_in_time(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Assign each panel row to the train or validation split by week."""
    return read_panel(spark, data, season).withColumn(
        "split", features.split_name(season)
    )


def complete_panel_rows(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = SIMPLE,
) -> DataFrame:
    """Return the panel rows that meet a preset's completeness requirements."""
    return History.read(spark, data, season).training_set(preset).select(*PANEL_COLUMNS)


def preset_training_set(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Return the label and features for the given preset."""
    return History.read(spark, data, season).training_set(preset)


def known_pairs(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the distinct store-product pairs to forecast."""
    return panel.with_string_ids(
        read_history_lines(spark, data, season).select(*PAIR_KEY).distinct()
    )


def pair_means(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute each pair's mean quantity over the weeks in which it has sale lines."""
    return panel.pair_totals(read_history_lines(spark, data, season)).select(
        *PAIR_KEY, "pair_mean"
    )


def horizon_grid(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return one row per known pair and forecast week."""
    return features.expand_over_horizon(known_pairs(spark, data, season), season)


def horizon_history(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the forecast grid with lags and moving averages imputed from the pair mean."""
    imputed_df = features.with_mean_as_history(pair_means(spark, data, season)).drop(
        "pair_mean"
    )
    return features.expand_over_horizon(imputed_df, season)


def horizon_inputs(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Return a preset's model inputs for the forecast horizon, with missing features set to 0."""
    history = History.read(spark, data, season)
    return features.horizon_features(
        history.pairs(), history.space, preset.features, season
    )


def horizon_predictions(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Return a preset's raw predictions for the forecast horizon, before clamping and truncation."""
    history = SeriesHistory.read(spark, data, season)
    model = Forecaster.fit(history, history.examples(preset), preset)
    return model.predict_horizon().select(*PANEL_KEY, "prediction")


def leading_features(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Return the ten most important features of a preset's model."""
    return (
        feature_importance(spark, data, season, preset)
        .filter("in_top_ten")
        .drop("in_top_ten")
    )


def orderable_means(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return each pair's mean alongside its non-negative integer forecast quantity."""
    return pair_means(spark, data, season).withColumn(
        LABEL, to_whole_units("pair_mean")
    )


def baseline_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the pair-mean forecast in the four-column output schema."""
    return pair_mean_forecast(read_sale_lines(spark, data), season)


def baseline_with_new_stores(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Combine the baseline forecast with the cold-start forecast for new stores."""
    cold_start_df = features.expand_over_horizon(
        cold_start_forecast(spark, data, season), season
    )
    baseline_df = baseline_forecast(spark, data, season)
    return combine_forecasts(
        [baseline_df, cold_start_df.withColumnRenamed("weekly_qty", LABEL)]
    )


def baseline_in_delivery_order(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the baseline forecast sorted in output order."""
    return baseline_forecast(spark, data, season).orderBy(*delivery_order())


def baseline_preview(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the first rows of the sorted baseline forecast."""
    return baseline_in_delivery_order(spark, data, season).limit(PREVIEW_ROWS)


def delivered_baseline(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
) -> DataFrame:
    """Write the baseline forecast as CSV and read it back, as a downstream consumer would."""
    output_folder = resolve_output_folder(spark, data, output, "baseline-forecast")
    write_forecast_csv(baseline_forecast(spark, data, season), output_folder)
    return read_forecast_csv(output_folder)


def weekly_mae(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute the MAE of the raw pair means per forecast week, over pairs with actuals."""
    joined_df = _join_means_to_actuals(spark, data, season)
    return joined_df.groupBy("week").agg(metrics.mae("pair_mean").alias("mae"))


def weekly_rmse(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute the RMSE of the raw pair means per forecast week, over pairs with actuals."""
    joined_df = _join_means_to_actuals(spark, data, season)
    return joined_df.groupBy("week").agg(metrics.rmse("pair_mean").alias("rmse"))


def input_shapes(spark: SparkSession, data: Location) -> DataFrame:
    """Return the row and column counts of each input table."""

    def compute_shape(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )

    return _describe_inputs(spark, data, compute_shape)


def input_schemas(spark: SparkSession, data: Location) -> DataFrame:
    """Return each input column's position and stored type, with its table's row count."""

    def summarize_schema(df: DataFrame) -> DataFrame:
        field_names = ("column_name", "position", "stored_type")
        structs = [
            F.struct(*[F.lit(entry[n]).alias(n) for n in field_names])
            for entry in describe_schema(df)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.inline(F.array(*structs)), "row_count"
        )

    return _describe_inputs(spark, data, summarize_schema)


def input_nulls(spark: SparkSession, data: Location) -> DataFrame:
    """Count the missing values in each input column."""
    return _describe_inputs(spark, data, null_counts)


def input_statistics(spark: SparkSession, data: Location) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of numeric and timestamp input columns."""

    def compute_statistics(df: DataFrame) -> DataFrame:
        is_numeric_or_timestamp = F.col("data_kind").isin(
            "integer", "float", "timestamp"
        )
        return with_quartiles(
            compute_column_statistics(df).filter(is_numeric_or_timestamp), df
        )

    return _describe_inputs(spark, data, compute_statistics).select(
        "table_name",
        "column_name",
        (F.col("row_count") - F.col("null_count")).alias("value_count"),
        *("mean", "std", "min_value", "q1", "median", "q3", "max_value"),
    )


def _join_means_to_actuals(
    spark: SparkSession, data: Location, season: Season
) -> DataFrame:
    actuals_df = panel.build_horizon_actuals(read_sale_lines(spark, data), season)
    return actuals_df.join(pair_means(spark, data, season), list(PAIR_KEY))


def _describe_inputs(
    spark: SparkSession, data: Location, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each input and union the results, tagged with ``table_name``. An unreadable input fails the job."""
    profile_dfs = [
        profile_fn(read_raw_table(spark, data, table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in FORECAST_INPUTS
    ]
    return reduce(DataFrame.unionByName, profile_dfs)
