"""Jobs that build the datasets for model training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast import columns
from shelfcast.config import ADVANCED, PRESETS, SIMPLE, Season
from shelfcast.models.dataset import History
from shelfcast.operators.encoding import fit_codes
from shelfcast.operators.features import summarize_row_outcomes, horizon_features
from shelfcast.operators.history import fill_zero_weeks, with_history_features
from shelfcast.operators.panel import with_string_ids
from shelfcast.operators.statistics import cap_outliers, with_past_statistics
from shelfcast.plans.common import read_history_lines, read_panel, read_series
from shelfcast.sources.inputs import Location, read_dimensions
from shelfcast.workspace import materialize


def category_codes(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Fit the numeric encodings for premise, store category and product category."""
    lines_df = read_history_lines(spark, data, season)
    ids_df = lines_df.groupingSets(
        [[key] for key in columns.PAIR_KEY], *columns.PAIR_KEY
    ).agg(F.when(F.grouping("pdv") == 0, "pdv").otherwise("produto").alias("side"))
    active_ids_df = materialize(with_string_ids(ids_df), "active-ids")
    ids_by_entity = {
        entity: active_ids_df.filter(F.col("side") == entity.key)
        for entity in columns.ENTITIES
    }
    return fit_codes(ids_by_entity, read_dimensions(spark, data))


def history_features(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the panel with four lagged quantities and three moving averages per store-product pair."""
    return with_history_features(read_panel(spark, data, season))


def simple_training_set(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the complete panel rows with the main model's 17 features and a time-based split."""
    return History.read(spark, data, season).training_set(SIMPLE)


def advanced_training_set(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the complete panel rows with the advanced model's 21 features and a time-based split."""
    return History.read(spark, data, season).training_set(ADVANCED)


def forecast_grid_features(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return the features of all presets for each known pair and forecast week, with nulls filled."""
    history = History.read(spark, data, season)
    return horizon_features(
        history.pairs(), history.space, columns.ALL_FEATURES, season
    )


def training_split_sizes(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Count each preset's training and validation rows, and its dropped rows by reason."""
    return summarize_row_outcomes(
        History.read(spark, data, season).features(ADVANCED), PRESETS, season
    )


def zero_filled_series(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Zero-fill the weeks without sales in each series and add calendar-week lags."""
    return fill_zero_weeks(read_series(spark, data, season), season.last_week)


def point_in_time_features(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute store, product and pair features from prior weeks only, to avoid label leakage."""
    return with_past_statistics(read_panel(spark, data, season))


def outlier_capping(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Flag per-product outliers in the panel and add a capped quantity for training."""
    return cap_outliers(materialize(read_panel(spark, data, season), "panel"))
