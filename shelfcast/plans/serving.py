"""Model serving jobs: persistence, batch scoring and retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import FEATURE_GROUPS, INTERACTION, LABEL, PANEL_KEY
from shelfcast.config import QUICK, SIMPLE, Preset, Season
from shelfcast.functions.numbers import to_whole_units
from shelfcast.models.dataset import History, SeriesHistory
from shelfcast.models.explanations import explain
from shelfcast.models.forecaster import Forecaster, require_no_model
from shelfcast.models.registry import ModelRegistry
from shelfcast.operators.joins import join_lookup, require_unique_keys
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Location, read_dimensions
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import resolve_output_folder


def train_and_save(
    folder: Folder, data: Location, season: Season, preset: Preset
) -> Forecaster:
    """Train a preset's model and save it with its feature order, statistics, category codes and pairs."""
    require_no_model(folder)
    history = SeriesHistory.read(folder.spark, data, season)
    model = Forecaster.fit(history, history.examples(preset), preset)
    model.save(folder)
    return model


def load_saved_model(folder: Folder, data: Location) -> Forecaster:
    """Load a saved model. The only input tables read are the store and product dimensions."""
    dimensions = read_dimensions(folder.spark, data)
    require_unique_keys(dimensions)
    return Forecaster.load(folder, dimensions)


def train_model(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Train and save a model for later scoring, and return a one-row summary."""
    model = train_and_save(
        resolve_output_folder(spark, data, output, "model"), data, season, preset
    )
    summary = {
        "preset": preset.name,
        "feature_count": len(preset.features),
        "train_rows": model.labels.rows,
        "tree_count": model.forest.tree_count,
        "node_count": model.forest.node_count,
    }
    schema = "preset string, feature_count int, train_rows bigint, tree_count int, node_count bigint"
    return records_to_dataframe(spark, [summary], schema)


def score_model(spark: SparkSession, data: Location, model: str) -> DataFrame:
    """Forecast with the model saved at ``model``, without reading any sales data."""
    predictions_df = load_saved_model(Folder(spark, model), data).predict_horizon()
    return predictions_df.select(
        *PANEL_KEY, "prediction", to_whole_units("prediction").alias(LABEL)
    )


def saved_model_scoring(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    preset: Preset = QUICK,
) -> DataFrame:
    """Train, save and reload a model, then join the original and reloaded models' predictions."""
    folder = resolve_output_folder(spark, data, output, "model")
    original_df = train_and_save(folder, data, season, preset).predict_horizon()
    trained_df = original_df.select(
        *PANEL_KEY, original_df["prediction"].alias("trained_prediction")
    )
    loaded_df = score_model(spark, data, folder.path).withColumnRenamed(
        "prediction", "loaded_prediction"
    )
    return join_lookup(trained_df, loaded_df, PANEL_KEY, match_nulls=True)


def forest_retraining(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    preset: Preset = QUICK,
    origins: Sequence[int] = (40, 46),
) -> DataFrame:
    """Train a model version per cutoff week in ``origins``, promoting it only if it performs better.

    Versions are evaluated on the weeks after the last origin, which are held out from all of them.
    """
    registry = ModelRegistry(resolve_output_folder(spark, data, output, "models"))
    history = SeriesHistory.read(spark, data, season)
    for week in origins:
        registry.retrain(history, preset, through_week=week, test_after=max(origins))
    return registry.versions().drop("year", "model_folder")


def forecast_explanations(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    preset: Preset = SIMPLE,
) -> DataFrame:
    """Decompose raw predictions into a base value and calendar, store, product and interaction contributions."""
    history = History.read(spark, data, season)
    model = Forecaster.fit(history, history.examples(preset), preset)
    contribution_cols = {
        name: f"{group}_part"
        for group, names in FEATURE_GROUPS.items()
        for name in names
        if name in preset.features
    }
    keys = [*PANEL_KEY, *{INTERACTION} & contribution_cols.keys()]
    return explain(model.forest, model.horizon_features(), keys, contribution_cols)
