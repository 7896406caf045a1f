"""Streaming jobs that compare incoming sales with an existing forecast.

The forecast or model is saved on the first run and reused unchanged across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_KEY
from shelfcast.config import QUICK, Preset, Season
from shelfcast.functions.numbers import to_whole_units
from shelfcast.operators.forecasts import compute_excess_demand
from shelfcast.operators.panel import build_horizon_actuals, drop_null_keys, pair_totals
from shelfcast.plans.common import read_history_lines
from shelfcast.plans.serving import load_saved_model, train_and_save
from shelfcast.sources.folders import Folder
from shelfcast.sources.inputs import Location, stream_sale_lines
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.schemas import PANEL_KEY_SCHEMA
from shelfcast.sources.tables import read_output_table, write_table
from shelfcast.streaming.runner import StreamOptions, run_stream
from shelfcast.workspace import cached, resolve_output_folder


def stream_forecast_monitor(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track demand in excess of the baseline forecast per store and forecast week."""
    output_dir = resolve_output_folder(spark, data, output, "forecast-monitor-stream")
    forecast_dir = output_dir / "forecast"
    if not forecast_dir.is_sealed():
        pairs_df = pair_totals(drop_null_keys(read_history_lines(spark, data, season)))
        write_table(
            pairs_df.select(
                *PAIR_KEY, to_whole_units("pair_mean").alias("forecast_qty")
            ),
            forecast_dir,
        )
        forecast_dir.seal()
    forecast_df = read_output_table(forecast_dir)

    actuals_table = KeyedTable(
        output_dir / "actuals",
        f"{PANEL_KEY_SCHEMA}, quantidade double",
        PANEL_KEY,
        "week",
    )
    schema = (
        "week int, pdv string, forecast_qty bigint, actual_qty double, "
        "pairs_over bigint, excess_qty double"
    )
    monitor_table = KeyedTable(output_dir / "monitor", schema, ("week", "pdv"), "week")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = actuals_table.upsert(batch_df)
        affected_df = actuals_table.read(touched_by=updates_df).join(
            updates_df, list(monitor_table.keys), "left_semi"
        )
        monitor_table.upsert(
            compute_excess_demand(
                affected_df, forecast_df.join(updates_df, "pdv", "left_semi")
            )
        )

    run_stream(
        _stream_horizon_actuals(spark, data, season, pace),
        process_batch,
        output_dir,
        pace,
    )
    return monitor_table.read()


def stream_model_scoring(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    pace: StreamOptions = StreamOptions(),
    model: str | None = None,
    preset: Preset = QUICK,
) -> DataFrame:
    """Score incoming weekly sales with the saved random forest, and upsert the actuals and predictions.

    If no ``model`` path is given, the first run trains ``preset`` on ``season`` and saves the model.
    """
    output_dir = resolve_output_folder(spark, data, output, "model-scoring-stream")
    model_dir = Folder(spark, model) if model else output_dir / "model"
    if model is None and not model_dir.is_sealed():
        train_and_save(model_dir, data, season, preset)
    forecaster = load_saved_model(model_dir, data)

    schema = f"{PANEL_KEY_SCHEMA}, actual_qty double, known_pair boolean, forecast_qty bigint"
    scores_table = KeyedTable(output_dir / "scores", schema, PANEL_KEY, "week")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.withColumnRenamed(LABEL, "actual_qty")) as actuals_df:
            scored_df = forecaster.predict_weeks(actuals_df)
            scores_table.upsert(
                scored_df.withColumn("forecast_qty", to_whole_units("prediction"))
            )

    run_stream(
        _stream_horizon_actuals(spark, data, forecaster.season, pace),
        process_batch,
        output_dir,
        pace,
    )
    return scores_table.read()


def _stream_horizon_actuals(
    spark: SparkSession, data: Location, season: Season, pace: StreamOptions
) -> DataFrame:
    return build_horizon_actuals(
        drop_null_keys(stream_sale_lines(spark, data, pace.files_per_batch)), season
    )
