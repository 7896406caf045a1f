"""Staged forecast pipeline. Each stage persists its output so an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import ENTITIES, Entity
from shelfcast.config import SIMPLE, Preset, Season
from shelfcast.errors import SettingsError, StoredDataError
from shelfcast.models.dataset import History
from shelfcast.models.forecaster import (
    Forecaster,
    read_feature_space,
    feature_space_tables,
)
from shelfcast.operators.features import FeatureSpace, build_panel_features
from shelfcast.operators.forecasts import format_forecast
from shelfcast.operators.joins import require_unique_keys
from shelfcast.operators.panel import build_weekly_panel
from shelfcast.sources.folders import Folder
from shelfcast.sources.forecast_csv import read_forecast_csv, write_forecast_csv
from shelfcast.sources.inputs import Location, read_dimensions, read_sale_lines
from shelfcast.sources.tables import (
    read_output_table,
    records_to_dataframe,
    write_table,
)
from shelfcast.workspace import resolve_output_folder

log = logging.getLogger(__name__)

STAGES = ("load", "preprocess", "features", "train", "forecast", "save")


class StagedRun:
    """A single numbered attempt at running the forecast pipeline in ``folder``.

    A stage is complete once its folder has a commit marker. Completed stages from any attempt
    are reused; all other stages are rerun.
    """

    def __init__(
        self,
        folder: Folder,
        data: Location,
        preset: Preset = SIMPLE,
        season: Season = Season(),
    ) -> None:
        self.folder = folder
        self.data = data
        self.preset = preset
        self.season = season
        self.attempt = self._register_attempt()

    @property
    def csv(self) -> Folder:
        """Location of the forecast CSV written by the final stage."""
        return self._home("save") / "forecast.csv"

    def run(self, through: str = STAGES[-1]) -> DataFrame:
        """Run the stages up to and including ``through``, and return ``progress``."""
        for stage in STAGES[: _stage_number(through)]:
            self.run_stage(stage)
        return self.progress()

    def run_stage(self, stage: str) -> None:
        """Run a single stage unless it is already complete. All upstream stages must be complete."""
        stage_folder = self._home(stage)
        if stage_folder.is_sealed():
            log.info("stage %s: reused", stage)
            return
        for upstream_stage in STAGES[: _stage_number(stage) - 1]:
            if not self._home(upstream_stage).is_sealed():
                raise StoredDataError(
                    f"stage {stage} needs the output of stage {upstream_stage}, "
                    f"which is missing from {self.folder.path}"
                )
        handlers = (
            self._load,
            self._preprocess,
            self._features,
            self._train,
            self._forecast,
            self._save,
        )
        rows_out = dict(zip(STAGES, handlers))[stage](stage_folder)
        stage_folder.seal(
            {
                "stage_no": _stage_number(stage),
                "stage": stage,
                "rows_out": rows_out,
                "attempt": self.attempt,
            }
        )
        log.info("stage %s: %d rows", stage, rows_out)

    def progress(self) -> DataFrame:
        """Return one row per completed stage, with its output row count and attempt number."""
        records = [
            folder.record() for folder in map(self._home, STAGES) if folder.is_sealed()
        ]
        schema = "stage_no int, stage string, rows_out bigint, attempt int"
        return records_to_dataframe(self.folder.spark, records, schema)

    def _load(self, stage_folder: Folder) -> int:
        dimensions = read_dimensions(stage_folder.spark, self.data)
        require_unique_keys(dimensions)
        tables = {
            entity.table: dimension_df for entity, dimension_df in dimensions.items()
        }
        tables["lines"] = read_sale_lines(stage_folder.spark, self.data)
        return sum(
            write_table(df, stage_folder / name).count() for name, df in tables.items()
        )

    def _preprocess(self, stage_folder: Folder) -> int:
        panel_df = build_weekly_panel(self._stored("load", "lines"), self.season)
        return write_table(panel_df, stage_folder / "panel").count()

    def _features(self, stage_folder: Folder) -> int:
        panel_df = self._stored("preprocess", "panel")
        feature_space = FeatureSpace.fit(panel_df, self._registers())
        for name, df in feature_space_tables(feature_space).items():
            write_table(df, stage_folder / name)
        return write_table(
            build_panel_features(panel_df, feature_space, self.preset),
            stage_folder / "rows",
        ).count()

    def _train(self, stage_folder: Folder) -> int:
        feature_space = read_feature_space(self._home("features"), self._registers())
        history = History(
            self.season, self._stored("preprocess", "panel"), feature_space
        )
        examples = history.examples_among(self._stored("features", "rows"), self.preset)
        model = Forecaster.fit(history, examples, self.preset)
        if self.preset.validate:
            log.info(
                "validation: %s",
                model.errors_on(examples.after(self.season.split_week)),
            )
        model.save(stage_folder / f"model-{self.attempt}")
        return model.labels.rows

    def _forecast(self, stage_folder: Folder) -> int:
        train_folder = self._home("train")
        model = Forecaster.load(
            train_folder / f"model-{train_folder.record()['attempt']}",
            self._registers(),
        )
        return write_table(
            format_forecast(model.predict_horizon()), stage_folder / "rows"
        ).count()

    def _save(self, stage_folder: Folder) -> int:
        write_forecast_csv(self._stored("forecast", "rows"), self.csv)
        return read_forecast_csv(self.csv).count()

    def _register_attempt(self) -> int:
        """Record this attempt and return its number. Raise if a previous attempt used different settings."""
        attempts_folder = self.folder / "attempts"
        previous_attempts = [attempts_folder / name for name in attempts_folder.names()]
        settings = json.loads(
            json.dumps({"preset": asdict(self.preset), "season": asdict(self.season)})
        )
        if any(
            attempt.is_sealed() and attempt.record() != settings
            for attempt in previous_attempts
        ):
            raise SettingsError(
                f"{self.folder.path} holds a run with another preset or season"
            )
        (attempts_folder / str(len(previous_attempts) + 1)).seal(settings)
        return len(previous_attempts) + 1

    def _home(self, stage: str) -> Folder:
        return self.folder / f"{_stage_number(stage)}-{stage}"

    def _stored(self, stage: str, table_name: str) -> DataFrame:
        return read_output_table(self._home(stage) / table_name)

    def _registers(self) -> Mapping[Entity, DataFrame]:
        return {entity: self._stored("load", entity.table) for entity in ENTITIES}


def staged_forecast(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    preset: Preset = SIMPLE,
    through: str = STAGES[-1],
) -> DataFrame:
    """Start or resume a staged forecast in ``output``, and return its completed stages."""
    return StagedRun(
        resolve_output_folder(spark, data, output, "staged-run"), data, preset, season
    ).run(through)


def staged_forecast_run(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
    preset: Preset = SIMPLE,
) -> DataFrame:
    """Run the pipeline in two attempts: build the features, then resume to train and write the forecast."""
    path = resolve_output_folder(spark, data, output, "staged-run").path
    staged_forecast(spark, data, path, season, preset, through="features")
    return staged_forecast(spark, data, path, season, preset)


def _stage_number(stage: str) -> int:
    if stage not in STAGES:
        raise SettingsError(
            f"there is no stage {stage}; the stages are {', '.join(STAGES)}"
        )
    return STAGES.index(stage) + 1
