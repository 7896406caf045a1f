"""A model registry that tracks saved versions, their metrics and the current champion."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.columns import Entity
from shelfcast.config import Preset
from shelfcast.errors import SettingsError, StoredDataError
from shelfcast.models.dataset import History
from shelfcast.models.forecaster import Forecaster
from shelfcast.models.training import ErrorMetrics
from shelfcast.operators.features import recompute_features
from shelfcast.sources.folders import Folder
from shelfcast.sources.keyed_table import KeyedTable
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import release

_SCHEMA = (
    "version int, trained_through int, train_rows bigint, test_rows bigint, baseline_mae double, "
    "mae double, is_current boolean, year int, model_folder string"
)


@dataclass(frozen=True)
class ModelRegistry:
    """A folder of saved models and a metadata table with one row per version."""

    folder: Folder

    def versions(self) -> DataFrame:
        return self._table.read()

    def current(self, dimensions: Mapping[Entity, DataFrame]) -> Forecaster:
        current_version = self.versions().filter("is_current").first()
        if current_version is None:
            raise StoredDataError(f"no model has been trained in {self.folder.path}")
        return Forecaster.load(self.folder / current_version.model_folder, dimensions)

    def retrain(
        self, history: History, preset: Preset, through_week: int, test_after: int
    ) -> None:
        """Register a challenger trained through ``through_week`` and promote it if it beats the champion's MAE.

        Both are evaluated on the weeks after ``test_after``. The new version and the promotion decision
        are committed in one final atomic upsert, so a job that fails earlier leaves the versions table
        unchanged. A cutoff week that already has a version is skipped.
        """
        if test_after < through_week:
            raise SettingsError("the test weeks must come after the training weeks")
        existing_versions = [
            row.asDict() for row in self.versions().collect()
        ]  # one row per retraining
        cutoff = {"year": history.season.year, "trained_through": through_week}
        if any(cutoff.items() <= entry.items() for entry in existing_versions):
            return

        preset = replace(preset, statistics_through_week=through_week)
        dataset = history.examples(preset)
        model = Forecaster.fit(history, dataset, preset, through_week)
        test_df = dataset.after(test_after)
        version = len(existing_versions) + 1
        challenger = {
            "version": version,
            **cutoff,
            "train_rows": model.labels.rows,
            **_scores(model.errors_on(test_df)),
            "is_current": True,
            "model_folder": f"models/{version}-{uuid.uuid4().hex[:8]}",
        }
        model.save(self.folder / challenger["model_folder"])

        entries = [challenger]
        if existing_versions:
            champion_model = self.current(history.space.registers)
            champion = next(entry for entry in existing_versions if entry["is_current"])
            champion |= _scores(
                champion_model.errors_on(
                    recompute_features(test_df, champion_model.space)
                )
            )
            should_promote = (
                challenger["mae"] is not None and challenger["mae"] < champion["mae"]
            )
            entries = [
                challenger | {"is_current": should_promote},
                champion | {"is_current": not should_promote},
            ]
        release(dataset.rows)
        self._table.upsert(records_to_dataframe(self.folder.spark, entries, _SCHEMA))

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder / "versions", _SCHEMA, ("version",))


def _scores(metrics: ErrorMetrics) -> dict:
    return {
        "test_rows": metrics.rows,
        "baseline_mae": metrics.baseline_mae,
        "mae": metrics.mae,
    }
