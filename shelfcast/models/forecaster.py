"""A trained random forest bundled with its inference artifacts, excluding the sales history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ENTITIES, PAIR_KEY, Entity
from shelfcast.config import Preset, Season
from shelfcast.errors import StoredDataError
from shelfcast.functions.dates import cyclical_week
from shelfcast.models.binned_forest import BinnedForest
from shelfcast.models.dataset import LabelledDataset, History
from shelfcast.models.forest import Forest
from shelfcast.models.training import ErrorMetrics, LabelSummary
from shelfcast.operators.features import (
    FeatureSpace,
    fill_missing,
    horizon_features,
    with_mean_as_history,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import read_output_table, write_table
from shelfcast.workspace import map_concurrently


@dataclass(frozen=True)
class Forecaster:
    """A forest, its feature statistics and encodings, and the store-product pairs to forecast with their means."""

    preset: Preset
    season: Season
    forest: Forest | BinnedForest
    labels: LabelSummary
    space: FeatureSpace
    pairs: DataFrame

    @classmethod
    def fit(
        cls,
        history: History,
        dataset: LabelledDataset,
        preset: Preset,
        through_week: int | None = None,
    ) -> Forecaster:
        """Train on rows through ``through_week`` (default: the split week), without refitting on later weeks."""
        train_df = dataset.through(through_week or history.season.split_week)
        forest = Forest.fit(train_df, preset.features, preset.forest)
        return cls(
            preset,
            history.season,
            forest,
            LabelSummary.of(train_df),
            dataset.space,
            history.pairs(),
        )

    def errors_on(self, labelled_df: DataFrame) -> ErrorMetrics:
        return ErrorMetrics.of(self.forest.predict(labelled_df), self.labels.mean)

    def horizon_features(self) -> DataFrame:
        return horizon_features(
            self.pairs, self.space, self.preset.features, self.season
        )

    def predict_horizon(self) -> DataFrame:
        """Return the features and raw ``prediction`` for every known pair and forecast week."""
        return self.forest.predict(self.horizon_features())

    def predict_weeks(self, df: DataFrame) -> DataFrame:
        """Add ``known_pair`` and the raw ``prediction`` to a DataFrame with week and pair key columns."""
        # Semi-join first so that scoring a small input never shuffles the full pairs table.
        requested_pairs_df = join_lookup(
            self.pairs, df.select(*PAIR_KEY), PAIR_KEY, "left_semi", match_nulls=True
        )
        joined_df = join_lookup(df, requested_pairs_df, PAIR_KEY, match_nulls=True)
        features_df = self.space.describe(with_mean_as_history(joined_df)).withColumns(
            cyclical_week()
        )
        scored_df = self.forest.predict(fill_missing(features_df, self.preset.features))
        return scored_df.select(
            *df.columns, F.isnotnull("pair_mean").alias("known_pair"), "prediction"
        )

    def save(self, folder: Folder) -> None:
        """Write all model artifacts to ``folder`` and seal it to mark the write as complete."""
        require_no_model(folder)
        tables = {**feature_space_tables(self.space), "pairs": self.pairs}
        map_concurrently(
            folder.spark, lambda name: write_table(tables[name], folder / name), tables
        )
        forest_artifacts = self.forest.save(folder)
        folder.seal(
            {
                "preset": asdict(self.preset),
                "season": asdict(self.season),
                "labels": asdict(self.labels),
                "groves": forest_artifacts,
                "bytes": {
                    name: (folder / name).size()
                    for name in (*tables, *forest_artifacts)
                },
            }
        )

    @classmethod
    def load(cls, folder: Folder, dimensions: Mapping[Entity, DataFrame]) -> Forecaster:
        """Load a saved model. Store and product categories come from the current dimension tables."""
        if not folder.is_sealed():
            raise StoredDataError(
                f"the model in {folder.path} is incomplete: it was never sealed"
            )
        manifest = folder.record()
        invalid_artifacts = [
            name
            for name, size in manifest["bytes"].items()
            if (folder / name).size() != size
        ]
        if invalid_artifacts:
            raise StoredDataError(
                f"the model in {folder.path} is incomplete: {', '.join(invalid_artifacts)} missing or changed"
            )
        preset = Preset.from_dict(manifest["preset"])
        return cls(
            preset,
            Season(**manifest["season"]),
            Forest.load(folder, manifest["groves"], preset.features),
            LabelSummary(**manifest["labels"]),
            read_feature_space(folder, dimensions),
            read_output_table(folder / "pairs"),
        )


def require_no_model(folder: Folder) -> None:
    """Raise if ``folder`` holds a model. Other jobs may be scoring with it, so it is never overwritten."""
    if folder.is_sealed():
        raise StoredDataError(f"{folder.path} already holds a model")


def feature_space_tables(space: FeatureSpace) -> dict[str, DataFrame]:
    """Return the fitted feature space tables, keyed by the folder names that ``read_feature_space`` expects."""
    statistics = {
        f"{entity.name}-statistics": space.statistics[entity] for entity in ENTITIES
    }
    return {**statistics, "codes": space.codes}


def read_feature_space(
    folder: Folder, dimensions: Mapping[Entity, DataFrame]
) -> FeatureSpace:
    statistics = {
        entity: read_output_table(folder / f"{entity.name}-statistics")
        for entity in ENTITIES
    }
    return FeatureSpace(statistics, read_output_table(folder / "codes"), dimensions)
