"""Sales history, prepared once and shared across models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ALL_FEATURES, LABEL, PAIR_KEY, Entity
from shelfcast.config import ADVANCED, Preset, Season
from shelfcast.operators.features import (
    FeatureSpace,
    build_panel_features,
    recompute_features,
    recompute_point_in_time_features,
    build_training_series,
    training_set,
    training_weeks,
)
from shelfcast.operators.history import collect_pair_series
from shelfcast.operators.joins import require_unique_keys
from shelfcast.operators.panel import build_weekly_panel
from shelfcast.sources.inputs import Location, read_dimensions, read_sale_lines
from shelfcast.workspace import materialize, release, run_concurrently


@dataclass(frozen=True)
class History:
    """A season's materialized weekly panel and the feature space fitted to it."""

    season: Season
    panel: DataFrame
    space: FeatureSpace

    @classmethod
    def read(cls, spark: SparkSession, data: Location, season: Season) -> History:
        return cls.of(
            read_sale_lines(spark, data), read_dimensions(spark, data), season
        )

    @classmethod
    def of(
        cls,
        sale_lines: DataFrame,
        dimensions: Mapping[Entity, DataFrame],
        season: Season,
    ) -> History:
        require_unique_keys(dimensions)
        return cls.of_panel(
            materialize(build_weekly_panel(sale_lines, season), "panel"),
            dimensions,
            season,
        )

    @classmethod
    def of_panel(
        cls, panel: DataFrame, dimensions: Mapping[Entity, DataFrame], season: Season
    ) -> History:
        return cls(season, panel, FeatureSpace.fit(panel, dimensions))

    def pairs(self) -> DataFrame:
        """Return the mean label of every store-product pair in the panel, including incomplete pairs."""
        return self.panel.groupBy(*PAIR_KEY).agg(F.avg(LABEL).alias("pair_mean"))

    def features(self, preset: Preset) -> DataFrame:
        return build_panel_features(self.panel, self.space, preset)

    def training_set(self, preset: Preset) -> DataFrame:
        return training_set(self.features(preset), preset, self.season)

    def examples(
        self, preset: Preset, features: DataFrame | None = None
    ) -> LabelledDataset:
        """Return the preset's training set, materialized because training reads it several times.

        Pass the preset's ``features`` if they have already been computed.
        """
        features = self.features(preset) if features is None else features
        rows, space = self._restated(
            training_set(features, preset, self.season), preset
        )
        return LabelledDataset(materialize(rows, f"{preset.name}-examples"), space)

    def examples_among(self, features_df: DataFrame, preset: Preset) -> LabelledDataset:
        """Select the training set from the materialized ``features_df``, copying it only if its statistics change."""
        if preset.statistics_through_week is not None:
            return self.examples(preset, features_df)
        return LabelledDataset(
            training_set(features_df, preset, self.season), self.space
        )

    def leak_free_examples(self) -> LabelledDataset:
        """Return the rows that are complete for every preset, with point-in-time features from earlier weeks only."""
        full_preset = replace(
            ADVANCED, features=ALL_FEATURES, averages_include_label=False
        )
        rows = recompute_point_in_time_features(
            self.training_set(full_preset), self.panel
        )
        return LabelledDataset(materialize(rows, "leak-free-examples"), self.space)

    def release(self) -> None:
        """Release the scratch tables. Models fitted to this history can no longer forecast afterwards."""
        release(self.panel)
        self.space.release()

    def _restated(
        self, rows: DataFrame, preset: Preset
    ) -> tuple[DataFrame, FeatureSpace]:
        """Recompute statistics through the preset's cutoff week, if any, and return the rows and feature space."""
        if preset.statistics_through_week is None:
            return rows, self.space
        space = self.space.with_statistics_of(
            self.panel.filter(F.col("week") <= preset.statistics_through_week)
        )
        return recompute_features(rows, space), space


@dataclass(frozen=True)
class SeriesHistory(History):
    """A history that also keeps one row per store-product pair, for jobs that need the pairs or their lags.

    It produces the same rows as ``History``, but pair-level columns are joined and stored once per pair instead
    of once per week, and the lags, the means and all models share a single shuffle.
    """

    series: DataFrame

    @classmethod
    def of_panel(
        cls, panel: DataFrame, dimensions: Mapping[Entity, DataFrame], season: Season
    ) -> SeriesHistory:
        space, series = run_concurrently(
            panel.sparkSession,
            lambda: FeatureSpace.fit(panel, dimensions),
            lambda: materialize(collect_pair_series(panel), "series"),
        )
        return cls(season, panel, space, series)

    def pairs(self) -> DataFrame:
        return self.series.select(*PAIR_KEY, "pair_mean")

    def training_set(self, preset: Preset) -> DataFrame:
        return training_weeks(
            build_training_series(self.series, self.space, preset), preset, self.season
        )

    def examples(
        self, preset: Preset, features: DataFrame | None = None
    ) -> LabelledDataset:
        if features is not None:
            return super().examples(preset, features)
        series, space = self._restated(
            build_training_series(self.series, self.space, preset), preset
        )
        explode_weeks = partial(training_weeks, preset=preset, season=self.season)
        return LabelledDataset(
            materialize(series, f"{preset.name}-examples", explode_weeks), space
        )

    def release(self) -> None:
        release(self.series)
        super().release()


@dataclass(frozen=True)
class LabelledDataset:
    """Labelled rows and the feature space needed to build the same features for new rows."""

    rows: DataFrame
    space: FeatureSpace

    def through(self, week: int) -> DataFrame:
        return self.rows.filter(F.col("week") <= week)

    def after(self, week: int, weeks: int | None = None) -> DataFrame:
        """Return the rows after ``week``, optionally limited to the next ``weeks`` weeks."""
        later_rows = self.rows.filter(F.col("week") > week)
        return (
            later_rows
            if weeks is None
            else later_rows.filter(F.col("week") <= week + weeks)
        )
