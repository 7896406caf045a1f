"""Model features, shared by training and forecasting to prevent training-serving skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from shelfcast import columns
from shelfcast.columns import ENTITIES, PRODUCT, STORE, Entity
from shelfcast.config import Preset, Season
from shelfcast.functions.dates import cyclical_week, explode_weeks
from shelfcast.functions.numbers import nan_to_null, total
from shelfcast.operators.encoding import UNKNOWN_CODE, apply_codes, fit_codes
from shelfcast.operators.history import (
    explode_series_with_history,
    with_history_features,
)
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.statistics import (
    join_past_statistics,
    compute_entity_statistics,
)
from shelfcast.workspace import map_concurrently, materialize, release

DROP_REASONS = (
    "unknown_store",
    "unknown_product",
    "null_attribute",
    "single_row",
    "short_history",
)
SPLITS = ("train", "validation")


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted statistics, category encodings and dimension tables for stores and products."""

    statistics: Mapping[Entity, DataFrame]
    codes: DataFrame
    registers: Mapping[Entity, DataFrame]

    @classmethod
    def fit(
        cls, panel: DataFrame, dimensions: Mapping[Entity, DataFrame]
    ) -> FeatureSpace:
        statistics = _fit_statistics(panel)
        return cls(
            statistics,
            materialize(fit_codes(statistics, dimensions), "codes"),
            dimensions,
        )

    def with_statistics_of(self, panel: DataFrame) -> FeatureSpace:
        """Return a copy with the same encodings and statistics refitted on ``panel``, e.g. earlier weeks only."""
        return replace(self, statistics=_fit_statistics(panel))

    def describe(self, df: DataFrame) -> DataFrame:
        """Add all features that depend only on the store-product pair. Missing statistics stay null."""
        for entity, lookup in self._lookups.items():
            df = join_lookup(df, lookup, [entity.key], match_nulls=True)
        defaults = {name: UNKNOWN_CODE for name in columns.ENCODED_FEATURES}
        defaults |= {flag: False for e in ENTITIES for flag in (e.listed, e.described)}
        return df.fillna(defaults).withColumn(columns.INTERACTION, _interaction())

    def release(self) -> None:
        """Release the materialized tables of a feature space fitted in this run."""
        release(*self.statistics.values(), self.codes, *self._lookups.values())

    @cached_property
    def _lookups(self) -> dict[Entity, DataFrame]:
        """Narrow numeric lookups with one row per id, so the large side is joined only once per entity."""

        def build_lookup(entity: Entity) -> DataFrame:
            dimension = self.registers[entity]
            flagged = dimension.select(
                entity.key,
                *entity.attributes,
                F.lit(True).alias(entity.listed),
                _is_complete(dimension).alias(entity.described),
            ).dropna(subset=[entity.key])
            encoded = apply_codes(flagged, self.codes, entity).drop(*entity.attributes)
            return materialize(
                self.statistics[entity].join(encoded, entity.key, "full"), entity.table
            )

        return dict(
            zip(
                ENTITIES,
                map_concurrently(self.codes.sparkSession, build_lookup, ENTITIES),
            )
        )


def build_panel_features(
    panel: DataFrame, feature_space: FeatureSpace, preset: Preset
) -> DataFrame:
    """Add the preset's features to every panel row, including incomplete rows."""
    if preset.uses_history:
        panel = with_history_features(
            panel, include_current=preset.averages_include_label
        )
    return feature_space.describe(panel).withColumns(cyclical_week())


def drop_reason(preset: Preset) -> Column:
    """Return the reason a ``build_panel_features`` row is excluded from training, or null if it is complete."""
    return _first_drop_reason([*_pair_drop_conditions(), _has_short_history(preset)])


def split_name(season: Season) -> Column:
    train, validation = SPLITS
    return F.when(F.col("week") <= season.split_week, train).otherwise(validation)


def training_set(features: DataFrame, preset: Preset, season: Season) -> DataFrame:
    """Select the keys, ``split``, label and preset features from complete ``build_panel_features`` rows."""
    return _select_example_columns(
        features.filter(drop_reason(preset).isNull()), preset, season
    )


def build_training_series(
    series: DataFrame, feature_space: FeatureSpace, preset: Preset
) -> DataFrame:
    """Return the complete pairs from ``collect_pair_series`` with the preset's pair-level features."""
    complete = feature_space.describe(series).filter(
        _first_drop_reason(_pair_drop_conditions()).isNull()
    )
    fitted_features = [
        name for name in preset.features if name in columns.FITTED_FEATURES
    ]
    return complete.select(*columns.PAIR_KEY, "weeks", "units", *fitted_features)


def training_weeks(series: DataFrame, preset: Preset, season: Season) -> DataFrame:
    """Explode ``build_training_series`` output into ``training_set`` rows without a join or shuffle."""
    exploded = explode_series_with_history(
        series, preset.averages_include_label
    ).withColumns(cyclical_week())
    return _select_example_columns(
        exploded.filter(~_has_short_history(preset)), preset, season
    )


def recompute_features(df: DataFrame, feature_space: FeatureSpace) -> DataFrame:
    """Replace the fitted features with those from ``feature_space``, filling missing statistics with 0."""
    enriched = feature_space.describe(df.drop(*columns.FITTED_FEATURES))
    return fill_missing(enriched, columns.FITTED_FEATURES).select(*df.columns)


def recompute_point_in_time_features(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Recompute each row's statistics from earlier weeks only, filling undefined values with 0."""
    enriched = join_past_statistics(
        df.drop(*set(columns.FITTED_FEATURES) - set(columns.ENCODED_FEATURES)), panel
    )
    return fill_missing(
        enriched.withColumn(columns.INTERACTION, _interaction()),
        columns.FITTED_FEATURES,
    ).select(*df.columns)


def summarize_row_outcomes(
    features: DataFrame, presets: Sequence[Preset], season: Season
) -> DataFrame:
    """Count rows and sum units per preset and outcome (train, validation or drop reason)."""
    outcomes = [
        F.coalesce(drop_reason(p), split_name(season)).alias(p.name) for p in presets
    ]
    outcome_totals = features.groupBy(*outcomes).agg(
        F.count("*").alias("panel_rows"), F.sum(columns.LABEL).alias(columns.LABEL)
    )

    def build_entry(preset: Preset, outcome: str) -> Column:
        sums = [
            total(F.when(F.col(preset.name) == outcome, F.col(measure))).alias(measure)
            for measure in ("panel_rows", columns.LABEL)
        ]
        return F.struct(
            F.lit(preset.name).alias("preset"), F.lit(outcome).alias("outcome"), *sums
        )

    entries = [
        build_entry(preset, outcome)
        for preset in presets
        for outcome in DROP_REASONS + SPLITS
    ]
    return outcome_totals.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


def expand_over_horizon(pairs: DataFrame, season: Season) -> DataFrame:
    """Repeat each row for every forecast ``year`` and ``week``."""
    return pairs.select(
        F.lit(season.year + 1).alias("year"),
        explode_weeks(1, season.horizon).alias("week"),
        "*",
    )


def with_mean_as_history(pairs: DataFrame) -> DataFrame:
    """Impute each history feature with ``pair_mean``, since lags are unavailable for future weeks."""
    return pairs.withColumns(
        {name: F.col("pair_mean") for name in columns.HISTORY_FEATURES}
    )


def fill_missing(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Fill missing features with 0. Incomplete pairs are excluded from training but still scored."""
    return df.fillna(0, subset=list(feature_names))


def horizon_features(
    pairs: DataFrame,
    feature_space: FeatureSpace,
    feature_names: Sequence[str],
    season: Season,
) -> DataFrame:
    """Build the scoring input, joining pair-level features before exploding over the forecast weeks."""
    grid = expand_over_horizon(
        feature_space.describe(with_mean_as_history(pairs)), season
    )
    filled = fill_missing(grid.withColumns(cyclical_week()), feature_names)
    return filled.select(
        "year", *columns.PANEL_KEY, *[f for f in feature_names if f != "week"]
    )


def _pair_drop_conditions() -> list[Column]:
    return [
        ~F.col(STORE.listed),
        ~F.col(PRODUCT.listed),
        ~(F.col(STORE.described) & F.col(PRODUCT.described)),
        F.least(*columns.statistics("count")) < 2,
    ]


def _has_short_history(preset: Preset) -> Column:
    oldest_lag = columns.LAGS[max(columns.LAGS)]
    return F.col(oldest_lag).isNull() if preset.uses_history else F.lit(False)


def _first_drop_reason(conditions: Sequence[Column]) -> Column:
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in zip(DROP_REASONS, conditions)
        ]
    )


def _select_example_columns(df: DataFrame, preset: Preset, season: Season) -> DataFrame:
    return df.select(
        *columns.PANEL_KEY,
        split_name(season).alias("split"),
        columns.LABEL,
        *[name for name in preset.features if name != "week"],
    )


def _interaction() -> Column:
    return F.col(STORE.statistic("mean")) * F.col(PRODUCT.statistic("mean"))


def _fit_statistics(panel: DataFrame) -> dict[Entity, DataFrame]:
    def fit(entity: Entity) -> DataFrame:
        return materialize(
            compute_entity_statistics(panel, entity), f"{entity.name}-statistics"
        )

    return dict(zip(ENTITIES, map_concurrently(panel.sparkSession, fit, ENTITIES)))


def _is_complete(dimension: DataFrame) -> Column:
    complete = F.lit(True)
    for field in dimension.schema:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = nan_to_null(value)
        complete &= value.isNotNull()
    return complete
