"""A global random forest over all series, trained with MLlib unless the training set is too large."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.config import ForestSettings
from shelfcast.models.binned_forest import BinnedForest, ForestSpec
from shelfcast.models.training import (
    VECTOR,
    sort_partitions_by_demand,
    feature_vector,
    rank_feature_importances,
    tree_input,
)
from shelfcast.models.tree_tasks import MAX_BINS
from shelfcast.sources.folders import Folder
from shelfcast.workspace import Result, map_concurrently, heap_per_task_mb

# Above this row count, the overhead of MLlib's per-row objects and per-node histograms dominates training.
MLLIB_ROWS = 500_000
# About 128 MB of feature values.
ROWS_PER_PARTITION = 1_000_000
# MLlib adds the partition index to the seed; this stride keeps sub-forest seed ranges from overlapping.
_SEED_STRIDE = 1 << 32


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees are split across MLlib sub-forests (``groves``).

    Trees are independent and every sub-forest trains on all rows, so together they form a single forest.
    Training sub-forests concurrently keeps the cores busy without adding partitions, which would multiply
    MLlib's histograms. ``training.TrainingParallelism`` sets the concurrency.
    """

    features: tuple[str, ...]
    groves: tuple[RandomForestRegressionModel, ...]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], settings: ForestSettings
    ) -> Forest | BinnedForest:
        """Train on all rows. For large inputs, return a ``BinnedForest`` with the same settings and interface."""
        row_count = train.count()
        if _needs_binning(row_count, settings):
            return BinnedForest.fit(train, features, settings, row_count)
        spark = train.sparkSession
        # More histogram memory means fewer passes over the data; it does not affect the fitted trees.
        histogram_mb = min(max(heap_per_task_mb(spark) // 8, 8), 512)
        num_subforests = min(settings.trees, settings.groves)
        with tree_input(train, features, num_subforests, ROWS_PER_PARTITION) as (
            vectors_df,
            parallelism,
        ):

            def fit_subforest(index: int) -> RandomForestRegressionModel:
                return RandomForestRegressor(
                    featuresCol=VECTOR,
                    labelCol=LABEL,
                    predictionCol=f"_grove_{index}",
                    numTrees=len(range(index, settings.trees, num_subforests)),
                    maxDepth=settings.max_depth,
                    minInstancesPerNode=settings.min_leaf_rows,
                    maxBins=settings.max_bins,
                    featureSubsetStrategy="all",
                    seed=settings.seed + index * _SEED_STRIDE,
                    maxMemoryInMB=histogram_mb,
                    cacheNodeIds=True,
                ).fit(vectors_df)

            models = map_concurrently(
                spark,
                fit_subforest,
                range(num_subforests),
                at_most=parallelism.models_at_once,
            )
        return cls(tuple(features), tuple(models))

    @classmethod
    def fit_each(
        cls,
        train: DataFrame,
        specs: Sequence[ForestSpec],
        callback: Callable[[Forest | BinnedForest], Result],
        concurrency: int = 1,
    ) -> list[Result]:
        """Train a forest per spec, as ``fit`` would, and return the result of ``callback`` for each.

        For large inputs, shared work is done once. Otherwise at most ``concurrency`` forests are in memory at a time.
        """
        row_count = train.count()
        bin_configs = {(features[0], settings.max_bins) for features, settings in specs}
        if len(bin_configs) == 1 and all(
            _needs_binning(row_count, settings) for _, settings in specs
        ):
            return map_concurrently(
                train.sparkSession,
                callback,
                BinnedForest.fit_each(train, specs, row_count),
                concurrency,
            )
        return map_concurrently(
            train.sparkSession,
            lambda spec: callback(cls.fit(train, *spec)),
            specs,
            concurrency,
        )

    @property
    def tree_count(self) -> int:
        return sum(model.getNumTrees for model in self.groves)

    @property
    def node_count(self) -> int:
        return sum(model.totalNumNodes for model in self.groves)

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the mean prediction across all trees, without clamping or truncation."""
        scored_df = sort_partitions_by_demand(rows, self.features).withColumn(
            VECTOR, feature_vector(self.features)
        )
        for model in self.groves:
            scored_df = model.transform(scored_df)
        weighted_sum = sum(
            F.col(model.getPredictionCol()) * model.getNumTrees for model in self.groves
        )
        return scored_df.select(
            *rows.columns, (weighted_sum / self.tree_count).alias(output)
        )

    def importances(self) -> dict[str, float]:
        """Return normalised gain-based feature importances in descending order, breaking ties by name."""
        gains = sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.groves
        )
        return rank_feature_importances(self.features, gains)

    def save(self, folder: Folder) -> list[str]:
        """Write the sub-forests to ``folder`` and return the artifact names to pass to ``load``."""
        models_by_name = {
            f"grove-{index}": model for index, model in enumerate(self.groves)
        }

        def save_subforest(name: str) -> None:
            models_by_name[name].write().overwrite().save((folder / name).path)

        map_concurrently(folder.spark, save_subforest, models_by_name)
        return list(models_by_name)

    @classmethod
    def load(
        cls, folder: Folder, names: Sequence[str], features: Sequence[str]
    ) -> Forest | BinnedForest:
        if BinnedForest.TABLE in names:
            return BinnedForest.load(folder, features)
        paths = [(folder / name).path for name in names]
        models = map_concurrently(folder.spark, RandomForestRegressionModel.load, paths)
        return cls(tuple(features), tuple(models))


def _needs_binning(rows: int, settings: ForestSettings) -> bool:
    return (
        rows > MLLIB_ROWS and settings.max_bins <= MAX_BINS and settings.max_depth > 0
    )
