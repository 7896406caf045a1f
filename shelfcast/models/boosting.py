"""Gradient-boosted trees, trained with MLlib or, for large training sets, on binned rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from shelfcast.columns import LABEL
from shelfcast.models import boosting_tasks
from shelfcast.models.binned_forest import (
    PARCELS,
    BinnedForest,
    binned_input,
    to_scoring_tree,
)
from shelfcast.models.training import VECTOR, feature_vector, tree_input
from shelfcast.models.tree_paths import CROWN_LEVELS
from shelfcast.models.tree_tasks import (
    MAX_BINS,
    NODE,
    OPEN,
    GrowthState,
    links,
    updated,
)

# Pickle this module with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(boosting_tasks)

# Above this row count, MLlib's cached per-row objects cost more than a pass over binned rows.
MLLIB_ROWS = 2_000_000
# Shallow trees have small histograms, so they can use much smaller partitions than a forest.
_ROWS_PER_PARTITION = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    min_leaf_rows: int = 20
    loss: str = "squared"
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    features: tuple[str, ...]
    model: GBTRegressionModel | BinnedForest

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], settings: BoostingSettings
    ) -> BoostedTrees:
        """Fit on all rows, using the binned trainer for large inputs with squared loss and shallow trees."""
        row_count = train.count()
        is_shallow = 0 < settings.max_depth <= CROWN_LEVELS
        if (
            row_count > MLLIB_ROWS
            and is_shallow
            and settings.loss == "squared"
            and settings.max_bins <= MAX_BINS
        ):
            return cls(
                tuple(features), _boost_binned(train, features, settings, row_count)
            )
        estimator = GBTRegressor(
            featuresCol=VECTOR,
            labelCol=LABEL,
            predictionCol="_boosted",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.step_size,
            minInstancesPerNode=settings.min_leaf_rows,
            lossType=settings.loss,
            maxBins=settings.max_bins,
            seed=settings.seed,
        )
        with tree_input(train, features, 1, _ROWS_PER_PARTITION) as (vectors, _):
            return cls(tuple(features), estimator.fit(vectors))

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        if isinstance(self.model, BinnedForest):
            return self.model.predict(rows, output)
        scored = self.model.transform(
            rows.withColumn(VECTOR, feature_vector(self.features))
        )
        return scored.drop(VECTOR).withColumnRenamed("_boosted", output)


def _boost_binned(
    train: DataFrame, features: Sequence[str], settings: BoostingSettings, rows: int
) -> BinnedForest:
    """Boost as MLlib does: the first tree fits the labels, and each later one steps along twice the residuals.

    A forest predicts the mean of its trees, so node values are scaled to make that mean equal the weighted sum.
    """
    previous_trees, trees = [], []
    with binned_input(train, features, settings.max_bins, rows) as binned:
        initial_state = GrowthState(
            settings.max_depth,
            settings.min_leaf_rows,
            settings.seed,
            (len(features), settings.max_bins),
            branch_rows=0,
            trees=[np.array([(1, OPEN, 0, 0)], NODE)],
            wanted=[[1]],
            kinds=binned.kinds,
        )
        for weight in [1.0] + [2 * settings.step_size] * (settings.trees - 1):
            nodes = _fit_next_tree(binned.blocks, initial_state, previous_trees)
            tree = to_scoring_tree(nodes, len(features), -np.inf, np.inf)
            previous_trees.append((links(nodes), weight * tree["value"]))
            trees.append(tree | {"value": settings.trees * weight * tree["value"]})
    return BinnedForest(
        tuple(features),
        binned.thresholds,
        train.sparkSession.sparkContext.broadcast(trees),
    )


def _fit_next_tree(
    blocks: DataFrame, growth: GrowthState, earlier: Sequence[tuple]
) -> np.ndarray:
    """Grow one level per pass. A shallow tree has at most 32 histograms per block, so no shuffle is needed."""
    parents = []
    while growth.wanted[0]:
        task = partial(boosting_tasks.sum_residuals, growth=growth, earlier=earlier)
        histograms = blocks.mapInArrow(task, PARCELS).toArrow()
        *pending, nodes_row = growth.choose_splits(
            pa.concat_tables([histograms, *parents])
        ).to_pylist()
        parent_rows = [
            {
                "tree": 0,
                "block": 0,
                "part": row["wanted"] // 2,
                "content": row["content"],
            }
            for row in pending
        ]
        parents = [pa.Table.from_pylist(parent_rows, histograms.schema)]
        nodes = updated(growth.trees[0], np.frombuffer(nodes_row["nodes"], NODE))
        growth = replace(
            growth,
            trees=[nodes],
            wanted=[[row["wanted"] for row in pending]],
            depth=growth.depth + 1,
        )
    return growth.trees[0]
