"""Tests for the binned random forest, forcing the large-dataset code paths on small training sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.config import ForestSettings
from shelfcast.models import binned_forest, forest
from shelfcast.models.binned_forest import BinnedForest
from shelfcast.models.forest import Forest
from shelfcast.models.tree_tasks import NODE, OPEN, GrowthState
from tests.support import assert_tables_equal

KEY_COLUMNS = ["week", "pdv", "produto"]
FEATURES = ("week", "level", "kind", "constant")
SETTINGS = ForestSettings(trees=3, max_depth=6, min_leaf_rows=20)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    row_ids = np.arange(4000)
    pdf = pd.DataFrame(
        {
            "week": row_ids % 40,
            "pdv": (row_ids // 40).astype(str),
            "produto": "1",
            "constant": 1.0,
        }
    )
    pdf["level"], pdf["kind"] = rng.integers(0, 60, len(pdf)) / 4, rng.integers(
        -1, 5, len(pdf)
    )
    pdf["quantidade"] = (
        pdf.level * (pdf.kind % 3) + pdf.week / 5 + rng.normal(size=len(pdf))
    )
    return spark.createDataFrame(pdf)


def fit_binned_forest(rows, settings=SETTINGS, branch_rows=1200):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "MLLIB_ROWS", 0)
        patch.setattr(binned_forest, "BRANCH_ROWS", branch_rows)
        patch.setattr(binned_forest, "core_count", lambda spark: 2)
        return Forest.fit(rows, FEATURES, settings)


@pytest.fixture(scope="module")
def fitted(rows):
    return fit_binned_forest(rows)


def fit_brute_force_tree(matrix, labels, weights, depth, gains) -> np.ndarray:
    """Fit a tree by exhaustive split search and return its predictions. Adds error reductions to ``gains``."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    splits = [
        (feature, column <= value)
        for feature, column in enumerate(matrix.T)
        for value in np.unique(column)
    ]
    valid_splits = [
        (f, mask)
        for f, mask in splits
        if min(weights[mask].sum(), weights[~mask].sum()) >= SETTINGS.min_leaf_rows
    ]
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if depth and valid_splits:
        feature, left = min(
            valid_splits,
            key=lambda split: round(
                squared_error(split[1]) + squared_error(~split[1]), 6
            ),
        )
        gains[feature] += (
            squared_error(slice(None)) - squared_error(left) - squared_error(~left)
        )
        for mask in (left, ~left):
            predictions[mask] = fit_brute_force_tree(
                matrix[mask], labels[mask], weights[mask], depth - 1, gains
            )
    return predictions


def test_trees_match_exhaustive_search_on_bootstrap_samples(rows, fitted):
    assert isinstance(fitted, BinnedForest) and fitted.tree_count == SETTINGS.trees
    scored = fitted.predict(rows.withColumn("key", F.xxhash64(*KEY_COLUMNS))).toPandas()
    matrix = scored[list(FEATURES)].to_numpy()
    labels = scored.quantidade.to_numpy()
    initial_state = GrowthState(
        0,
        0,
        SETTINGS.seed,
        (0, 0),
        0,
        [np.array([(1, OPEN, 0, 0)], NODE)] * SETTINGS.trees,
        [],
    )
    samples = np.zeros((SETTINGS.trees, len(labels)))
    gains = np.zeros((SETTINGS.trees, len(FEATURES)))
    for tree_index, sample in enumerate(samples):
        for sampled_rows, weights, _ in initial_state._bootstrap(
            tree_index, scored.key.to_numpy().view(np.uint64), matrix
        ):
            sample[sampled_rows] = weights
    assert samples.mean(axis=1) == approx(1, abs=0.05) and np.cov(samples) == approx(
        np.eye(SETTINGS.trees), abs=0.1
    )
    tree_predictions = [
        fit_brute_force_tree(matrix, labels, sample, SETTINGS.max_depth, gain)
        for sample, gain in zip(samples, gains)
    ]
    assert scored.prediction.to_numpy() == approx(np.mean(tree_predictions, axis=0))
    assert fitted.importances() == approx(
        dict(zip(FEATURES, (gains / gains.sum(axis=1)[:, None]).mean(axis=0)))
    )


def test_trees_are_independent_of_partitioning_and_branch_size(rows, fitted):
    refitted = fit_binned_forest(rows.repartition(3), branch_rows=1)
    assert refitted.node_count == fitted.node_count
    assert_tables_equal(refitted.predict(rows), fitted.predict(rows))


def test_save_and_load_preserves_predictions(rows, fitted, folder):
    loaded = Forest.load(folder, fitted.save(folder), FEATURES)
    assert_tables_equal(loaded.predict(rows), fitted.predict(rows), 0)
    assert (
        loaded.importances() == fitted.importances()
        and loaded.predict(rows.limit(0)).collect() == []
    )


def test_constant_labels_produce_no_splits(rows):
    model = fit_binned_forest(rows.withColumn("quantidade", F.lit(0.1)))
    assert model.node_count == SETTINGS.trees and set(model.importances().values()) == {
        0
    }


def test_thresholds_form_equal_frequency_bins_and_isolate_frequent_values():
    assert list(binned_forest._compute_bin_thresholds(np.arange(100.0), 4)) == [
        24.5,
        49.5,
        74.5,
    ]
    assert list(
        binned_forest._compute_bin_thresholds(np.r_[np.zeros(1000), 1:9], 4)
    ) == [0.5, 1.5, 2.5]
    assert list(
        binned_forest._compute_bin_thresholds(np.r_[0:9, np.full(1000, 9.0)], 4)
    ) == [8.5]


def test_binned_scoring_matches_tree_traversal_with_saved_thresholds(
    spark, fitted, folder, settings
):
    loaded = Forest.load(folder, fitted.save(folder), FEATURES)
    trees = spark.read.parquet((folder / BinnedForest.TABLE).path).collect()
    thresholds = np.concatenate([tree.threshold for tree in trees])
    boundary_values = np.r_[
        thresholds, np.nextafter(thresholds, np.inf), [np.nan, -np.inf] * 20
    ]
    feature_rows = (
        np.random.default_rng(6).choice(boundary_values, (500, len(FEATURES))).tolist()
    )

    def traverse(tree, row, node=0):
        while tree.left[node] != node:
            node = tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
        return tree.value[node]

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    for model in (fitted, loaded):
        assert (
            sum(array.nbytes for tree in model.trees.value for array in tree.values())
            < 16 * model.node_count
        )
        scored = model.predict(
            spark.createDataFrame(feature_rows, list(FEATURES))
        ).collect()
        assert len(scored) == len(feature_rows)
        assert [row.prediction for row in scored] == approx(
            [np.mean([traverse(t, row) for t in trees]) for row in scored]
        )
