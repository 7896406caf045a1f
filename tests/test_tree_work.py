"""Tests that binned forest optimizations for series and top tree levels still produce exact trees."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.models import tree_tasks
from shelfcast.models.tree_paths import TreeTopLevels, descend
from shelfcast.models.tree_tasks import NODE, OPEN, FeatureKinds, GrowthState
from tests.test_binned_forest import (
    FEATURES,
    KEY_COLUMNS,
    SETTINGS,
    fit_brute_force_tree,
    fit_binned_forest,
)

WEEKS, SERIES, STEADY = 40, 1000, 14
SHAPE = (2 + STEADY, 64)


@pytest.fixture(scope="module")
def block():
    """Build a block of synthetic series: the week, a week-dependent feature, static features and varied labels."""
    rng, (series, week) = np.random.default_rng(2), np.divmod(
        np.arange(WEEKS * SERIES), WEEKS
    )
    features = [week, week * 7 % 11, *rng.integers(0, 64, (STEADY, SERIES))[:, series]]
    labels = rng.choice([-3, 0, 0.1, 1, 2, 3, 255, 256, 1e9], len(week))
    columns = {
        "series": series,
        "key": rng.integers(-(2**63), 2**63, len(week)),
        "label": labels,
    }
    batch = pa.record_batch(
        columns
        | {f"feature_{index}": values * 1.0 for index, values in enumerate(features)}
    )
    return next(
        tree_tasks.as_block(
            tree_tasks.bin_rows([batch], [np.arange(63) + 0.5] * SHAPE[0], 1), SHAPE
        )
    )


@pytest.fixture(scope="module")
def root(block):
    nodes = np.array([(1, OPEN, 0, WEEKS * SERIES)], NODE)
    return GrowthState(
        5, 1, 42, SHAPE, 10**6, [nodes], [[1]], kinds=FeatureKinds.of(block["evidence"])
    )


def test_only_week_feature_is_aggregated_per_row(root):
    assert (root.kinds.varying, list(root.kinds.following), len(root.kinds.steady)) == (
        [0],
        [1],
        STEADY,
    )


def test_feature_is_varying_if_it_varies_within_or_across_blocks():
    def build_evidence(*columns):
        rows = tree_tasks.BinnedRows(
            np.zeros(2), np.array(columns, np.uint8), np.zeros(2)
        )
        return tree_tasks._pack(FeatureKinds.evidence(rows, 4))

    kinds = FeatureKinds.of(
        pa.array(
            [
                build_evidence([0, 1], [2, 3], [1, 1]),
                build_evidence([0, 1], [3, 2], [0, 2]),
            ]
        )
    )
    assert (kinds.varying, kinds.following, kinds.steady) == ([0, 1, 2], {}, [])


def test_routing_rows_to_branch_preserves_bins_labels_and_weights(block, root):
    ((_, keys, rows),) = tree_tasks.read_blocks([block])
    sample_indices, weights, _ = map(
        np.concatenate, zip(*root._bootstrap(0, keys, keys))
    )
    decoded_rows, decoded_weights = root.kinds.received(
        next(root.deal_rows([block]))["content"]
    )
    assert (decoded_rows.bins == rows.bins[:, sample_indices]).all()
    assert (decoded_rows.labels == rows.labels[sample_indices]).all() and (
        decoded_weights == weights
    ).all()


@pytest.mark.parametrize("depth", [0, 1, 4, 7])
def test_top_levels_lookup_matches_traversal_from_root(depth):
    rng = np.random.default_rng(3)
    node_ids = np.arange(255)
    is_leaf = (node_ids >= 127) | (node_ids % 9 == 5)
    thresholds = np.where(is_leaf, np.inf, rng.random(255))
    tree = (
        np.where(is_leaf, node_ids, 2 * node_ids + 1),
        rng.integers(0, 5, 255),
        thresholds,
    )
    columns = rng.choice([*thresholds, np.nan], (5, 1001))
    row_indices = np.arange(1001)
    top_levels = TreeTopLevels([tree], depth)
    end_nodes = top_levels.ends[0][
        top_levels.turns(0, top_levels.answers(columns), len(row_indices))
    ]
    assert (
        end_nodes
        == descend(columns, row_indices, tree, depth, np.zeros_like(row_indices))
    ).all()


@pytest.mark.parametrize("branch_rows", [1, 700])
def test_deep_tree_on_series_matches_brute_force_fit(spark, branch_rows):
    rng, (series, week) = np.random.default_rng(4), np.divmod(np.arange(12_000), 20)
    pdf = pd.DataFrame(
        {"week": week, "pdv": series.astype(str), "produto": "1", "constant": 1.0}
    )
    pdf["level"], pdf["kind"] = rng.integers(0, 60, 600)[series], week * 3 % 7
    pdf["quantidade"] = (
        pdf.level * (pdf.kind % 3) + pdf.week / 5 + rng.normal(size=len(pdf))
    )
    train_df = spark.createDataFrame(pdf)
    settings = replace(SETTINGS, trees=1, max_depth=10)
    model = fit_binned_forest(train_df, settings, branch_rows)
    scored_pdf = model.predict(
        train_df.withColumn("key", F.xxhash64(*KEY_COLUMNS))
    ).toPandas()
    keys = scored_pdf.key.to_numpy().view(np.uint64)
    state = GrowthState(0, 0, settings.seed, (0, 0), 0, [], [])
    sample_indices, weights, _ = map(
        np.concatenate, zip(*state._bootstrap(0, keys, keys))
    )
    sample = scored_pdf.iloc[sample_indices]
    feature_matrix = sample[list(FEATURES)].to_numpy()
    labels = sample.quantidade.to_numpy()
    expected = fit_brute_force_tree(
        feature_matrix,
        labels,
        weights * 1.0,
        settings.max_depth,
        np.zeros(len(FEATURES)),
    )
    assert sample.prediction.to_numpy() == approx(expected)


def test_split_search_skips_empty_bins_for_small_nodes(block, root, monkeypatch):
    histograms, original = [], GrowthState._best_cuts
    monkeypatch.setattr(
        GrowthState,
        "_best_cuts",
        lambda self, hist: histograms.append(hist) or original(self, hist),
    )
    deep_state = replace(root, max_depth=15)
    deep_state.finish_branches(pa.Table.from_batches(deep_state.deal_rows([block])))
    assert all((hist.totals.real > 0).all() for hist in histograms)
    assert (
        sum(len(hist.totals) for hist in histograms)
        < sum(len(hist.ids) for hist in histograms) * np.prod(SHAPE) / 2
    )


def test_rounding_error_from_large_label_does_not_affect_next_node():
    sums = 1 + 1j * np.random.default_rng(5).random((2, 3, 40))
    sums[0, :, 7] += 1e17j
    left, total = tree_tasks.SparseHistograms.of(np.array([2, 3]), sums).left_totals(40)
    assert (left.reshape(sums.shape)[..., :-1] == sums.cumsum(axis=2)[..., :-1]).all()
    assert (total == sums.cumsum(axis=2)[:, 0, -1]).all()
