"""Tests that binned forests fitted on the same data share computation and match individual fits."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from shelfcast.config import ForestSettings
from shelfcast.models import binned_forest, forest
from shelfcast.models.forest import Forest

STUMP = ForestSettings(trees=1, max_depth=1)


@pytest.fixture
def calls_of(monkeypatch):
    """Force binned training at any input size and return a helper that spies on a ``binned_forest`` function."""
    monkeypatch.setattr(forest, "MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_forest, "core_count", lambda spark: 2)

    def record_calls(name: str) -> list[tuple]:
        original, calls = getattr(binned_forest, name), []
        monkeypatch.setattr(
            binned_forest, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return record_calls


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic series with a week-dependent feature, a static one and one that varies per row."""
    keys = ["id % 20 AS week", "string(id DIV 20) AS pdv", "'1' AS produto"]
    features = [
        "week * 3 % 7 AS season",
        "pmod(hash(pdv), 90) AS level",
        "pmod(hash(id), 9) AS lag",
    ]
    return spark.range(0, 3000, 1, 2).selectExpr(
        *keys, *features, "season * level / 8 + lag + week AS quantidade"
    )


def assert_matches_individual_fits(train_df, configs, models):
    for config, model in zip(configs, models, strict=True):
        expected = Forest.fit(train_df, *config)
        assert model.features == expected.features
        np.testing.assert_equal(
            (model.thresholds, model.trees.value),
            (expected.thresholds, expected.trees.value),
        )


def test_forests_with_different_features_bin_input_once(rows, calls_of):
    binning_calls = calls_of("binned_input")
    settings = ForestSettings(trees=2, max_depth=6)
    configs = [
        (("week", "level", "season"), settings),
        (("week", "lag", "season", "level"), settings),
    ]
    models = Forest.fit_each(rows, configs, lambda model: model)
    assert len(binning_calls) == 1
    assert_matches_individual_fits(rows, configs, models)


def test_shallower_forest_is_truncated_from_deepest_forest(rows, calls_of):
    finish_calls = calls_of("_finish_branches")
    configs = [
        (("week", "level", "lag"), ForestSettings(2, depth, leaf))
        for depth, leaf in [(7, 2), (2, 2), (6, 90)]
    ]
    models = Forest.fit_each(rows, configs, lambda model: model)
    assert len(finish_calls) == 2
    assert_matches_individual_fits(rows, configs, models)
