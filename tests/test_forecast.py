"""Test the forecast jobs end to end, in stages and from a saved model."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from shelfcast.config import ADVANCED, PRESETS, QUICK, SIMPLE, ForestSettings, Season
from shelfcast.errors import SettingsError, StoredDataError
from shelfcast.models import forest, training
from shelfcast.models.dataset import History
from shelfcast.models.forest import Forest
from shelfcast.models.registry import ModelRegistry
from shelfcast.models.training import TrainingParallelism
from shelfcast.plans import serving
from shelfcast.plans.staged import STAGES, StagedRun
from shelfcast.plans.steps_sql import BASELINE_FORECAST
from shelfcast.plans.training_data_sql import TRAINING_SPLIT_SIZES
from shelfcast.sources.keyed_table import KeyedTable
from tests.samples import WORKED_EXAMPLE
from tests.support import assert_tables_equal, fail_once, run_sql, collect_sorted_rows

KEY_COLUMNS = ["week", "pdv", "produto"]
MAX_TRAIN_LABEL_SQL = (
    "SELECT max(quantidade) FROM features WHERE split = 'train' AND drop_reason IS NULL"
)


def test_presets():
    assert [len(preset.features) for preset in PRESETS] == [11, 17, 21]
    assert QUICK.forest == ForestSettings(
        trees=50, max_depth=10, min_leaf_rows=1, seed=42
    )
    assert (
        SIMPLE.forest
        == ADVANCED.forest
        == ForestSettings(trees=100, max_depth=15, min_leaf_rows=2)
    )


@pytest.fixture(scope="module")
def planted_examples(spark, planted):
    return History.read(spark, planted, Season()).examples(QUICK)


@pytest.mark.parametrize("rows_per_partition", [1_000_000, 1500, 400])
def test_forest_learns_synthetic_signal_at_any_partition_size(
    planted_examples, monkeypatch, rows_per_partition
):
    monkeypatch.setattr(forest, "ROWS_PER_PARTITION", rows_per_partition)
    model = Forest.fit(
        planted_examples.through(40),
        QUICK.features,
        ForestSettings(trees=10, max_depth=6),
    )
    assert (len(model.groves), model.tree_count) == (8, 10)
    assert [subforest.getSeed() for subforest in model.groves] == [
        42 + (index << 32) for index in range(8)
    ]

    scored = model.predict(planted_examples.after(40)).toPandas()
    assert (
        scored.prediction - scored.quantidade
    ).abs().mean() < 0.15 * scored.quantidade.std()
    importances = model.importances()
    assert next(iter(importances)) == "pdv_prod_interaction"
    assert importances["premise_encoded"] == 0 and sum(importances.values()) == approx(
        1
    )


@pytest.mark.parametrize("models", [1, 8])
@pytest.mark.parametrize("rows", [1_000, 4_300_000, 10**9])
def test_training_parallelism_uses_all_cores(rows, models):
    for cores in (2, 8, 100, 4_000):
        layout = TrainingParallelism.of(rows, cores, models, 1_000_000)
        assert (
            layout.partitions * layout.models_at_once >= cores
            and layout.partitions >= rows / 1_000_000
        )


def test_training_partitions_scale_with_core_count(planted_examples, monkeypatch):
    monkeypatch.setattr(training, "core_count", lambda spark: 96)
    with training.tree_input(
        planted_examples.through(40), QUICK.features, 8, 10**6
    ) as (vectors_df, layout):
        assert (
            vectors_df.rdd.getNumPartitions() * layout.models_at_once >= 96
            and vectors_df.count() == 4_000
        )


def test_forest_is_independent_of_input_partitioning(planted_examples, tiny_preset):
    train_df = planted_examples.through(40)
    test_df = planted_examples.after(40)
    first_model, second_model = (
        Forest.fit(train_df.repartition(partitions), QUICK.features, tiny_preset.forest)
        for partitions in (2, 5)
    )
    assert_tables_equal(first_model.predict(test_df), second_model.predict(test_df))


def test_run_stage_rejects_missing_upstream_output_and_unknown_stage(worked, folder):
    run = StagedRun(folder, worked)
    run.run_stage("load")
    with pytest.raises(StoredDataError, match="needs the output of stage preprocess"):
        run.run_stage("train")
    with pytest.raises(SettingsError, match="no stage"):
        run.run_stage("deploy")


def test_run_cannot_resume_with_different_preset(worked, folder):
    StagedRun(folder, worked, QUICK)
    with pytest.raises(SettingsError, match="another preset"):
        StagedRun(folder, worked, SIMPLE)


@pytest.fixture(scope="module")
def saved(spark, awkward, tmp_path_factory, tiny_preset):
    path = str(tmp_path_factory.mktemp("saved") / "model")
    return path, serving.saved_model_scoring(spark, awkward, path, preset=tiny_preset)


def test_saved_model_reproduces_predictions_without_sales_data(spark, awkward, saved):
    path, comparison_df = saved
    assert_tables_equal(
        comparison_df.select(KEY_COLUMNS),
        run_sql(BASELINE_FORECAST, awkward).select(KEY_COLUMNS),
    )
    assert (
        comparison_df.where("trained_prediction = loaded_prediction").count()
        == comparison_df.count()
    )
    dimension_paths = {
        name: f"{awkward}/{name}.parquet" for name in ("stores", "products")
    }
    rescored_df = serving.score_model(spark, dimension_paths, path)
    assert_tables_equal(
        rescored_df.drop("prediction"), comparison_df.select(*KEY_COLUMNS, "quantidade")
    )


def test_train_model_returns_summary(spark, planted, tiny_preset):
    ((*summary, node_count),) = collect_sorted_rows(
        serving.train_model(spark, planted, preset=tiny_preset)
    )
    assert summary == ["quick", 11, 4000, 3] and 3 < node_count <= 3 * 63


def test_retraining_creates_two_versions_and_promotes_lower_mae(
    spark, planted, tiny_preset
):
    first, second = sorted(
        serving.forest_retraining(spark, planted, preset=tiny_preset).collect()
    )
    assert (first[:4], second[:4]) == ((1, 40, 4000, 600), (2, 46, 4600, 600))
    assert second.is_current == (second.mae < first.mae) != first.is_current
    assert first.mae < first.baseline_mae and second.mae < second.baseline_mae


def test_saved_model_is_not_overwritten(spark, awkward, saved):
    with pytest.raises(StoredDataError, match="already holds a model"):
        serving.train_model(spark, awkward, saved[0])


@pytest.mark.parametrize("lost", ["_sealed.json", "codes", "grove-1", "*.parquet"])
def test_incomplete_saved_model_is_rejected(spark, awkward, saved, tmp_path, lost):
    incomplete_path = shutil.copytree(
        saved[0], tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(StoredDataError, match="incomplete"):
        serving.score_model(spark, awkward, str(incomplete_path))


def test_registry_promotes_only_improved_versions(
    spark, planted, folder, tiny_preset, monkeypatch
):
    registry = ModelRegistry(folder)
    history = History.read(spark, planted, Season())
    stump_preset = replace(tiny_preset, forest=ForestSettings(trees=1, max_depth=1))

    def get_versions() -> list[tuple]:
        return collect_sorted_rows(
            registry.versions(), "version", "trained_through", "is_current"
        )

    registry.retrain(history, stump_preset, through_week=30, test_after=46)
    with fail_once(monkeypatch, KeyedTable, "upsert"):
        registry.retrain(history, tiny_preset, through_week=40, test_after=46)
    assert get_versions() == [(1, 30, True)]

    registry.retrain(history, tiny_preset, through_week=40, test_after=46)
    registry.retrain(history, stump_preset, through_week=46, test_after=46)
    assert get_versions() == [(1, 30, False), (2, 40, True), (3, 46, False)]
    assert registry.current(history.space.registers).labels.rows == 4000

    model_paths = sorted(Path(folder.path, "models").iterdir())
    serving.forest_retraining(spark, planted, folder.path)
    assert (
        len(get_versions()) == 3
        and sorted(Path(folder.path, "models").iterdir()) == model_paths
    )
