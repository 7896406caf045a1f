"""Tests that training examples built per store-product pair match those built from weekly rows."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfcast.config import ADVANCED, QUICK, SIMPLE, ForestSettings, Season
from shelfcast.models import dataset
from shelfcast.models.dataset import History, SeriesHistory
from shelfcast.plans import serving, staged, steps
from shelfcast.streaming import monitoring
from tests.support import assert_tables_equal, get_executed_plan

STUMP = ForestSettings(trees=1, max_depth=1)
TINY_SETTINGS = replace(QUICK, forest=STUMP)


@pytest.fixture(scope="module")
def by_pair(spark, awkward):
    return SeriesHistory.read(spark, awkward, Season())


@pytest.fixture(scope="module")
def pair_count(spark, planted):
    transactions_df = spark.read.parquet(f"{planted}/store_transactions.parquet")
    return (
        transactions_df.select("internal_store_id", "internal_product_id")
        .distinct()
        .count()
    )


@pytest.fixture
def stored(monkeypatch):
    """Record the row count and executed plan of each materialized examples table."""
    original, materialized = dataset.materialize, []

    def materialize_spy(df, name, *args):
        if name.endswith("examples"):
            materialized.append((df.count(), get_executed_plan(df)))
        return original(df, name, *args)

    monkeypatch.setattr(dataset, "materialize", materialize_spy)
    return materialized


def assert_stored_by_pair(materialized, pair_count, tables=1):
    assert len(materialized) == tables
    assert all(
        0 < row_count <= pair_count and "Window" not in plan
        for row_count, plan in materialized
    )


@pytest.mark.parametrize(
    "preset",
    [
        SIMPLE,
        ADVANCED,
        replace(ADVANCED, averages_include_label=False),
        replace(SIMPLE, statistics_through_week=9),
    ],
)
def test_exploded_series_match_weekly_examples(by_pair, preset):
    by_week = History(by_pair.season, by_pair.panel, by_pair.space)
    exploded_df = by_pair.examples(preset).rows
    expected_df = by_week.examples(preset).rows
    assert exploded_df.dtypes == expected_df.dtypes and expected_df.count() > 0
    assert_tables_equal(exploded_df, expected_df, 0)


def test_lists_all_pairs_without_extra_shuffle(by_pair):
    assert_tables_equal(by_pair.pairs(), History.pairs(by_pair))
    assert "Exchange" not in get_executed_plan(by_pair.pairs())


def test_retraining_materializes_one_row_per_pair_for_each_version(
    spark, planted, stored, pair_count
):
    assert serving.forest_retraining(spark, planted, preset=TINY_SETTINGS).count() == 2
    assert_stored_by_pair(stored, pair_count, tables=2)


def test_leak_free_series_examples_match_weekly_examples(by_pair):
    by_week = History(by_pair.season, by_pair.panel, by_pair.space)
    assert_tables_equal(
        by_pair.leak_free_examples().rows, by_week.leak_free_examples().rows
    )


def test_training_stage_does_not_rematerialize_features(spark, planted, stored):
    stages = staged.staged_forecast(
        spark, planted, preset=TINY_SETTINGS, through="train"
    ).collect()
    row_counts = {row.stage: row.rows_out for row in stages}
    assert (row_counts["train"], row_counts["features"]) == (4000, 5200) and not stored


def test_feature_ranking_materializes_only_training_weeks(spark, planted, stored):
    assert steps.leading_features(spark, planted, preset=TINY_SETTINGS).count() == 10
    train_df = (
        History.read(spark, planted, Season())
        .training_set(TINY_SETTINGS)
        .filter("split = 'train'")
    )
    assert [row_count for row_count, _ in stored] == [train_df.count()]


def test_streaming_model_training_materializes_one_row_per_pair(
    spark, planted, stored, pair_count
):
    monitoring.stream_model_scoring(spark, planted, preset=TINY_SETTINGS)
    assert_stored_by_pair(stored, pair_count)


def test_saved_model_scoring_does_not_reaggregate_panel(spark, planted):
    assert "Aggregate" not in get_executed_plan(
        serving.saved_model_scoring(spark, planted, preset=TINY_SETTINGS)
    )


def test_horizon_predictions_reuse_materialized_pairs(
    spark, planted, stored, pair_count
):
    assert "Aggregate" not in get_executed_plan(
        steps.horizon_predictions(spark, planted, preset=TINY_SETTINGS)
    )
    assert_stored_by_pair(stored, pair_count)


def test_model_uses_all_training_weeks_of_materialized_pairs(
    spark, planted, stored, pair_count
):
    train_df = (
        History.read(spark, planted, Season())
        .training_set(TINY_SETTINGS)
        .filter("split = 'train'")
    )
    assert (
        serving.train_model(spark, planted, preset=TINY_SETTINGS).first().train_rows
        == train_df.count()
    )
    assert_stored_by_pair(stored, pair_count)
