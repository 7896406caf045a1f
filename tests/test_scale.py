"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import SettingsError
from shelfcast.operators.joins import join_lookup
from shelfcast.plans import analysis, training_data, weekly
from shelfcast.workspace import materialize, get_checkpoint_dir
from tests.support import get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    return spark.range(0, 90_000, 1, 16).select("id", key.cast("string").alias("key"))


def test_scan_pushes_down_year_filter_and_prunes_columns(spark, small, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(weekly.store_stats(spark, small))
    assert "GreaterThanOrEqual(transaction_date,2022-01-01" in plan
    assert "LessThan(transaction_date,2023-01-01" in plan
    assert "revenue" not in plan and "reference_date" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles", "windows"),
    [
        (weekly.pair_stats, 1, 0),
        (weekly.weekly_sales_enriched, 1, 0),
        (training_data.history_features, 2, 1),
        (training_data.zero_filled_series, 2, 1),
        # These two jobs read from the materialized panel.
        (training_data.simple_training_set, 0, 0),
        (training_data.advanced_training_set, 1, 1),
    ],
)
def test_plan_has_no_redundant_shuffles_or_windows(
    spark, small, job, shuffles, windows
):
    plan = get_executed_plan(job(spark, small))
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Window ")) == (
        shuffles,
        windows,
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_top_products_applies_partial_limit_before_shuffle(spark, small):
    assert "row_number(), 10, Partial" in get_executed_plan(
        analysis.top_products_per_store(spark, small)
    )


def test_skew_join_optimization_applies_between_aggregations(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
