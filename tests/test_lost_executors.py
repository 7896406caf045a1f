"""Test that jobs return the same results when all executor state is lost mid-run."""

from __future__ import annotations

import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrameWriter

from shelfcast.catalog import get_all_jobs
from shelfcast.config import QUICK, ForestSettings, Season
from shelfcast.models.dataset import History
from shelfcast.models.forest import Forest
from tests.support import assert_tables_equal, run_sql
from tests.test_jobs_match_sql import SQL_STATEMENTS


@pytest.mark.parametrize("name", ["feed_ingest", "stream_demand_spikes"])
def test_cached_data_is_recomputed_after_executor_loss(
    spark, awkward, lose_executors_before, name
):
    loss_counts = lose_executors_before(DataFrameWriter, "parquet")
    assert_tables_equal(
        get_all_jobs()[name](spark, awkward), run_sql(SQL_STATEMENTS[name], awkward)
    )
    assert sum(loss_counts) > 0


def test_forest_predictions_are_unchanged_after_executor_loss(
    spark, planted, lose_executors_before
):
    examples = History.read(spark, planted, Season()).examples(QUICK)

    def fit_and_predict():
        forest = Forest.fit(
            examples.through(40), QUICK.features, ForestSettings(trees=2, max_depth=12)
        )
        return forest.predict(examples.after(40))

    expected_df = fit_and_predict()
    loss_counts = lose_executors_before(Estimator, "fit")
    assert_tables_equal(fit_and_predict(), expected_df)
    assert sum(loss_counts) > 0
