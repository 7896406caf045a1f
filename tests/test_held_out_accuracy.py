"""Evaluate trained models on held-out weeks."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pytest import approx

from shelfcast.config import SIMPLE, ForestSettings, Season
from shelfcast.models.dataset import History
from shelfcast.plans import planning, serving, steps
from shelfcast.plans.common_sql import build_query
from shelfcast.plans.external_sql import HOLIDAY_WEATHER_FEATURES, PROMOTION_FEATURES
from shelfcast.plans.training_data_sql import ADVANCED_TRAINING_SET, SIMPLE_TRAINING_SET
from shelfcast.sources.schemas import TABLES
from tests.support import (
    assert_tables_equal,
    query_to_pandas,
    run_sql,
    spearman_correlation,
    collect_sorted_rows,
)

PAIR_COLUMNS = ["pdv", "produto"]
KEY_COLUMNS = ["week", *PAIR_COLUMNS]
SMALL_FOREST = ForestSettings(trees=8, max_depth=8)


def assert_beats_mean_baseline(
    scored: pd.DataFrame, data: str, prediction_col: str = "prediction"
) -> None:
    """Assert ``scored`` has exactly the validation rows and a lower MAE than predicting the mean training label."""
    pdf = run_sql(SIMPLE_TRAINING_SET, data).to_pandas()
    validation = pdf[pdf.split == "validation"]
    assert (
        len(scored)
        == len(validation)
        == len(scored.merge(validation, on=[*KEY_COLUMNS, "quantidade"]))
    )
    train_mean = pdf.quantidade[pdf.split == "train"].mean()
    assert np.isfinite(scored[prediction_col]).all()
    assert (scored[prediction_col] - scored.quantidade).abs().mean() < (
        train_mean - validation.quantidade
    ).abs().mean()


def perturb_future_sales(data: str, after_week: int, tmp_path) -> dict[str, str]:
    query = f"""
        SELECT * REPLACE (if(weekofyear(transaction_date) > {after_week}, 5 - quantity, quantity) AS quantity)
        FROM store_transactions
    """
    return replace_sales(query, data, tmp_path)


def drop_future_sales(data: str, tmp_path) -> dict[str, str]:
    return replace_sales(
        "SELECT * FROM store_transactions WHERE year(transaction_date) < 2023",
        data,
        tmp_path,
    )


def replace_sales(query: str, data: str, tmp_path) -> dict[str, str]:
    pq.write_table(run_sql(query, data), tmp_path / "changed.parquet")
    paths = {name: f"{data}/{name}.parquet" for name in TABLES}
    return paths | {"store_transactions": str(tmp_path / "changed.parquet")}


def assert_report_matches(scored: pd.DataFrame, folder, prefix: str = "") -> None:
    errors = scored[f"{prefix}prediction"] - scored.quantidade
    report = read_report(folder)
    metrics = report[f"{prefix}errors"]
    assert (metrics["mae"], metrics["rmse"]) == approx(
        (errors.abs().mean(), np.sqrt((errors**2).mean()))
    )
    assert metrics["rows"] == len(scored) and report["settings"]["trees"] > 0


def read_report(folder) -> dict:
    return json.loads((folder / "report.json").read_bytes())


def test_leading_features_are_ranked_by_importance(spark, planted):
    ranked = collect_sorted_rows(
        steps.leading_features(spark, planted),
        "importance_rank",
        "feature",
        "importance",
    )
    assert [rank for rank, _, _ in ranked] == list(range(1, 11)) and ranked[0][
        1
    ] == "pdv_prod_interaction"


def test_raw_predictions_cover_grid_within_training_label_range(spark, awkward):
    scored_df = steps.horizon_predictions(spark, awkward)
    assert scored_df.columns == [*KEY_COLUMNS, "prediction"]
    train_labels = (
        run_sql(SIMPLE_TRAINING_SET, awkward)
        .to_pandas()
        .query("split == 'train'")
        .quantidade
    )
    in_range_df = scored_df.where(
        scored_df.prediction.between(
            float(train_labels.min()), float(train_labels.max())
        )
    )
    assert_tables_equal(
        in_range_df.select(KEY_COLUMNS),
        run_sql(build_query("SELECT week, pdv, produto FROM baseline"), awkward),
    )


@pytest.mark.parametrize("week", [30, 45])
def test_leak_free_features_have_no_target_leakage(spark, small, tmp_path, week):
    original_df, perturbed_df = (
        History.read(spark, data, Season())
        .leak_free_examples()
        .after(week - 1, weeks=1)
        for data in (small, perturb_future_sales(small, week - 1, tmp_path))
    )
    assert_tables_equal(perturbed_df.drop("quantidade"), original_df.drop("quantidade"))
    assert collect_sorted_rows(perturbed_df, "quantidade") != collect_sorted_rows(
        original_df, "quantidade"
    )


@pytest.mark.parametrize("tables", ["awkward", "medium"])
def test_recommendations_are_top_scoring_candidates(spark, request, tables):
    data = request.getfixturevalue(tables)
    candidates_sql = """
        WITH carried AS (
            SELECT pdv, produto, coalesce(lower(trim(categoria_pdv, ' ')), '') AS kind,
                   sum(0.5 ** ((52 - week) / 6)) AS weeks
            FROM series LEFT JOIN store_register USING (pdv) GROUP BY ALL
        ),
        shelves AS (SELECT pdv, kind, count(*) AS carried_products FROM carried GROUP BY ALL)
        SELECT pdv, produto,
               (coalesce(own, 0) + 100 * everywhere / (SELECT count(*) FROM shelves)) / (peers + 100) AS score,
               (pdv, produto) IN (SELECT (pdv, produto) FROM actuals) AS sold_later, carried_products
        FROM shelves CROSS JOIN (SELECT produto, sum(weeks) AS everywhere FROM carried GROUP BY ALL)
        JOIN (SELECT kind, count(*) AS peers FROM shelves GROUP BY ALL) USING (kind)
        LEFT JOIN (SELECT kind, produto, sum(weeks) AS own FROM carried GROUP BY ALL) USING (kind, produto)
        ANTI JOIN carried USING (pdv, produto)
    """
    candidates = query_to_pandas(candidates_sql, data).sort_values(
        ["pdv", "score"], ascending=[True, False]
    )
    result = (
        planning.assortment_recommendations(spark, data)
        .toPandas()
        .sort_values(["pdv", "suggestion_rank"])
    )
    assert result.score.to_numpy() == approx(
        candidates.groupby("pdv").head(10).score.to_numpy()
    )
    assert list(result.suggestion_rank) == list(result.groupby("pdv").cumcount() + 1)
    joined = result.drop_duplicates(PAIR_COLUMNS).merge(
        candidates, on=[*PAIR_COLUMNS, "sold_later", "carried_products"]
    )
    assert len(joined) == len(result) and joined.score_x.to_numpy() == approx(
        joined.score_y.to_numpy()
    )


def test_explanations_sum_to_forest_predictions(spark, medium):
    preset = replace(SIMPLE, forest=ForestSettings(trees=10, max_depth=7, groves=3))
    explained = serving.forecast_explanations(spark, medium, preset=preset).toArrow()
    assert_tables_equal(
        explained.select([*KEY_COLUMNS, "prediction"]),
        steps.horizon_predictions(spark, medium, preset=preset),
    )
    pdf = explained.to_pandas()
    assert list(pdf.columns[6:]) == [
        "calendar_part",
        "store_part",
        "product_part",
        "interaction_part",
    ]
    assert pdf.iloc[:, 5:].sum(axis=1).to_numpy() == approx(
        pdf.prediction.to_numpy(), abs=1e-6
    )
    train_labels = (
        run_sql(SIMPLE_TRAINING_SET, medium)
        .to_pandas()
        .query("split == 'train'")
        .quantidade
    )
    assert pdf.base_value.to_numpy() == approx(train_labels.mean(), rel=0.05)
    assert spearman_correlation(pdf.interaction_part, pdf.pdv_prod_interaction) > 0.5
