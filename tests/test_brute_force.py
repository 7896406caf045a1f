"""Compare results that are hard to express in SQL with single-machine reference implementations."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from shelfcast.config import SIMPLE
from shelfcast.errors import InputError
from shelfcast.models.ensemble import solve_convex_weights
from shelfcast.plans import classical, planning, profiling
from shelfcast.plans.training_data_sql import SIMPLE_TRAINING_SET
from shelfcast.sources.schemas import TABLES
from tests.support import (
    assert_tables_equal,
    query_to_pandas,
    run_sql,
    collect_sorted_rows,
    write_tables,
)


def assert_near_percentile(
    values: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + tolerance
    assert (values <= estimate).mean() >= quantile - tolerance


@pytest.fixture(scope="module")
def lopsided() -> pd.DataFrame:
    """Return skewed data with a hot key, a null key, a single-row group and many tied values."""
    rng = np.random.default_rng(3)
    groups = ["hot"] * 700 + [None] * 60 + ["pair"] * 2 + ["one"]
    return pd.DataFrame(
        {
            "id": range(len(groups)),
            "g": groups,
            "v": rng.integers(-20, 200, len(groups)),
        }
    )


@pytest.mark.parametrize(
    "weights",
    [
        {1: 2**52 + 1, 2: 2**51 + 3, 10: 10**15 + 7, 11: 5, 12: 5, 13: 1},
        {1: 4, 2: 4 + 2**-32, 3: 2**-32},
        {1: 1e18, 2: 3 * 2**20, 3: 2**-10},
        {1: 0.1, 2: 0.7, 3: 99.9},
    ],
    ids=["large", "tiny", "huge", "decimal"],
)
def test_allocation_is_exact_beyond_double_precision(spark, tmp_path, weights):
    transactions = [
        (store, 7, "2022-12-20", None, float(units)) for store, units in weights.items()
    ]
    result = planning.top_down_forecast(
        spark, write_tables(tmp_path, store_transactions=transactions)
    )

    weights = {store: Fraction(units) for store, units in weights.items()}
    total_units = sum(weights.values())
    quotas = {
        str(store): divmod(total_units // 8 * units, total_units)
        for store, units in weights.items()
    }
    unallocated = total_units // 8 - sum(base_qty for base_qty, _ in quotas.values())
    rounded_up_stores = sorted(quotas, key=lambda store: (-quotas[store][1], store))[
        :unallocated
    ]
    expected = {
        store: base_qty + (store in rounded_up_stores)
        for store, (base_qty, _) in quotas.items()
    }
    assert (
        unallocated
        and dict(collect_sorted_rows(result, "pdv", "weekly_qty")) == expected
    )


@pytest.mark.parametrize("weights", [(1e18, 0.1), (1e300, 1e300)])
def test_allocation_raises_when_it_cannot_be_exact(spark, tmp_path, weights):
    transactions = [
        (store, 7, "2022-12-20", None, units) for store, units in enumerate(weights)
    ]
    with pytest.raises(InputError, match="product 7"):
        planning.top_down_forecast(
            spark, write_tables(tmp_path, store_transactions=transactions)
        )


@pytest.mark.parametrize("tables", ["awkward", "planted"])
def test_ridge_regression(spark, request, tables):
    data = request.getfixturevalue(tables)
    pdf = run_sql(SIMPLE_TRAINING_SET, data).to_pandas()
    is_train = pdf.split == "train"
    features = pdf[list(SIMPLE.features)].astype(float)
    has_variance = features[is_train].round(9).nunique() > 1
    scaled = (
        (features - features[is_train].mean()) / features[is_train].std(ddof=0)
    ).loc[:, has_variance]
    x = scaled[is_train].to_numpy()
    y = pdf.quantidade[is_train].to_numpy()
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.01 * np.eye(x.shape[1]), x.T @ (y - y.mean()) / len(x)
    )
    errors = (scaled @ weights + y.mean() - pdf.quantidade)[~is_train]

    result = classical.linear_model_holdout(spark, data).toPandas()
    expected = dict.fromkeys(SIMPLE.features, 0) | dict(
        zip(scaled.columns, weights), intercept=y.mean()
    )
    assert dict(zip(result.term, result.weight)) == approx(expected, rel=1e-7, abs=1e-7)
    assert set(result.mae) == {result.mae[0]} and result.mae[0] == approx(
        errors.abs().mean()
    )
    assert result.rmse[0] == approx(np.sqrt((errors**2).mean()))


def test_correlations_are_null_for_empty_input(spark, empty):
    result = classical.feature_correlations(spark, empty)
    assert collect_sorted_rows(result, "row_count", "correlation") == [(0, None)] * 153


def test_store_product_and_week_effects(spark, awkward):
    panel = query_to_pandas(
        "SELECT pdv AS store, produto AS product, week, quantidade FROM series", awkward
    )
    panel = panel[panel.quantidade > 0]
    y = np.log(panel.quantidade) - np.log(panel.quantidade).mean()
    row_effects = dict.fromkeys(("store", "product", "week"), 0.0)
    for _ in range(10):
        for entity in row_effects:
            residuals = (y - sum(row_effects.values()) + row_effects[entity]).groupby(
                panel[entity]
            )
            row_effects[entity] = residuals.transform("sum") / (
                residuals.transform("size") + 5
            )
    expected = [
        {
            "entity": entity,
            "id": str(key),
            "panel_rows": len(values),
            "effect": values.iloc[0],
        }
        for entity, effects in row_effects.items()
        for key, values in effects.groupby(panel[entity])
    ]
    assert_tables_equal(
        classical.store_product_week_effects(spark, awkward),
        pa.Table.from_pylist(expected),
    )


def test_effects_are_empty_for_empty_input(spark, empty):
    assert classical.store_product_week_effects(spark, empty).count() == 0


@pytest.mark.parametrize("holidays_from", ["awkward", "empty"])
def test_trend_season_and_holiday_regression(spark, awkward, request, holidays_from):
    holiday_dir = request.getfixturevalue(holidays_from)
    week_sql = "floor(({}::DATE - DATE '2022-01-03') / 7)::INT + 1 AS t".format
    holidays = query_to_pandas(
        f"SELECT DISTINCT holiday_date, {week_sql('holiday_date')} FROM holidays",
        holiday_dir,
    )
    transactions = query_to_pandas(
        f"SELECT produto, quantity, {week_sql('transaction_date')} FROM lines", awkward
    )
    t = np.arange(1, 58)
    holiday_counts = holidays.t.value_counts().reindex(t, fill_value=0)
    design_matrix = np.column_stack(
        [
            t,
            holiday_counts,
            t**0,
            np.sin(2 * np.pi * t / 52),
            np.cos(2 * np.pi * t / 52),
        ]
    )
    expected = []
    for product, product_sales in transactions[transactions.t.between(1, 52)].groupby(
        "produto"
    ):
        series = product_sales.groupby("t").quantity.sum().reindex(t[:52], fill_value=0)
        coefficients = np.linalg.lstsq(design_matrix[:52], series, rcond=None)[0]
        effects = {"trend": coefficients[0], "holiday_effect": coefficients[1]}
        expected += [
            {
                "produto": product,
                "week": np.int32(week),
                **effects,
                "forecast_qty": units,
            }
            for week, units in enumerate(
                (design_matrix[52:] @ coefficients).clip(0), start=1
            )
        ]
    data = {
        name: f"{holiday_dir if name == 'holidays' else awkward}/{name}.parquet"
        for name in TABLES
    }
    assert_tables_equal(
        classical.trend_season_holiday_forecast(spark, data),
        pa.Table.from_pylist(expected),
        1e-7,
    )


@pytest.mark.parametrize("tables", ["awkward", "medium"])
class TestApproximations:
    @pytest.fixture
    def data(self, request, tables):
        return request.getfixturevalue(tables)

    def test_input_profile(self, spark, data):
        transactions = query_to_pandas("SELECT quantity, revenue FROM lines", data)
        result = profiling.approx_input_profile(spark, data).collect()
        assert [row.column_name for row in result] == ["quantity", "revenue"]
        for row in result:
            values = transactions[row.column_name].dropna()
            assert row[1:5] == (
                len(values),
                len(transactions) - len(values),
                values.min(),
                values.max(),
            )
            assert row.distinct_estimate == approx(values.nunique(), rel=0.05, abs=2)
            for percentile in (25, 50, 75, 99):
                assert_near_percentile(
                    values, row[f"p{percentile}"], percentile / 100, 0.001
                )

    def test_product_quantiles(self, spark, data):
        qty_by_product = (
            query_to_pandas("SELECT * FROM series", data).groupby("produto").quantidade
        )
        result = profiling.approx_product_quantiles(spark, data).collect()
        assert len(result) == qty_by_product.ngroups
        for row in result:
            values = qty_by_product.get_group(row.produto)
            assert (row.panel_rows, row.max_qty) == (len(values), values.max())
            for percentile in (50, 90, 99):
                assert_near_percentile(
                    values, row[f"p{percentile}"], percentile / 100, 0.005
                )

    def test_active_counts(self, spark, data):
        sales = query_to_pandas(
            "SELECT week, pdv, pdv || '/' || produto AS pair FROM history_lines", data
        ).dropna()
        result = profiling.approx_active_counts(spark, data).collect()
        assert sorted(row.week for row in result) == sorted(sales.week.unique())
        for row in result:
            week_sales = sales[sales.week == row.week]
            pair_counts = [
                sales.pair[sales.week.between(row.week - n, row.week)].nunique()
                for n in (0, 3, 52)
            ]
            assert row.line_count == len(week_sales)
            assert row[2:] == approx(
                (week_sales.pdv.nunique(), *pair_counts), rel=0.05, abs=2
            )


@settings(deadline=None, derandomize=True, database=None)
@given(arrays(np.float64, (6, 3), elements=st.integers(-5, 5).map(float)))
def test_convex_weights_minimize_squared_error(errors):
    moments = errors.T @ errors
    weights = solve_convex_weights(moments)
    assert (weights >= 0).all() and weights.sum() == approx(1)
    weight_grid = (
        np.array([(a, b, 20 - a - b) for a in range(21) for b in range(21 - a)]) / 20
    )
    assert (
        weights @ moments @ weights
        <= ((weight_grid @ moments) * weight_grid).sum(axis=1).min() + 1e-6
    )
