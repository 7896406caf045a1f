"""Test feature contributions for a forest fitted on a large training set."""

from __future__ import annotations

from pyspark.sql import functions as F
from pytest import approx

from shelfcast.config import ForestSettings
from shelfcast.models.binned_forest import BinnedForest
from shelfcast.models.explanations import explain
from tests.support import get_executed_plan


def test_computes_feature_group_contributions_without_explode_or_shuffle(spark):
    week = F.col("id") % 2
    kind = F.shiftright("id", 1) % 2
    columns = {
        "week": week,
        "pdv": F.col("id"),
        "produto": F.lit(1),
        "kind": kind,
        "quantidade": 2 * week + 10 * kind,
    }
    train_df = spark.range(0, 8000, 1, 2).withColumns(columns)
    forest = BinnedForest.fit(
        train_df, ["week", "kind"], ForestSettings(trees=4, max_depth=2), 8000
    )
    explained_df = explain(
        forest,
        train_df,
        ["pdv", "week", "kind"],
        {"kind": "store_part", "week": "calendar_part"},
    )
    assert not any(
        operator in get_executed_plan(explained_df)
        for operator in ("Generate", "Exchange")
    )
    pdf = explained_df.toPandas()
    assert pdf.prediction.to_numpy() == approx(
        (2 * pdf.week + 10 * pdf.kind).to_numpy()
    )
    assert pdf.prediction.to_numpy() == approx(
        (pdf.base_value + pdf.store_part + pdf.calendar_part).to_numpy()
    )
    assert pdf.store_part.to_numpy() == approx((10 * pdf.kind - 5).to_numpy(), abs=0.2)
    assert pdf.calendar_part.to_numpy() == approx(
        (2 * pdf.week - 1).to_numpy(), abs=0.2
    )
