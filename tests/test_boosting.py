"""Tests for binned gradient boosting, forcing the large-dataset code path on a small training set."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pytest import approx

from shelfcast.models import binned_forest, boosting
from shelfcast.models.binned_forest import BinnedForest
from shelfcast.models.boosting import BoostedTrees, BoostingSettings


def test_binned_boosting_matches_mllib_when_binning_is_lossless(spark, monkeypatch):
    rng, (series_ids, weeks) = np.random.default_rng(5), np.divmod(np.arange(4000), 20)
    pdf = pd.DataFrame({"week": weeks, "pdv": series_ids.astype(str), "produto": "1"})
    pdf["level"], pdf["kind"] = rng.integers(0, 30, 200)[series_ids], rng.integers(
        -1, 5, len(pdf)
    )
    pdf["quantidade"] = (
        pdf.level * (pdf.kind % 3) + pdf.week / 5 + rng.normal(size=len(pdf))
    )
    train_df = spark.createDataFrame(pdf)
    features = ("week", "level", "kind")
    settings = BoostingSettings(trees=4, max_depth=3)
    mllib_gbt = BoostedTrees.fit(train_df, features, settings)
    monkeypatch.setattr(boosting, "MLLIB_ROWS", 0)
    monkeypatch.setattr(binned_forest, "core_count", lambda spark: 2)
    binned_gbt = BoostedTrees.fit(train_df, features, settings)
    assert isinstance(binned_gbt.model, BinnedForest) and not isinstance(
        mllib_gbt.model, BinnedForest
    )
    scored = binned_gbt.predict(mllib_gbt.predict(train_df, "expected")).toPandas()
    assert scored.prediction.to_numpy() == approx(scored.expected.to_numpy())
