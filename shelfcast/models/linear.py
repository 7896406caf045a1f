"""Ridge regression and Pearson correlations on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, compress

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.functions.numbers import snap_to_zero, nan_to_null
from shelfcast.models.training import VECTOR, feature_vector, require_rows
from shelfcast.sources.tables import records_to_dataframe


@dataclass(frozen=True)
class Scaling:
    """Column means, and population standard deviations for the non-constant columns."""

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        row_count = df.count()
        if row_count == 0:
            return cls(0, {}, {})
        summary = Summarizer.metrics("mean", "variance").summary(
            feature_vector(columns)
        )
        means, variances = (vector.toArray() for vector in df.agg(summary).first()[0])
        stddevs = np.sqrt(variances * (row_count - 1) / row_count)
        # A standard deviation that is negligible relative to the mean is rounding error from an upstream aggregate.
        is_varying = stddevs > 1e-12 * np.abs(means)
        varying_stddevs = compress(zip(columns, stddevs.tolist()), is_varying)
        return cls(row_count, dict(zip(columns, means.tolist())), dict(varying_stddevs))

    def standardized(self, name: str) -> Column:
        return (F.col(name) - self.means[name]) / self.deviations[name]


@dataclass(frozen=True)
class Ridge:
    """A ridge regression model whose weights are in label units per standard deviation of the feature."""

    scaling: Scaling
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], penalty: float = 0.01
    ) -> Ridge:
        """Minimise the mean squared error plus ``penalty`` times the sum of squared weights."""
        scaling = Scaling.fit(train_df, [*features, LABEL])
        require_rows(scaling.rows)
        weights = dict.fromkeys(features, 0.0)
        varying_features = [name for name in features if name in scaling.deviations]
        if varying_features and LABEL in scaling.deviations:
            vectors_df = train_df.select(
                feature_vector([scaling.standardized(n) for n in varying_features]),
                LABEL,
            )
            model = LinearRegression(
                featuresCol=VECTOR,
                labelCol=LABEL,
                solver="normal",
                # MLlib divides the penalty by the label's standard deviation.
                regParam=penalty * scaling.deviations[LABEL],
            ).fit(vectors_df)
            weights.update(zip(varying_features, model.coefficients.toArray().tolist()))
        return cls(scaling, weights)

    @property
    def intercept(self) -> float:
        return self.scaling.means[LABEL]

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        terms = [
            self.scaling.standardized(name) * w for name, w in self.weights.items() if w
        ]
        return df.withColumn(output, sum(terms, F.lit(self.intercept)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for each pair of columns, or null where either is constant."""
    row_count = df.count()
    matrix = np.full((len(columns), len(columns)), np.nan)
    if row_count > 1:
        vectors_df = df.select(feature_vector(sorted(columns)))
        matrix = Correlation.corr(vectors_df, VECTOR).first()[0].toArray().clip(-1, 1)
    records = [
        {
            "variable_a": a,
            "variable_b": b,
            "row_count": row_count,
            "correlation": matrix[i, j],
        }
        for (i, a), (j, b) in combinations(enumerate(sorted(columns)), 2)
    ]
    schema = (
        "variable_a string, variable_b string, row_count bigint, correlation double"
    )
    correlations_df = records_to_dataframe(df.sparkSession, records, schema)
    return correlations_df.withColumn(
        "correlation", snap_to_zero(nan_to_null("correlation"))
    )
