"""A weighted ensemble of fitted models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.functions.numbers import null_to_zero


class Predictor(Protocol):
    def predict(self, rows: DataFrame, output: str) -> DataFrame: ...


@dataclass(frozen=True)
class Ensemble:
    members: Mapping[str, Predictor]
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, members: Mapping[str, Predictor], holdout: DataFrame) -> Ensemble:
        """Fit the weights that minimise squared error on ``holdout``, which no member may have been trained on."""
        errors = [F.col(f"{name}_prediction") - F.col(LABEL) for name in members]
        moment_aggs = [
            F.array(*[null_to_zero(F.avg(a * b)) for b in errors]) for a in errors
        ]
        moments = np.array(
            _add_member_predictions(members, holdout).agg(*moment_aggs).first()
        )
        return cls(members, dict(zip(members, solve_convex_weights(moments).tolist())))

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add each member's ``*_prediction`` and ``*_weight`` columns, and the weighted sum as ``output``."""
        weight_cols = {
            f"{name}_weight": F.lit(weight) for name, weight in self.weights.items()
        }
        weighted_sum = sum(
            F.col(f"{name}_prediction") * weight
            for name, weight in self.weights.items()
        )
        return _add_member_predictions(self.members, rows).withColumns(
            {**weight_cols, output: weighted_sum}
        )


def solve_convex_weights(moments: np.ndarray) -> np.ndarray:
    """Return the non-negative weights that sum to 1 and minimise ``w @ moments @ w``.

    The optimum equals the unconstrained optimum for some subset of the members, so every subset is tried.
    """
    num_members = len(moments)
    # A tiny ridge term keeps the matrix non-singular when members are identical or have zero error.
    regularized = moments / (np.trace(moments) or 1.0) + 1e-12 * np.eye(num_members)
    candidates = []
    for subset_size in range(1, num_members + 1):
        for subset in map(list, combinations(range(num_members), subset_size)):
            weights = np.zeros(num_members)
            weights[subset] = np.linalg.solve(
                regularized[np.ix_(subset, subset)], np.ones(subset_size)
            )
            if (weights >= 0).all():
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ regularized @ weights)


def _add_member_predictions(
    members: Mapping[str, Predictor], rows: DataFrame
) -> DataFrame:
    for name, member in members.items():
        rows = member.predict(rows, f"{name}_prediction")
    return rows
