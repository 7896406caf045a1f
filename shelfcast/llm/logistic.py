"""Logistic regression for small, dense feature sets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# (value, gradient, Hessian). Derivatives are with respect to the weights followed by the intercept.
Loss = tuple[float, np.ndarray, np.ndarray]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with log odds ``features @ weights + intercept``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        row_weights: np.ndarray,
        l2: float,
        offset: np.ndarray | float = 0,
    ) -> LogisticModel:
        """Fit a weighted, L2-regularised model. ``offset`` is a fixed term added to each row's log odds."""
        initial = cls(np.zeros(features.shape[1]), 0.0)
        return initial.minimising(
            lambda model: model.loss(features, labels, row_weights, offset),
            features,
            l2,
        )

    def minimising(
        self, loss_fn: Callable[[LogisticModel], Loss], features: np.ndarray, l2: float
    ) -> LogisticModel:
        """Run Newton's method starting from this model. The L2 penalty applies on the standardised feature scale."""
        mean = features.mean(axis=0)
        std = features.std(axis=0) + 1e-2
        unscale = np.diag(np.append(1 / std, 1))
        unscale[-1, :-1] = -mean / std

        def build_model(weights: np.ndarray) -> LogisticModel:
            return LogisticModel(unscale[:-1] @ weights, unscale[-1] @ weights)

        def compute_objective(weights: np.ndarray) -> Loss:
            loss, gradient, hessian = loss_fn(build_model(weights))
            return (
                loss + l2 * weights @ weights / 2,
                unscale.T @ gradient + l2 * weights,
                unscale.T @ hessian @ unscale + l2 * np.eye(len(weights)),
            )

        weights = np.linalg.solve(unscale, np.append(self.weights, self.intercept))
        loss, gradient, hessian = compute_objective(weights)
        for _ in range(50):
            step = np.linalg.solve(hessian, gradient)
            while (above_tol := np.abs(step).max() >= 1e-4) and (
                trial := compute_objective(weights - step)
            )[0] > loss:
                step /= 2
            weights -= step
            if not above_tol:
                break
            loss, gradient, hessian = trial
        return build_model(weights)

    def loss(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        row_weights: np.ndarray,
        offset: np.ndarray | float = 0,
    ) -> Loss:
        """Return the weighted log loss, its gradient and its Hessian. All three are additive over rows."""
        margins = offset + self.margins(features)
        design = np.column_stack([features, np.ones(len(features))])
        probs = sigmoid(margins)
        return (
            row_weights @ (np.logaddexp(0, margins) - labels * margins),
            design.T @ (row_weights * (probs - labels)),
            (design.T * (row_weights * probs * (1 - probs))) @ design,
        )

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> LogisticModel:
        """Return the model calibrated on held-out rows using Platt scaling (Platt, 1999).

        Only the correction is fitted and regularised, so a small calibration set cannot override the model.
        """
        if not len(labels):
            return self
        margins = self.margins(features)
        correction = LogisticModel.fit(
            margins[:, None], labels, np.ones(len(labels)), 1.0, margins
        )
        slope = 1 + correction.weights[0]
        return LogisticModel(
            slope * self.weights, slope * self.intercept + correction.intercept
        )

    def margin_of(self, features_col: str) -> Column:
        """Build a single SQL expression that computes the log odds from a feature array column."""
        terms = [
            f"{weight!r}D * {features_col}[{idx}]"
            for idx, weight in enumerate(self.weights.tolist())
        ]
        return F.expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))
