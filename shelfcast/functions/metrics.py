"""Forecast error metrics as aggregate expressions, so several can be computed in a single pass.

Each metric returns null when it is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import LABEL


def _error(prediction: str, actual: str) -> Column:
    return F.col(prediction).cast("double") - F.col(actual)


def mae(prediction: str = "prediction", actual: str = LABEL) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_error(prediction, actual)))


def rmse(prediction: str = "prediction", actual: str = LABEL) -> Column:
    """Root mean squared error."""
    error = _error(prediction, actual)
    return F.sqrt(F.avg(error * error))


def bias(prediction: str = "prediction", actual: str = LABEL) -> Column:
    """Mean error; positive values indicate over-forecasting."""
    return F.avg(_error(prediction, actual))


def wmape(prediction: str = "prediction", actual: str = LABEL) -> Column:
    """Weighted MAPE: total absolute error divided by total absolute demand."""
    return F.try_divide(F.sum(F.abs(_error(prediction, actual))), F.sum(F.abs(actual)))
