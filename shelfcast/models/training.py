"""Shared MLlib utilities for training input, scoring and hold-out error metrics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import INTERACTION, LABEL, MOVING_AVERAGES, PAIR_KEY
from shelfcast.errors import EmptyTrainingSetError
from shelfcast.functions import metrics
from shelfcast.workspace import cached, core_count, ensure_checkpointing

VECTOR = "features"


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble the features into a dense MLlib vector. All values must be non-null."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias(VECTOR)


@dataclass(frozen=True)
class LabelSummary:
    rows: int
    mean: float | None

    @classmethod
    def of(cls, train: DataFrame) -> LabelSummary:
        return cls(*train.agg(F.count("*"), F.avg(LABEL)).first())


def require_rows(count: int) -> int:
    if count == 0:
        raise EmptyTrainingSetError(
            "the training set is empty: no complete weekly row lies in the training weeks; "
            "the training_split_sizes job shows why rows are dropped"
        )
    return count


def rank_feature_importances(
    features: Sequence[str], gains: np.ndarray
) -> dict[str, float]:
    """Return each feature's share of the total ``gains`` in descending order, breaking ties by name."""
    importances = zip(features, (gains / (gains.sum() or 1.0)).tolist())
    return dict(sorted(importances, key=lambda item: (-item[1], item[0])))


def sort_partitions_by_demand(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sort within each partition by demand level, then by pair key and week.

    Adjacent rows then follow mostly the same tree paths, which improves CPU cache locality.
    This roughly halves the per-row cost of both training and scoring.
    """
    demand_cols = [
        F.col(name).cast("float")
        for name in (MOVING_AVERAGES[2], INTERACTION)
        if name in features
    ]
    return rows.sortWithinPartitions(*demand_cols, *PAIR_KEY, "week")


@dataclass(frozen=True)
class TrainingParallelism:
    """The number of input partitions and the number of models to train concurrently."""

    partitions: int
    models_at_once: int

    @classmethod
    def of(
        cls, rows: int, cores: int, models: int, rows_per_partition: int
    ) -> TrainingParallelism:
        """Size training so that every core has a task and no task exceeds roughly ``rows_per_partition`` rows.

        Each partition shuffles one histogram per tree node, so concurrent models are preferred over more
        partitions. Each model also holds per-row state, so concurrency is capped at about two tasks per
        core: one runs while the other's model is between passes.
        """
        num_partitions = max(
            math.ceil(rows / rows_per_partition), math.ceil(cores / models)
        )
        return cls(num_partitions, min(math.ceil(2 * cores / num_partitions), models))


@contextmanager
def tree_input(
    train: DataFrame, features: Sequence[str], models: int, rows_per_partition: int
) -> Iterator[tuple[DataFrame, TrainingParallelism]]:
    """Yield the cached vectors and labels of ``train`` and the parallelism for ``models`` independent models.

    Rows are partitioned and sorted deterministically by key, because MLlib's bootstrap samples depend on
    partitioning and row order: a seed alone does not make training reproducible.
    """
    spark = train.sparkSession
    ensure_checkpointing(spark)
    parallelism = TrainingParallelism.of(
        require_rows(train.count()), core_count(spark), models, rows_per_partition
    )
    sorted_df = sort_partitions_by_demand(
        train.repartition(parallelism.partitions, *PAIR_KEY), features
    )
    with cached(sorted_df.select(feature_vector(features), LABEL)) as vectors_df:
        yield vectors_df, parallelism


@dataclass(frozen=True)
class ErrorMetrics:
    """MAE and RMSE of the raw predictions and of a baseline that always predicts the mean training label."""

    rows: int
    mae: float | None = None
    rmse: float | None = None
    baseline_mae: float | None = None
    baseline_rmse: float | None = None

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        mean_label: float | None,
        prediction: str = "prediction",
    ) -> ErrorMetrics:
        with_baseline_df = scored_df.withColumn(
            "_constant", F.lit(mean_label).cast("double")
        )
        metric_cols = [
            metric(name)
            for name in (prediction, "_constant")
            for metric in (metrics.mae, metrics.rmse)
        ]
        return cls(*with_baseline_df.agg(F.count("*"), *metric_cols).first())

    def __str__(self) -> str:
        if self.mae is None:
            return "no rows were scored"
        return (
            f"MAE {self.mae:.3f}, RMSE {self.rmse:.3f} on {self.rows} rows "
            f"(constant baseline: MAE {self.baseline_mae:.3f}, RMSE {self.baseline_rmse:.3f})"
        )
