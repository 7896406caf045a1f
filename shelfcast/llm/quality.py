"""A semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import fold, held_out, label_sample
from shelfcast.llm.logistic import LogisticModel, Loss, sigmoid
from shelfcast.llm.quality_views import VIEWS, describe
from shelfcast.llm.tasks import Batches, Columns, map_batches
from shelfcast.workspace import map_concurrently, core_count, materialize, release

_CALIBRATION_FOLD = 1


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. The classifiers are fitted on at most ``max_labelled`` labelled documents.

    In each of the ``rounds``, each view scores the remaining documents. Predictions with probability of at
    least ``confidence`` become pseudo-labels for the other view, replacing the previous round's. Their sample
    weight is ``trust``, except that an overrepresented class is downweighted to its labelled proportion.
    """

    max_labelled: int = 40_000
    rounds: int = 3
    confidence: float = 0.95
    trust: float = 0.1
    ridge: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, the prior log odds of good quality, and pseudo-label counts per view."""

    views: dict[str, LogisticModel]
    prior: float
    received: dict[str, int]

    @classmethod
    def fit(
        cls, features_df: DataFrame, labels: DataFrame, settings: CoTrainingSettings
    ) -> QualityModel:
        """Train on ``labels.quality``, reserving one fold of the sample for calibration."""
        sample = F.broadcast(
            label_sample(features_df, labels, "quality", settings.max_labelled)
        )
        # Deduplicate by id so that repeated ids cannot push the sample over its size limit.
        grouped = features_df.join(sample, "doc_id").groupBy("doc_id", "label")
        examples = grouped.agg(
            *[F.min_by(view, "text_hash").alias(view) for view in VIEWS]
        )
        labelled = (
            examples.withColumns({"fold": fold(), "trust": F.lit(1.0)})
            .toArrow()
            .sort_by("doc_id")
        )
        num_positive = pc.sum(labelled["label"], min_count=0).as_py()
        prior = math.log((num_positive + 1) / (len(labelled) - num_positive + 1))
        is_calibration = pc.field("fold") == _CALIBRATION_FOLD
        calibration = labelled.filter(is_calibration)
        training = labelled.filter(~is_calibration)
        if not len(training):
            return cls({}, prior, {})

        unlabelled = features_df.filter(~held_out()).join(sample, "doc_id", "left_anti")
        targets = training["label"].to_numpy()
        row_weights = training["trust"].to_numpy()
        features = {
            view: _to_matrix(training[view], len(training[view][0])) for view in VIEWS
        }
        models = {
            view: LogisticModel.fit(
                features[view], targets, row_weights, settings.ridge
            )
            for view in VIEWS
        }
        pseudo_counts = dict.fromkeys(VIEWS, 0)

        def calibrate(view: str) -> LogisticModel:
            calibration_features = _to_matrix(
                calibration[view], features[view].shape[1]
            )
            return models[view].calibrated(
                calibration_features, calibration["label"].to_numpy()
            )

        def retrain(view: str) -> LogisticModel:
            (teacher,) = set(VIEWS) - {view}
            pseudo_data = _PseudoLabeledData.of(
                unlabelled, view, calibrate(teacher).margin_of(teacher), prior, settings
            )

            def loss_fn(model: LogisticModel) -> Loss:
                return tuple(
                    map(
                        np.add,
                        model.loss(features[view], targets, row_weights),
                        pseudo_data.loss(model),
                    )
                )

            model, pseudo_counts[view] = (
                models[view].minimising(loss_fn, features[view], settings.ridge),
                pseudo_data.count,
            )
            release(pseudo_data.rows)
            return model

        for _ in range(settings.rounds):
            models = dict(
                zip(VIEWS, map_concurrently(features_df.sparkSession, retrain, VIEWS))
            )
        return cls({view: calibrate(view) for view in VIEWS}, prior, pseudo_counts)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Score documents, treating the views as independent evidence: each adds its log odds relative to the prior."""
        prior = F.lit(self.prior)
        margins = [
            self.views[view].margin_of(view) if self.views else prior for view in VIEWS
        ]
        margins_df = features_df.select(
            "doc_id", *[margin.alias(view) for margin, view in zip(margins, VIEWS)]
        )
        score = _sigmoid(sum(F.col(view) - prior for view in VIEWS) + prior)
        return margins_df.select(
            "doc_id",
            held_out(),
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            *[_sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS],
        )


@dataclass(frozen=True)
class _PseudoLabeledData:
    """One view's ``features`` paired with the other view's high-confidence ``label``, plus class weights."""

    rows: DataFrame
    count: int
    trust: np.ndarray

    @classmethod
    def of(
        cls,
        unlabelled: DataFrame,
        view: str,
        teacher_margin: Column,
        prior: float,
        settings: CoTrainingSettings,
    ) -> _PseudoLabeledData:
        predictions = unlabelled.select(
            F.col(view).alias("features"), teacher_margin.alias("margin")
        )
        confident = predictions.filter(
            F.abs("margin") >= math.log(settings.confidence / (1 - settings.confidence))
        )
        df = materialize(
            confident.select(
                "features", (F.col("margin") > 0).cast("int").alias("label")
            ),
            "lessons",
        )
        class_counts = np.array(
            df.agg(*[F.count_if(F.col("label") == label) for label in (0, 1)]).first()
        )
        class_weights = np.where(
            class_counts > 0,
            sigmoid(np.array([-prior, prior])) / class_counts.clip(1),
            0,
        )
        return cls(
            df,
            int(class_counts.sum()),
            settings.trust * class_weights / (class_weights.max() or 1),
        )

    def loss(self, model: LogisticModel) -> Loss:
        """Compute the loss, aggregating within partitions so that only one partial sum per core is collected."""
        class_weights = self.trust
        dim = len(model.weights) + 1

        def sum_loss(batches: Batches) -> Iterator[Columns]:
            sums = np.zeros(1 + dim + dim**2)
            for batch in batches:
                labels = batch["label"].to_numpy()
                batch_loss = model.loss(
                    _to_matrix(batch["features"], dim - 1),
                    labels,
                    class_weights[labels],
                )
                sums += np.concatenate(batch_loss, axis=None)
            yield {"sums": [sums]}

        sums_df = map_batches(
            self.rows.coalesce(core_count(self.rows.sparkSession)),
            sum_loss,
            "sums array<double>",
        )
        total = sum(
            (np.array(row.sums) for row in sums_df.collect()),
            np.zeros(1 + dim + dim**2),
        )
        return total[0], total[1 : dim + 1], total[dim + 1 :].reshape(dim, dim)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Fit the model and return ``doc_id, held_out, score, predicted, content_score, metadata_score`` for each row.

    Scores are probabilities of good quality, and ``predicted`` is 1 when ``score >= 0.5``. Null and empty
    texts are scored as zero-length documents. Without training labels, all rows get the smoothed fraction of
    positive labels, or 0.5 if there are no labels at all. Texts are read once; training reuses the features.
    """
    features_df = materialize(describe(docs), "quality-features")
    return QualityModel.fit(features_df, labels, settings).score(features_df)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, num_features: int) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .reshape(-1, num_features)
        .astype(np.float64)
    )


def _sigmoid(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(margin / 2)
