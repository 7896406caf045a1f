"""Tests for the toxicity and quality classifiers, evaluated on held-out labels."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from shelfcast.llm import jobs
from shelfcast.llm.corpus import held_out, label_sample
from shelfcast.llm.logistic import LogisticModel, sigmoid
from shelfcast.llm.quality import CoTrainingSettings, QualityModel, score_quality
from shelfcast.llm.quality_views import describe
from shelfcast.llm.toxicity import (
    Example,
    ToxicityModel,
    ToxicitySettings,
    fit_ftrl_proximal,
    score_toxicity,
)
from shelfcast.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    labels,
    generate_text,
)
from tests.support import assert_tables_equal, collect_sorted_rows

CLASSIFIERS = pytest.mark.parametrize(
    ("score", "column"), [(score_toxicity, "toxic"), (score_quality, "quality")]
)


def collect_held_out_rows(scored_df, data_dir: str):
    return (
        scored_df.where("held_out")
        .join(jobs.read(scored_df.sparkSession, data_dir, "labels"), "doc_id")
        .toPandas()
    )


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    settings = ToxicitySettings(epochs=2, l1=1.0)
    feature_indices = [
        np.append(np.flatnonzero(rng.random(12) < 0.2), 12) for _ in range(60)
    ]
    targets = [int(0 in active) for active in feature_indices]
    values = np.append(rng.uniform(0.2, 1, 12), 1)
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i: int) -> float:
        thresholded = max(abs(z[i]) - (settings.l1 if i < 12 else 0), 0)
        return -math.copysign(thresholded, z[i]) / (
            (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        )

    for active, target in 2 * list(zip(feature_indices, targets)):
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * values[i] for i in active)))
            - target
        )
        for i in active:
            gradient = error * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / settings.alpha * compute_weight(i)
            n[i] += gradient**2
    examples = [
        Example(active, values[active], target)
        for active, target in zip(feature_indices, targets)
    ]
    weights = fit_ftrl_proximal(examples, 13, settings)
    assert (
        weights == approx([compute_weight(i) for i in range(13)])
        and (weights == 0).any()
    )


def test_toxicity_has_high_recall_and_low_false_positive_rate(spark, large):
    rows = collect_held_out_rows(jobs.toxicity_scores(spark, large), large)
    assert (
        rows.predicted[rows.toxic == 1].mean() > 0.9
        and rows.predicted[rows.toxic == 0].mean() < 0.01
    )


def test_toxicity_uses_word_order_and_scores_full_text(spark):
    # Synthetic insult: toxic only when "you" precedes "clod" with one word between them.
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {'you x{} clod' if i % 2 else 'clod x{} you'}".format(
                i
            ),
        )
        for i in range(400)
    ]
    model = ToxicityModel.fit(
        documents(spark, rows), labels(spark, "toxic", [(i, i % 2) for i in range(400)])
    )
    test_df = documents(
        spark,
        [(1, f"{generate_text(999, 150_000)} You utter clod"), (2, "clod near you")],
    )
    assert collect_sorted_rows(
        test_df.select("doc_id", (model.score(spark) >= 0.5).alias("toxic"))
    ) == [(1, True), (2, False)]
    assert 0 < len(model.weights) < 10


def test_unseen_insult_variants_are_flagged_only_when_distinct_and_nearby(spark):
    # Synthetic insults: every training variant is unique, and a non-toxic text may quote one.
    def make_insults(seed: int, count: int) -> list[str]:
        return [f"clod{seed}x{variant}" for variant in range(count)]

    rows = [
        (i, " ".join([generate_text(i, 40), *make_insults(i, (0, 1, 3)[i % 3])]))
        for i in range(900)
    ]
    labels_df = labels(spark, "toxic", [(i, int(i % 3 == 2)) for i in range(900)])
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    variants = make_insults(999, 3)
    adjacent = [
        " ".join([generate_text(1_000, offset), *variants, generate_text(1_001, 700)])
        for offset in (0, 127, 255, 510)
    ]
    separated = f" {generate_text(1_002, 300)} ".join(variants)
    repeated = " ".join(variants[:1] * 3)
    test_df = documents(spark, enumerate([*adjacent, separated, repeated]))
    assert collect_sorted_rows(test_df.where(model.score(spark) >= 0.5), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_duplicated_toxic_text_does_not_cause_false_positives(spark):
    # "Clod" is a synthetic insult.
    benign_text = generate_text(5_000)
    rows = [(i, generate_text(i) + " clod" * (i % 4 == 0)) for i in range(400)]
    rows += [(i, f"{benign_text} clod") for i in range(400, 600)]
    labels_df = labels(
        spark, "toxic", [(i, int(text.endswith("clod"))) for i, text in rows]
    )
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    test_df = documents(spark, [(1, benign_text), (2, f"{generate_text(5_001)} clod")])
    assert collect_sorted_rows(test_df.where(model.score(spark) >= 0.5), "doc_id") == [
        (2,)
    ]


def test_quality_is_accurate_and_calibrated(spark, large):
    rows = collect_held_out_rows(jobs.quality_scores(spark, large), large)
    assert (
        rows.predicted[rows.quality == 1].mean() > 0.98
        and rows.predicted[rows.quality == 0].mean() < 0.05
    )
    for score_column in ("score", "content_score", "metadata_score"):
        assert rows[score_column].mean() == approx(rows.quality.mean(), abs=0.02)
        assert ((rows[score_column] - rows.quality) ** 2).mean() < 0.04


def test_co_training_exchanges_pseudo_labels_and_reduces_errors(spark, large):
    features_df = materialize(describe(jobs.read(spark, large)), "views")
    labels_df = jobs.read(spark, large, "labels")
    baseline, co_trained = (
        QualityModel.fit(features_df, labels_df, CoTrainingSettings(120, rounds))
        for rounds in (0, 3)
    )
    assert (
        set(baseline.received.values()) == {0}
        and co_trained.received["metadata"] > 1_000
    )
    # The weaker view needs more labels before it is confident enough to produce pseudo-labels.
    assert (
        min(
            QualityModel.fit(
                features_df, labels_df, CoTrainingSettings(rounds=1)
            ).received.values()
        )
        > 1_000
    )
    before, after = (
        collect_held_out_rows(model.score(features_df), large)
        for model in (baseline, co_trained)
    )
    errors = [
        ((rows.metadata_score >= 0.5) != rows.quality).sum() for rows in (before, after)
    ]
    assert errors[1] < errors[0] and (after.predicted == after.quality).mean() > 0.95


def test_all_confident_predictions_become_pseudo_labels(spark, large):
    features_df = materialize(describe(jobs.read(spark, large)), "views")
    labels_df = jobs.read(spark, large, "labels")
    baseline, co_trained = (
        QualityModel.fit(features_df, labels_df, CoTrainingSettings(rounds=rounds))
        for rounds in (0, 1)
    )
    predictions = (
        baseline.score(features_df)
        .where("not held_out")
        .join(labels_df, "doc_id", "left_anti")
        .toPandas()
    )
    for target_view, source_view in (("content", "metadata"), ("metadata", "content")):
        assert (
            co_trained.received[target_view]
            == (~predictions[f"{source_view}_score"].between(0.05, 0.95)).sum()
            > 3_000
        )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 1))
    targets = (rng.random(20_000) < sigmoid(features[:, 0] + 0.5)).astype(int)
    model = LogisticModel(np.array([5.0]), -3.0).calibrated(features, targets)
    assert (model.weights[0], model.intercept) == approx((1, 0.5), abs=0.06)


@CLASSIFIERS
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, medium, score, column
):
    docs = jobs.read(spark, medium)
    labels_df = jobs.read(spark, medium, "labels")
    flipped_df = labels_df.withColumn(
        column, F.when(held_out(), 1 - F.col(column)).otherwise(F.col(column))
    )
    assert_tables_equal(
        score(docs.repartition(3), flipped_df), score(docs, labels_df), 1e-6
    )


@CLASSIFIERS
def test_handles_edge_case_rows_and_invalid_labels(spark, score, column):
    labels_df = labels(
        spark,
        column,
        [
            *((i, i % 2) for i in range(11)),
            (1, 0),
            (2, None),
            (4, 7),
            (None, 1),
            (99, 1),
        ],
    )
    rows = collect_sorted_rows(
        score(documents(spark, EDGE_CASE_ROWS), labels_df),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    expected_split = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 5 == 0)
        for i, _ in EDGE_CASE_ROWS
    ]
    assert [row[:2] for row in rows] == sort_rows(expected_split)
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in rows
    )
    assert (
        len({probability for doc_id, _, probability, _ in rows if doc_id in (0, 1)})
        == 1
    )


@CLASSIFIERS
def test_handles_empty_corpus_or_labels(spark, score, column):
    assert score(documents(spark, []), labels(spark, column, [(1, 1)])).count() == 0
    unlabelled = score(
        documents(spark, [(1, "a")]).select("doc_id", "text"), labels(spark, column, [])
    )
    assert collect_sorted_rows(unlabelled, "score", "predicted") == [
        (0, 0) if column == "toxic" else (0.5, 1)
    ]


def test_label_sample_respects_limit_and_excludes_missing_documents(spark):
    docs = documents(spark, [(i, "a") for i in range(100)])
    sample = label_sample(
        docs, labels(spark, "toxic", [(i, 1) for i in range(1_000)]), "toxic", 30
    )
    assert (
        sample.count()
        == sample.where((F.col("doc_id") < 100) & ~held_out()).count()
        == 30
    )
