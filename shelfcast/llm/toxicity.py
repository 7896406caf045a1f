"""A logistic regression toxicity classifier trained with FTRL-proximal (McMahan et al., 2013).

A text is scored by max-pooling over its overlapping passages. This keeps long texts from diluting toxic
content or accumulating a high score from harmless words that are far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import total
from shelfcast.llm.corpus import held_out, label_sample, select_texts, sanitize_text
from shelfcast.llm.logistic import sigmoid
from shelfcast.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    sizes_to_offsets,
    prepare_session,
    slice_batches,
)
from shelfcast.llm.words import HashIndex, HashedWords, distinct
from shelfcast.workspace import materialize, release

# Word offsets relative to a feature's first word: unigrams, bigrams, and two skip-gram patterns.
_PATTERNS = ((), (1,), (2,), (3,))
_EXAMPLE_SCHEMA = "turn long, label int, active array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for the toxicity classifier.

    Training uses at most ``max_labelled`` documents and ``max_features`` features.

    Passages have ``passage_words`` words and overlap by half. Each word also emits its stems (prefixes
    of ``stem_lengths`` characters) as features, so that inflections and compounds share weights.

    A feature's value is its log odds ratio between toxic and clean documents (Wang and Manning, 2012),
    shrunk towards 0 by ``doubt`` standard errors. Word-pair features are scaled by ``pair_scale``.
    ``alpha`` and ``beta`` set the per-coordinate learning rates, and ``l1`` and ``l2`` the regularization.
    """

    max_labelled: int = 32_000
    max_features: int = 1_000_000
    passage_words: int = 256
    stem_lengths: tuple[int, ...] = (4, 5, 6, 7)
    doubt: float = 1.5
    pair_scale: float = 0.25
    epochs: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only the features with nonzero weights, in ascending order.

    The maximum score over many passages can be high by chance. ``length_weight``, the coefficient of
    the log passage count, corrects for this.
    """

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    intercept: float
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Fit the model to ``labels.toxic``, excluding held-out documents.

        Spark computes feature values from the sample and selects each document's highest-scoring passage.
        A single task then trains on those passages sequentially. Rows are deduplicated by text and label,
        so a frequently repeated toxic text does not inflate the weights of its harmless words. With no
        usable labels, the model classifies every text as non-toxic.
        """
        sampled_labels = F.broadcast(
            label_sample(docs, labels, "toxic", settings.max_labelled)
        )
        example_hash = F.xxhash64("text", "label").alias("turn")
        sampled_docs = (
            select_texts(docs)
            .join(sampled_labels, "doc_id")
            .select(example_hash, "label", "text")
        )
        labelled_docs = materialize(sampled_docs.dropDuplicates(["turn"]), "labelled")
        features, values = _fit_feature_values(labelled_docs, settings)
        features_bc = docs.sparkSession.sparkContext.broadcast(
            (HashIndex(features), values)
        )

        def build_examples(batch: pa.RecordBatch) -> Columns:
            index, scale = features_bc.value
            examples = _Passages.of(batch["text"], index, settings).worst(scale)
            return {"turn": batch["turn"], "label": batch["label"], **examples}

        def train(batches: Batches) -> Iterator[Columns]:
            scale = np.append(features_bc.value[1], [1, 1])
            examples = []
            for batch in batches:
                columns = (
                    [row.values.to_numpy() for row in batch[name]]
                    for name in ("active", "values")
                )
                examples += map(Example, *columns, batch["label"].to_pylist())
            if examples:
                yield {
                    "weight": scale * fit_ftrl_proximal(examples, len(scale), settings)
                }

        train_set = (
            map_texts(labelled_docs, build_examples, _EXAMPLE_SCHEMA)
            .orderBy("turn")
            .limit(settings.max_labelled)
        )
        weights = (
            map_batches(train_set, train, "weight double")
            .toArrow()["weight"]
            .to_numpy()
        )
        release(labelled_docs)
        nonzero = np.flatnonzero(weights[:-2])
        length_weight, intercept = weights[-2:] if len(weights) else (0.0, -math.inf)
        # Cap the length weight at 0 so length alone never flags a text, even one far longer than any in training.
        return cls(
            features[nonzero],
            weights[nonzero],
            min(length_weight, 0.0),
            intercept,
            settings,
        )

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the probability that the full text in ``column`` is toxic."""
        prepare_session(spark)
        model_bc = spark.sparkContext.broadcast(self)

        def score_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = model_bc.value
            index = HashIndex(model.features)
            for texts in arrays:
                batches = slice_batches([pa.record_batch({"text": texts})])
                yield pa.array(
                    np.concatenate(
                        [
                            [],
                            *(model._scores(batch["text"], index) for batch in batches),
                        ]
                    )
                )

        return F.arrow_udf(score_texts, "double")(sanitize_text(column))

    def _scores(self, texts: pa.Array, index: HashIndex) -> np.ndarray:
        passages = _Passages.of(texts, index, self.settings)
        max_scores = np.maximum.reduceat(
            passages.totals(self.weights), passages.offsets[:-1]
        )
        return sigmoid(
            self.intercept + max_scores + self.length_weight * passages.log_counts
        )


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for each row.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 when it is at least 0.5. The score depends only
    on the text; null and empty texts get the intercept-only score. Rows with a null id are scored but
    excluded from both the holdout and training sets.
    """
    score = ToxicityModel.fit(docs, labels, settings).score(docs.sparkSession)
    scored = docs.select(F.col("doc_id").cast("long"), held_out(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.filter(
        ToxicityModel.fit(docs, labels, settings).score(docs.sparkSession) < 0.5
    )


def _features(words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield first-word indices and 32-bit hashes per feature type. The low two bits hold the pattern id."""

    def tag_hashes(hashes: np.ndarray, pattern_id: int) -> np.ndarray:
        return (hashes >> 34).astype(np.uint32) << 2 | pattern_id

    for starts, hashes in words.stems:
        yield starts, tag_hashes(hashes, 0)
    for pattern_id, steps in enumerate(_PATTERNS):
        starts, hashes = words.grams(*steps)
        yield starts, tag_hashes(hashes, pattern_id)


def _find_indexed_features(words: HashedWords, index: HashIndex) -> np.ndarray:
    """Return the first-word index and position in ``index`` for every occurrence of an indexed feature."""
    matches = []
    for starts, features in _features(words):
        hits, feature_ids = index.find(features)
        matches.append([starts[hits], feature_ids])
    return np.hstack(matches)


@dataclass(frozen=True)
class _Passages:
    """A sparse passage-by-feature matrix for a batch of texts.

    Text i spans passages ``offsets[i]:offsets[i + 1]`` and always has at least one. Passage
    ``numbers[j]`` contains the indexed feature ``places[j]``. Repeated words are deduplicated within a
    passage, but a stem is listed once for each distinct word that has it.
    """

    offsets: np.ndarray
    numbers: np.ndarray
    places: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, index: HashIndex, settings: ToxicitySettings
    ) -> _Passages:
        words = HashedWords.of(texts, settings.stem_lengths)
        stride = max(settings.passage_words // 2, 1)
        counts = np.maximum((np.diff(words.offsets) - 1) // stride, 1)
        offsets, (starts, feature_ids) = sizes_to_offsets(
            counts
        ), _find_indexed_features(words, index)
        text_indices = words.owners[starts]
        segments = (starts - words.offsets[text_indices]) // stride
        passage_ids = offsets[text_indices] + np.stack([segments - 1, segments]).clip(
            0, counts[text_indices] - 1
        )
        dedup_keys = words.hashes[starts] + (passage_ids << 32 | feature_ids).view(
            np.uint64
        )
        rows, cols = np.unravel_index(
            np.unique(dedup_keys, return_index=True)[1], dedup_keys.shape
        )
        return cls(offsets, passage_ids[rows, cols], feature_ids[cols])

    @property
    def log_counts(self) -> np.ndarray:
        return np.log(np.diff(self.offsets))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.numbers, weights[self.places], self.offsets[-1])

    def worst(self, values: np.ndarray) -> Columns:
        """Return each text's top-scoring passage as a sparse vector, appending the log passage count and intercept."""
        text_indices = np.arange(len(self.offsets) - 1)
        passage_to_text = np.repeat(text_indices, np.diff(self.offsets))
        is_top = np.isin(
            self.numbers,
            np.lexsort((-self.totals(values), passage_to_text))[self.offsets[:-1]],
        )
        keys, counts = np.unique(
            passage_to_text[self.numbers[is_top]] << 32 | self.places[is_top],
            return_counts=True,
        )
        entries = np.concatenate(
            [
                counts * values[keys & 0xFFFFFFFF],
                self.log_counts,
                np.ones(len(text_indices)),
            ]
        )
        keys = np.concatenate(
            [
                keys,
                text_indices << 32 | len(values),
                text_indices << 32 | len(values) + 1,
            ]
        )
        order = np.argsort(keys)
        list_offsets = sizes_to_offsets(np.bincount(keys >> 32))
        return {
            "active": pa.ListArray.from_arrays(
                list_offsets, (keys[order] & 0xFFFFFFFF).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(
                list_offsets, entries[order].astype(np.float32)
            ),
        }


def _fit_feature_values(
    labelled_docs: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur in multiple toxic documents and their values, dropping zero values."""

    def extract_distinct_features(batch: pa.RecordBatch) -> Columns:
        words = HashedWords.of(batch["text"], settings.stem_lengths)
        text_feature_keys = [
            distinct(words.owners[starts] << 32 | features)
            for starts, features in _features(words)
        ]
        return {"feature": distinct(np.concatenate(text_feature_keys)) & 0xFFFFFFFF}

    doc_freqs = (
        map_texts(
            labelled_docs.filter("label = 1"), extract_distinct_features, "feature long"
        )
        .groupBy("feature")
        .count()
    )
    top_features = (
        doc_freqs.filter("count > 1")
        .orderBy(F.desc("count"), "feature")
        .limit(settings.max_features)
    )
    features, n_toxic = (
        column.to_numpy()
        for column in top_features.toArrow().sort_by("feature").columns
    )
    features_bc = labelled_docs.sparkSession.sparkContext.broadcast(
        features := features.astype(np.uint32)
    )

    def count_clean(batches: Batches) -> Iterator[Columns]:
        index = HashIndex(features_bc.value)
        counts = np.zeros(len(features_bc.value), np.int64)
        for batch in slice_batches(batches):
            starts, feature_ids = _find_indexed_features(
                words := HashedWords.of(batch["text"], settings.stem_lengths), index
            )
            np.add.at(
                counts,
                distinct(words.owners[starts] << 32 | feature_ids) & 0xFFFFFFFF,
                1,
            )
        yield {"place": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        labelled_docs.filter("label = 0"), count_clean, "place long, count long"
    )
    feature_ids, n_clean = (
        column.to_numpy()
        for column in partial_counts.groupBy("place").sum("count").toArrow().columns
    )
    base_rate = labelled_docs.agg((total("label") + 1) / (F.count("*") + 2)).first()[0]
    values = _log_odds_ratio(
        n_toxic,
        n_toxic + np.bincount(feature_ids, n_clean, len(n_toxic)),
        base_rate,
        settings.doubt,
    )
    values *= np.where(features % len(_PATTERNS), settings.pair_scale, 1.0)
    return features[values != 0], values[values != 0]


def _log_odds_ratio(
    n_toxic: np.ndarray, n_docs: np.ndarray, base_rate: float, z_score: float
) -> np.ndarray:
    """Return the log odds ratio to ``base_rate`` of the nearest rate in the Wilson interval of ``n_toxic / n_docs``."""
    centre = (n_toxic + z_score**2 / 2) / (n_docs + z_score**2)
    half_width = (
        z_score
        * np.sqrt(n_toxic * (1 - n_toxic / n_docs) + z_score**2 / 4)
        / (n_docs + z_score**2)
    )
    rate = np.clip(base_rate, centre - half_width, centre + half_width)
    return np.log(rate * (1 - base_rate) / ((1 - rate) * base_rate))


class Example(NamedTuple):
    """A sparse training example with ``values`` at the ``active`` indices. The last entry is the intercept."""

    active: np.ndarray
    values: np.ndarray
    label: int


def fit_ftrl_proximal(
    examples: Sequence[Example], n_features: int, settings: ToxicitySettings
) -> np.ndarray:
    """Fit a logistic regression with FTRL-proximal and return the weight vector."""
    linear_acc, sq_grad_acc = np.zeros((2, n_features))

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        thresholded = linear - linear.clip(-settings.l1, settings.l1)
        thresholded[-1] = linear[-1]
        return -thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for _ in range(settings.epochs):
        for active, values, label in examples:
            linear, sq_grad = linear_acc[active], sq_grad_acc[active]
            weights = compute_weights(linear, grad_norm := np.sqrt(sq_grad))
            gradient = (sigmoid((weights * values).sum()) - label) * values
            sq_grad_acc[active] = sq_grad = sq_grad + gradient**2
            linear_acc[active] = (
                linear
                + gradient
                - (np.sqrt(sq_grad) - grad_norm) / settings.alpha * weights
            )
    return compute_weights(linear_acc, np.sqrt(sq_grad_acc))
