"""The probability that a store-product pair has any sales in a given week."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ENTITIES, LABEL, PAIR_KEY, PANEL_KEY
from shelfcast.config import Season
from shelfcast.errors import SettingsError
from shelfcast.functions.dates import explode_weeks
from shelfcast.functions.numbers import total
from shelfcast.functions.series import bit_range_mask, has_bit, week_bitmask
from shelfcast.models.training import VECTOR, feature_vector
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import cached, materialize

_LOOKBACK_WEEKS = (2, 4, 8, 16, 26)


def predict_occurrence(panel_df: DataFrame, season: Season) -> DataFrame:
    """Return ``sold`` and its predicted ``probability`` for each pair known at the split and each later week.

    A logistic regression is trained with the origin shifted back one horizon, so that no labels leak
    from after the split. It then scores the features computed as of the split.
    """
    horizon = season.last_week - season.split_week
    if not 0 < horizon < season.split_week:
        raise SettingsError(
            "the split must leave some weeks after it, and more before it"
        )
    activity_df = panel_df.groupBy(*PAIR_KEY).agg(
        week_bitmask(F.when(F.col(LABEL) > 0, F.col("week"))).alias("selling"),
        F.min("week").alias("first_week"),
    )
    pairs_df = materialize(activity_df, "selling-weeks")
    scored_df = with_probability(
        _build_pair_features(pairs_df, season.split_week),
        _build_weighted_outcomes(pairs_df, season.split_week - horizon, horizon),
    )
    weekly_df = scored_df.withColumn(
        "week", explode_weeks(season.split_week + 1, season.last_week)
    )
    return weekly_df.select(
        *PANEL_KEY, has_bit("selling", "week").alias("sold"), "probability"
    )


def with_probability(pairs_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add ``probability`` from a logistic regression fitted on ``outcomes_df``, weighted by ``weeks``."""
    with cached(outcomes_df) as train_df:
        total_weeks, sale_weeks = train_df.agg(
            total("weeks"), total(F.col("weeks") * F.col("label"))
        ).first()
        if sale_weeks in (0, total_weeks):
            # With only one class there is nothing to fit; fall back to the Laplace-smoothed sale rate.
            return pairs_df.withColumn(
                "probability", F.lit((sale_weeks + 1) / (total_weeks + 2))
            )
        estimator = LogisticRegression(
            featuresCol=VECTOR, weightCol="weeks", regParam=1e-3, maxIter=30
        )
        scored_df = estimator.fit(train_df).transform(pairs_df)
    return scored_df.withColumn("probability", vector_to_array(F.col("probability"))[1])


def _build_weighted_outcomes(
    pairs_df: DataFrame, origin: int, horizon: int
) -> DataFrame:
    """Return up to two rows per pair, weighted by its ``weeks`` with and without a sale after ``origin``."""
    sale_weeks = F.bit_count(_sales_bitmask_between(origin + 1, origin + horizon))
    outcomes_df = _build_pair_features(pairs_df, origin).select(
        VECTOR,
        F.posexplode(F.array(horizon - sale_weeks, sale_weeks)).alias("label", "weeks"),
    )
    return outcomes_df.filter(F.col("weeks") > 0)


def _build_pair_features(pairs_df: DataFrame, origin: int) -> DataFrame:
    """Build sales frequency and recency features as of ``origin`` for the pairs seen by then."""
    age = origin - F.col("first_week") + 1
    last_sale_week = (
        F.length(F.bin(_sales_bitmask_between(1, origin))) - 1
    )  # index of the highest set bit
    known_pairs_df = pairs_df.filter(age > 0).withColumn(
        "silence", origin - last_sale_week
    )
    # Inactivity of a whole store or product is a stronger signal than inactivity of a single pair.
    features_df = known_pairs_df
    for entity in ENTITIES:
        recency_df = known_pairs_df.groupBy(entity.key).agg(
            F.min("silence").alias(f"{entity.name}_silence")
        )
        features_df = join_lookup(features_df, recency_df, [entity.key], "inner")

    rates = [
        F.bit_count(_sales_bitmask_between(origin - weeks + 1, origin))
        / (F.least(age, F.lit(weeks)) + 1)
        for weeks in _LOOKBACK_WEEKS
    ]
    durations = [
        age,
        F.col("silence"),
        *[F.col(f"{entity.name}_silence") for entity in ENTITIES],
    ]
    # Cap durations at the longest lookback so they are comparable between the training and scoring origins.
    log_durations = [
        F.log1p(F.least(duration, F.lit(max(_LOOKBACK_WEEKS))))
        for duration in durations
    ]
    return features_df.select(
        *PAIR_KEY,
        "selling",
        feature_vector([*rates, F.sqrt(rates[-1]), *log_durations]),
    )


def _sales_bitmask_between(first_week: int, last_week: int) -> Column:
    return F.col("selling").bitwiseAND(
        bit_range_mask(F.lit(max(first_week, 1)), F.lit(last_week))
    )
