"""Expected weekly units per store-product pair, counting weeks without sales as 0."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ENTITIES, LABEL, PAIR_KEY, encoded
from shelfcast.config import Season
from shelfcast.functions.numbers import non_negative, total
from shelfcast.models.occurrence import with_probability
from shelfcast.models.training import VECTOR, feature_vector
from shelfcast.operators.features import FeatureSpace
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import map_concurrently, materialize, release

_HALF_LIVES = (3, 13, 52)
_PAST_ORIGINS = 3
_ORIGINS = [f"origin_{lag}" for lag in range(_PAST_ORIGINS + 1)]
_GROUPS = [
    key for entity in ENTITIES for key in (entity.key, encoded(entity.attributes[-1]))
]
_FLOOR = 1e-3


def predict_expected_units(
    panel: DataFrame, space: FeatureSpace, season: Season
) -> DataFrame:
    """Predict the weekly ``expected_qty`` over the forecast horizon for each pair in ``panel``.

    This is the probability of a sale in a week times the demand size. A logistic regression, trained on a few
    earlier forecast origins, predicts the probability from the pair's past sale rates and the momentum of its
    store, its product and their categories. The size is the pair's seasonally adjusted demand size times last
    year's seasonal index for the forecast weeks.
    """
    seasonality = _seasonal_index(panel, season)
    adjusted = panel.withColumn(
        "units", non_negative(LABEL) / F.element_at(F.lit(seasonality), F.col("week"))
    )
    origins = [
        season.last_week - lag * season.horizon for lag in range(_PAST_ORIGINS + 1)
    ]
    # A pair's weeks are spread across partitions, so partial aggregation would only widen the shuffled rows.
    by_pair = (
        adjusted.select(*PAIR_KEY, "week", "units")
        .repartition(*PAIR_KEY)
        .groupBy(*PAIR_KEY)
    )
    origin_stats = [
        _pair_stats_at_origin(origin, season.horizon).alias(name)
        for name, origin in zip(_ORIGINS, origins)
    ]
    pairs = materialize(
        space.describe(by_pair.agg(*origin_stats)).select(*_GROUPS, *_ORIGINS),
        "pair-rates",
    )
    latest, *past_snapshots = map_concurrently(
        panel.sparkSession, lambda origin: _snapshot_at_origin(pairs, origin), _ORIGINS
    )
    release(pairs)
    train = reduce(DataFrame.union, past_snapshots)
    outcomes = F.posexplode(
        F.array(season.horizon - F.col("later_weeks"), "later_weeks")
    ).alias("label", "weeks")
    scored = with_probability(
        latest, train.select(VECTOR, outcomes).filter("weeks > 0")
    )
    bias_correction = F.try_divide(
        F.sum("later_units"), F.sum(F.col("later_weeks") * F.col("size"))
    )
    scale = (
        (train.agg(bias_correction).first()[0] or 1.0)
        * sum(seasonality[: season.horizon])
        / season.horizon
    )
    release(*past_snapshots)
    return scored.select(
        *PAIR_KEY, (scale * F.col("probability") * F.col("size")).alias("expected_qty")
    )


def _seasonal_index(panel: DataFrame, season: Season) -> list[float]:
    """Return each week's units per active store relative to the weekly mean, or 1 for weeks without sales."""
    units_per_store = F.sum(non_negative(LABEL)) / F.count_distinct("pdv")
    weekly_units = {
        week: units
        for week, units in panel.groupBy("week").agg(units_per_store).collect()
        if units
    }
    mean = sum(weekly_units.values()) / len(weekly_units) if weekly_units else 1.0
    return [
        weekly_units.get(week, mean) / mean for week in range(1, season.last_week + 1)
    ]


def _pair_stats_at_origin(origin: int, horizon: int) -> Column:
    """Aggregate a pair's sale rates, age and demand size as of ``origin``, and its sales over the next ``horizon``."""
    weeks_ago = origin - F.col("week")
    age, stats = F.max(weeks_ago) + 1, {}
    for half_life in _HALF_LIVES:
        decay = 0.5 ** (1 / half_life)
        weight = F.when(weeks_ago >= 0, F.pow(decay, weeks_ago))
        total_weight = (1 - F.pow(decay, age)) / (1 - decay)
        stats[f"visits_{half_life}"] = F.try_divide(F.sum(weight), total_weight)
    # Averaging square roots limits the effect of outliers; the caller corrects the resulting downward bias.
    stats |= {"age": age, "size": F.avg(F.when(weeks_ago >= 0, F.sqrt("units"))) ** 2}
    future_units = F.when(weeks_ago.between(-horizon, -1), F.col("units"))
    fields = {
        **stats,
        "later_weeks": F.count(future_units),
        "later_units": total(future_units),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _snapshot_at_origin(pairs: DataFrame, origin: str) -> DataFrame:
    """Return the pairs observed as of ``origin``, with their point-in-time features and subsequent sales."""
    observed = enriched = pairs.select(*_GROUPS, f"{origin}.*").filter("age > 0")
    pair_features = [
        *(f"visits_{half_life}" for half_life in _HALF_LIVES),
        "age",
        "size",
    ]
    recent_rate, baseline_rate = (
        F.sum(f"visits_{half_life}") for half_life in _HALF_LIVES[:2]
    )
    for key in _GROUPS:
        enriched = join_lookup(
            enriched,
            observed.groupBy(key).agg(
                (recent_rate / baseline_rate).alias(f"{key}_momentum")
            ),
            [key],
        )
    features = [
        F.ln(F.col(name) + _FLOOR)
        for name in (*pair_features, *(f"{key}_momentum" for key in _GROUPS))
    ]
    columns = (
        *PAIR_KEY,
        feature_vector(features),
        "size",
        "later_weeks",
        "later_units",
    )
    return materialize(enriched.select(*columns), "demand-view")
