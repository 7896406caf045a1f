"""Store-level and product-level statistics for the weekly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    ENTITIES,
    LABEL,
    PAIR_KEY,
    PANEL_COLUMNS,
    Entity,
    statistics,
)
from shelfcast.functions.numbers import snap_to_zero, null_to_zero, sample_stddev
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import exact_percentiles
from shelfcast.workspace import materialize


def compute_entity_statistics(panel: DataFrame, entity: Entity) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and row count per store or product."""
    return panel.groupBy(entity.key).agg(
        F.avg(LABEL).alias(entity.statistic("mean")),
        sample_stddev(LABEL).alias(entity.statistic("std")),
        F.min(LABEL).alias(entity.statistic("min")),
        F.max(LABEL).alias(entity.statistic("max")),
        F.count("*").alias(entity.statistic("count")),
    )


def compute_past_statistics(panel: DataFrame, entity: Entity) -> DataFrame:
    """Compute each entity's count, mean, sample standard deviation, min and max over strictly earlier weeks.

    The window runs over weekly aggregates rather than raw rows. Squared deviations are merged
    week by week (Chan, Golub and LeVeque, 1979), which avoids subtracting large sums of squares.
    """
    weekly = panel.groupBy(entity.key, "week").agg(
        F.count("*").alias("rows"),
        F.sum(LABEL).alias("units"),
        (F.var_pop(LABEL) * F.count("*")).alias("squares"),
        F.min(LABEL).alias("least"),
        F.max(LABEL).alias("most"),
    )
    prior_weeks = (
        Window.partitionBy(entity.key)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.col("count")
    prior_mean = F.col("mean")
    current_count = F.col("rows")
    cumulative = weekly.withColumns(
        {
            "count": null_to_zero(F.sum("rows").over(prior_weeks)),
            "mean": F.sum("units").over(prior_weeks) / F.sum("rows").over(prior_weeks),
        }
    )
    delta = null_to_zero(F.col("units") / current_count - prior_mean)
    m2_increment = F.col("squares") + delta * delta * prior_count * current_count / (
        prior_count + current_count
    )
    stddev = F.sqrt(
        F.try_divide(F.sum(m2_increment).over(prior_weeks), prior_count - 1)
    )
    return cumulative.select(
        entity.key,
        "week",
        prior_count.alias(entity.statistic("count")),
        snap_to_zero(prior_mean).alias(entity.statistic("mean")),
        stddev.alias(entity.statistic("std")),
        F.min("least").over(prior_weeks).alias(entity.statistic("min")),
        F.max("most").over(prior_weeks).alias(entity.statistic("max")),
    ).withColumn(entity.statistic("std"), snap_to_zero(F.col(entity.statistic("std"))))


def join_past_statistics(df: DataFrame, panel: DataFrame) -> DataFrame:
    """Join store and product statistics computed from the panel weeks before each row's week."""
    for entity in ENTITIES:
        df = join_lookup(
            df,
            compute_past_statistics(panel, entity),
            [entity.key, "week"],
            match_nulls=True,
        )
    return df


def with_past_statistics(panel: DataFrame) -> DataFrame:
    """Add point-in-time store, product and pair statistics to each panel row, using only earlier weeks."""
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("week")
    pair_means = {
        "pair_mean": F.avg(LABEL).over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "pair_ma_4": F.avg(LABEL).over(pair_window.rowsBetween(-4, -1)),
    }
    return join_past_statistics(panel.withColumns(pair_means), panel).select(
        *PANEL_COLUMNS,
        *statistics("count", "mean", "std"),
        *[snap_to_zero(F.col(name)).alias(name) for name in pair_means],
    )


def cap_outliers(panel: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Flag and cap quantities more than ``iqr_multiplier`` interquartile ranges outside a product's quartiles."""
    quartiles = exact_percentiles(panel, ["produto"], LABEL, {"q1": 0.25, "q3": 0.75})
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    bounds = quartiles.select(
        "produto",
        (F.col("q1") - margin).alias("lower_bound"),
        (F.col("q3") + margin).alias("upper_bound"),
    )
    capped = F.least(F.greatest(LABEL, "lower_bound"), F.col("upper_bound"))
    with_bounds = join_lookup(
        panel, materialize(bounds, "fences"), ["produto"], match_nulls=True
    )
    return with_bounds.withColumns(
        {"is_outlier": capped != F.col(LABEL), "capped_qty": capped}
    )
