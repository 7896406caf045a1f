"""Approximate aggregations using sketches of bounded size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY
from shelfcast.functions.dates import explode_weeks

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_HLL_LG_CONFIG_K = 14


def approximate_profile(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Profile numeric columns with exact counts, min and max, plus approximate distinct counts and percentiles."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

    def profile_column(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.hll_sketch_estimate(_distinct_sketch(value)).alias("distinct_estimate"),
            *_percentiles(value, quantiles, rank_error),
        )

    return df.agg(F.array(*map(profile_column, columns)).alias("all")).select(
        F.inline("all")
    )


def estimate_product_quantiles(
    panel: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 of each product's weekly store-level demand."""
    return panel.groupBy("produto").agg(
        F.count("*").alias("panel_rows"),
        F.max(LABEL).alias("max_qty"),
        *_percentiles(F.col(LABEL), {"p50": 0.5, "p90": 0.9, "p99": 0.99}, rank_error),
    )


def weekly_sketches(lines: DataFrame) -> DataFrame:
    """Return each week's line count and mergeable HyperLogLog sketches of its stores and pairs."""
    return lines.groupBy("week").agg(
        F.count("*").alias("line_count"),
        _distinct_sketch(F.col("pdv")).alias("stores"),
        _distinct_sketch(F.struct(*PAIR_KEY)).alias("pairs"),
    )


def estimate_active_counts(
    sketches: DataFrame, last_week: int, recent_weeks: int = 4
) -> DataFrame:
    """Estimate weekly distinct stores and weekly, rolling and cumulative distinct pairs from ``weekly_sketches``."""
    exploded = sketches.withColumnRenamed("week", "source").withColumn(
        "week", explode_weeks(F.col("source"), last_week)
    )
    age_weeks = F.col("week") - F.col("source")

    def estimate_distinct(sketch_col: str, window_weeks: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_weeks < window_weeks, F.col(sketch_col)))
        )

    counts = exploded.groupBy("week").agg(
        F.max(F.when(age_weeks == 0, F.col("line_count"))).alias("line_count"),
        estimate_distinct("stores", 1).alias("active_stores"),
        estimate_distinct("pairs", 1).alias("active_pairs"),
        estimate_distinct("pairs", recent_weeks).alias(f"pairs_{recent_weeks}_weeks"),
        estimate_distinct("pairs", last_week).alias("pairs_to_date"),
    )
    return counts.filter(F.col("line_count").isNotNull())


def _distinct_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def _percentiles(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build approximate percentile aggregates that share one sketch.

    Each result is an observed value with a relative rank error of at most ``rank_error``.
    """
    estimates = F.percentile_approx(
        value, list(quantiles.values()), int(1 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
