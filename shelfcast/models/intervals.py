"""Prediction intervals, calibrated on held-out weeks (split conformal prediction)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_COLUMNS
from shelfcast.functions.numbers import non_negative, null_to_zero
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import materialize

_WEEKLY_DECAY = 0.95
_PRIOR_ROWS = 0.5
_STRATUM_KEY = ("evidence", "volume")


def predict_intervals(
    panel_df: DataFrame,
    origin_week: int,
    calibration_weeks: int = 5,
    coverage: float = 0.8,
    shrinkage: float = 50,
) -> DataFrame:
    """Return a point forecast and a central prediction interval for each panel row after ``origin_week``.

    The point forecast is backtested on the last ``calibration_weeks`` through the origin, and the
    quantiles of its log-scale residuals become the margins. They are computed per stratum, because
    pairs with short histories or low volumes have larger relative errors. Each stratum's margins
    are shrunk towards the global margins, which are weighted as ``shrinkage`` additional rows.
    """
    snapshots_df = panel_df.groupBy(*PAIR_KEY).agg(
        _snapshot_at_origin(
            origin_week - calibration_weeks, F.col("week") <= origin_week
        ).alias("replay"),
        _snapshot_at_origin(origin_week, F.lit(True)).alias("forecast"),
    )
    pairs_df = materialize(snapshots_df, "pair-levels")
    calibration_df = _estimate_levels(pairs_df.select(*PAIR_KEY, "replay.*"))
    tail_prob = (1 - coverage) / 2
    quantiles = F.percentile_approx(
        _log_units() - F.col("level"), [tail_prob, 0.5, 1 - tail_prob]
    )
    margins_df = materialize(
        calibration_df.groupingSets([_STRATUM_KEY, []], *_STRATUM_KEY).agg(
            quantiles.alias("margins"), F.count("*").alias("rows")
        ),
        "margins",
    )
    global_margins = margins_df.filter(F.isnull("evidence")).select("margins").scalar()
    forecast_df = join_lookup(
        _estimate_levels(pairs_df.select(*PAIR_KEY, "forecast.*")),
        margins_df,
        _STRATUM_KEY,
    )
    forecast_df = forecast_df.withColumn("overall", global_margins)
    weight = null_to_zero(F.col("rows") / (F.col("rows") + shrinkage))

    def predict_quantile(index: int) -> Column:
        stratum_margin, global_margin = (
            null_to_zero(F.col(name)[index]) for name in ("margins", "overall")
        )
        return non_negative(
            F.expm1(
                F.col("level") + weight * stratum_margin + (1 - weight) * global_margin
            )
        )

    return forecast_df.select(
        *PANEL_COLUMNS,
        predict_quantile(1).alias("prediction"),
        predict_quantile(0).alias("lower_qty"),
        predict_quantile(2).alias("upper_qty"),
    )


def _snapshot_at_origin(origin_week: int, row_filter: Column) -> Column:
    """Aggregate a pair's exponentially weighted sums through the origin and its later rows matching ``row_filter``."""
    is_history = F.col("week") <= origin_week
    weight = F.when(is_history, F.pow(_WEEKLY_DECAY, origin_week - F.col("week")))
    return F.struct(
        F.sum(weight).alias("weight"),
        F.sum(weight * _log_units()).alias("weighted"),
        F.collect_list(F.when(~is_history & row_filter, F.struct("week", LABEL))).alias(
            "later"
        ),
    )


def _estimate_levels(pairs_df: DataFrame) -> DataFrame:
    """Return the rows after a snapshot's origin, with their pair's log-scale ``level`` and stratum.

    The level is an exponentially weighted mean of log units, shrunk towards the mean across the product's pairs.
    """
    mean_level = F.avg(F.col("weighted") / F.col("weight")).alias("typical")
    prior = F.coalesce(
        F.col("typical"), F.lit(pairs_df.agg(mean_level).first()[0] or 0.0)
    )
    level = (null_to_zero("weighted") + _PRIOR_ROWS * prior) / (
        null_to_zero("weight") + _PRIOR_ROWS
    )
    return join_lookup(
        pairs_df, pairs_df.groupBy("produto").agg(mean_level), ["produto"]
    ).select(
        *PAIR_KEY,
        level.alias("level"),
        F.ceil(F.log1p(null_to_zero("weight"))).alias("evidence"),
        F.floor(level).alias("volume"),
        F.inline("later"),
    )


def _log_units() -> Column:
    return F.log1p(non_negative(LABEL))
