"""Time series features and demand patterns for each store-product pair.

These operators work on the weekly panel, where a pair has at most 53 rows. This bounds the size
of every window partition, regardless of the pair's number of sale lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, LAGS, MOVING_AVERAGES, PAIR_KEY, PANEL_COLUMNS
from shelfcast.functions.dates import explode_weeks
from shelfcast.functions.numbers import snap_to_zero
from shelfcast.operators.grouping import ROWS_PER_TASK
from shelfcast.workspace import core_count

# Demand classification thresholds from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV_SQUARED_THRESHOLD = 0.49


def series_window(time_col: str = "week") -> WindowSpec:
    return Window.partitionBy(*PAIR_KEY).orderBy(time_col)


def selling_rows(panel: DataFrame) -> DataFrame:
    """Return the rows with positive net sales (units sold minus returns)."""
    return panel.filter(F.col(LABEL) > 0)


def with_history_features(panel: DataFrame, include_current: bool = True) -> DataFrame:
    """Add lags and moving averages over each pair's preceding *rows*; missing weeks are skipped.

    With ``include_current``, the averages include the current row's quantity, which leaks the label.
    The averages are built from lags, which is much cheaper than a sliding window frame for each.
    """
    start_offset = 0 if include_current else 1
    max_offset = max(max(LAGS), max(MOVING_AVERAGES) + start_offset - 1)
    lagged = panel.withColumns(
        {
            f"_back_{offset}": F.lag(LABEL, offset).over(series_window())
            for offset in range(1, max_offset + 1)
        }
    )
    lag_cols = [
        F.col(LABEL),
        *[F.col(f"_back_{offset}") for offset in range(1, max_offset + 1)],
    ]
    return lagged.select(
        *panel.columns,
        *_history_feature_columns(lambda offset: lag_cols[offset], include_current),
    )


def collect_pair_series(panel: DataFrame) -> DataFrame:
    """Aggregate to one row per pair with its sorted ``weeks``, the matching ``units`` and their mean.

    The panel is counted and repartitioned first to keep rows per task roughly constant at any scale.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            # Disable threading so the aggregated lists preserve row order.
            pairs = (
                pa.Table.from_batches(buffered)
                .combine_chunks()
                .sort_by("week")
                .group_by(PAIR_KEY, use_threads=False)
            )
            series = pairs.aggregate(
                [("week", "list"), (LABEL, "list"), (LABEL, "mean")]
            )
            yield from series.rename_columns(
                [*PAIR_KEY, "weeks", "units", "pair_mean"]
            ).to_batches()

    num_cores = core_count(panel.sparkSession)
    num_partitions = num_cores * max(
        math.ceil(panel.count() / (num_cores * ROWS_PER_TASK)), 1
    )
    schema = "pdv string, produto string, weeks array<int>, units array<double>, pair_mean double"
    return (
        panel.select(*PANEL_COLUMNS)
        .repartition(num_partitions, *PAIR_KEY)
        .mapInArrow(aggregate_partition, schema)
    )


def explode_series_with_history(
    series: DataFrame, include_current: bool = True
) -> DataFrame:
    """Explode ``collect_pair_series`` output into the same rows as ``with_history_features``.

    Extra columns are preserved, and no window function is needed.
    """
    exploded = series.select("*", F.posexplode("weeks").alias("_place", "week"))

    def get_lag(offset: int) -> Column:
        return F.get("units", F.col("_place") - offset)

    return exploded.select(
        "*",
        get_lag(0).alias(LABEL),
        *_history_feature_columns(get_lag, include_current),
    ).drop("weeks", "units", "_place")


def fill_zero_weeks(panel: DataFrame, last_week: int) -> DataFrame:
    """Zero-fill each series through ``last_week`` and add lags by calendar week.

    Each row is exploded up to the pair's next row. Its four preceding rows are attached first, so
    the much larger filled series needs no additional window, sort or shuffle.
    """
    window = series_window()
    point = F.struct("week", LABEL)
    sale_week = F.when(F.col(LABEL) > 0, F.col("week"))
    spans = panel.select(
        *PAIR_KEY,
        point.alias("point_0"),
        *[
            F.lag(point, offset).over(window).alias(f"point_{offset}")
            for offset in range(1, 5)
        ],
        F.first("week").over(window).alias("first_week"),
        F.lead("week", 1, last_week + 1).over(window).alias("next_week"),
        F.max(sale_week)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("last_sale"),
    )
    points = [F.col(f"point_{offset}") for offset in range(5)]
    current, week = points[0], F.col("week")

    def get_calendar_lag(offset: int) -> Column:
        candidates = [
            F.when(p["week"] == week - offset, p[LABEL]) for p in points[: offset + 1]
        ]
        return F.when(
            week - offset >= F.col("first_week"), F.coalesce(*candidates, F.lit(0.0))
        )

    current_sale_week = F.when(
        (week > current["week"]) & (current[LABEL] > 0), current["week"]
    )
    return spans.withColumn(
        "week", explode_weeks(current["week"], F.col("next_week") - 1)
    ).select(
        "week",
        *PAIR_KEY,
        (week == current["week"]).alias("observed"),
        get_calendar_lag(0).alias(LABEL),
        get_calendar_lag(1).alias("lag_1"),
        get_calendar_lag(4).alias("lag_4"),
        _mean_ignoring_nulls(
            [get_calendar_lag(offset) for offset in range(1, 5)]
        ).alias("prior_mean_4"),
        (week - F.coalesce(current_sale_week, F.col("last_sale"))).alias(
            "weeks_since_sale"
        ),
    )


def find_gaps(panel: DataFrame, last_week: int, min_weeks: int = 4) -> DataFrame:
    """Find gaps of at least ``min_weeks`` consecutive weeks without sales that follow a week with sales."""
    window = series_window()
    gaps = selling_rows(panel).select(
        *PAIR_KEY,
        (F.col("week") + 1).alias("first_week"),
        (F.lead("week", 1, last_week + 1).over(window) - 1).alias("last_week"),
        F.col(LABEL).alias("qty_before"),
        F.row_number().over(window).alias("selling_weeks_before"),
    )
    return gaps.select(
        *PAIR_KEY,
        "first_week",
        "last_week",
        (F.col("last_week") - F.col("first_week") + 1).alias("gap_weeks"),
        "qty_before",
        "selling_weeks_before",
        (F.col("last_week") == last_week).alias("ongoing"),
    ).filter(F.col("gap_weeks") >= min_weeks)


def classify_demand(panel: DataFrame, last_week: int) -> DataFrame:
    """Classify each pair by average demand interval since its first sale and squared coefficient of variation."""
    week_count = F.count("*")
    demand_stats = (
        selling_rows(panel)
        .groupBy(*PAIR_KEY)
        .agg(
            week_count.cast("int").alias("selling_weeks"),
            ((last_week + 1 - F.min("week")) / week_count).alias("mean_interval"),
            snap_to_zero(F.var_pop(LABEL) / F.avg(LABEL) / F.avg(LABEL)).alias(
                "squared_variation"
            ),
        )
    )
    high_adi = F.round("mean_interval", 9) >= ADI_THRESHOLD
    high_cv_squared = F.round("squared_variation", 9) >= CV_SQUARED_THRESHOLD
    pattern = (
        F.when(F.col("selling_weeks") == 1, "single")
        .when(high_adi & high_cv_squared, "lumpy")
        .when(high_adi, "intermittent")
        .when(high_cv_squared, "erratic")
        .otherwise("smooth")
    )
    return demand_stats.withColumn("pattern", pattern)


def compute_latest_history_features(weekly_sales: DataFrame) -> DataFrame:
    """Compute each pair's lags and moving averages for the week after its latest ``week_start``."""
    latest_first_window = Window.partitionBy(*PAIR_KEY).orderBy(
        F.col("week_start").desc()
    )
    offsets = range(max(*LAGS, *MOVING_AVERAGES))
    latest = weekly_sales.select(
        *PAIR_KEY,
        "week_start",
        F.lag("week_start").over(latest_first_window).alias("newer"),
        *[
            F.lead(LABEL, offset).over(latest_first_window).alias(f"_back_{offset}")
            for offset in offsets
        ],
    ).filter(F.isnull("newer"))
    lag_cols = [F.col(f"_back_{offset}") for offset in offsets]
    return latest.select(
        *PAIR_KEY,
        F.col("week_start").alias("last_week_start"),
        *[lag_cols[lag - 1].alias(f"lag_{lag}") for lag in LAGS],
        *[
            _mean_ignoring_nulls(lag_cols[:window_size]).alias(f"ma_{window_size}")
            for window_size in MOVING_AVERAGES
        ],
    )


def find_spikes(
    weekly_sales: DataFrame, factor: float = 3.0, lookback: int = 4
) -> DataFrame:
    """Find weeks whose sales exceed ``factor`` times the mean of the pair's previous ``lookback`` rows."""
    window = series_window("week_start")
    lag_cols = [F.lag(LABEL, offset).over(window) for offset in range(lookback, 0, -1)]
    trailing_mean = sum(lag_cols[1:], lag_cols[0]) / lookback
    with_baseline = weekly_sales.select(
        *PAIR_KEY, "week_start", LABEL, trailing_mean.alias("usual_qty")
    )
    return with_baseline.filter(
        (F.col("usual_qty") > 0) & (F.col(LABEL) > factor * F.col("usual_qty"))
    )


def _history_feature_columns(
    get_lag: Callable[[int], Column], include_current: bool
) -> list[Column]:
    """Build the lag and moving average columns. ``get_lag(n)`` returns the quantity ``n`` rows earlier."""
    start_offset = 0 if include_current else 1
    return [
        *[get_lag(offset).alias(name) for offset, name in LAGS.items()],
        *[
            _mean_ignoring_nulls(
                [get_lag(start_offset + offset) for offset in range(window_size)]
            ).alias(name)
            for window_size, name in MOVING_AVERAGES.items()
        ],
    ]


def _mean_ignoring_nulls(values: list[Column]) -> Column:
    """Return the row-wise mean of the non-null values."""
    value_sum = sum(F.coalesce(value, F.lit(0.0)) for value in reversed(values))
    return F.try_divide(
        value_sum, sum(value.isNotNull().cast("int") for value in values)
    )
