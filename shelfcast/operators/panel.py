"""Aggregate sale lines into the weekly panel: units sold per week, store and product."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_KEY
from shelfcast.config import Season
from shelfcast.functions.dates import week_number, in_date_range
from shelfcast.functions.numbers import total
from shelfcast.functions.series import week_bitmask


def with_string_ids(df: DataFrame) -> DataFrame:
    """Cast store and product ids to strings so join keys match regardless of their source types."""
    return df.withColumns(
        {key: F.col(key).cast("string") for key in PAIR_KEY if key in df.columns}
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def with_calendar(lines: DataFrame) -> DataFrame:
    """Add the calendar ``year`` and the ISO ``week`` number of the sale.

    The two are deliberately mixed: 1 January 2022 is in year 2022 and in week 52, where it is
    counted together with the last days of that December.
    """
    year = F.year(F.col("transaction_date").cast("date"))
    return lines.withColumns({"year": year, "week": week_number("transaction_date")})


def filter_lines_by_date(lines: DataFrame, date_range: tuple[date, date]) -> DataFrame:
    """Filter sale lines to a half-open date range and add their year and week."""
    return with_calendar(lines.filter(in_date_range("transaction_date", date_range)))


def history_lines(lines: DataFrame, season: Season) -> DataFrame:
    return filter_lines_by_date(lines, season.history_days)


def sum_units(lines: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Sum ``quantity`` into ``quantidade`` grouped by ``keys``, along with any ``extra_aggs``.

    No cleaning is applied: duplicates, returns and fractions all count, and a null quantity adds 0.
    Partial aggregation before the shuffle prevents skew from a hot store, product or pair.
    """
    return with_string_ids(
        lines.groupBy(*keys).agg(total("quantity").alias(LABEL), *extra_aggs)
    )


def build_weekly_panel(lines: DataFrame, season: Season) -> DataFrame:
    """Sum units per week, store and product over the history period. Weeks without lines have no row."""
    return sum_units(history_lines(lines, season), PANEL_KEY)


def build_horizon_actuals(lines: DataFrame, season: Season) -> DataFrame:
    """Build the weekly panel of actual sales over the forecast horizon."""
    return sum_units(filter_lines_by_date(lines, season.horizon_days), PANEL_KEY)


def pair_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each pair's total units, number of observed weeks and mean over those weeks.

    Equivalent to grouping the weekly panel by pair, but takes one shuffle instead of two.
    """
    week_count = F.bit_count(week_bitmask(F.col("week"))).cast("bigint")
    pairs = sum_units(lines, PAIR_KEY, week_count.alias("weeks_observed"), *extra_aggs)
    return pairs.withColumn("pair_mean", F.col(LABEL) / F.col("weeks_observed"))


def summarize_panel_range(panel: DataFrame) -> DataFrame:
    """Return one row with the panel's row count and its first and last week."""
    return panel.agg(
        F.count("*").alias("panel_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
    )


def summarize_panel(lines: DataFrame, season: Season) -> DataFrame:
    """Return a one-row summary of the input lines and the resulting panel, computed in a single scan."""
    in_history = in_date_range("transaction_date", season.history_days)
    # Null out lines from other years so they form one group and only count toward input_lines.
    masked = with_calendar(lines).select(
        *[
            F.when(in_history, F.col(name)).alias(name)
            for name in (*PANEL_KEY, "quantity")
        ]
    )
    pairs = masked.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("input_lines"),
        F.count("week").alias("year_lines"),
        F.bit_count(week_bitmask(F.col("week"))).alias("panel_rows"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.sum("quantity").alias("quantity"),
    )
    return pairs.agg(
        *[
            total(name).alias(name)
            for name in ("input_lines", "year_lines", "panel_rows")
        ],
        F.count_distinct("pdv").alias("store_count"),
        F.count_distinct("produto").alias("product_count"),
        F.count("first_week").alias("pair_count"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
        total("quantity").alias("total_quantity"),
    )
