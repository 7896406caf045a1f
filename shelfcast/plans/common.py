"""Input readers shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import Season
from shelfcast.operators.panel import history_lines, drop_null_keys, build_weekly_panel
from shelfcast.sources.inputs import Location, read_sale_lines


def read_history_lines(
    spark: SparkSession, data: Location, season: Season, *extra_columns: str
) -> DataFrame:
    """Read the sale lines for the history year, with their week and any ``extra_columns``."""
    return history_lines(read_sale_lines(spark, data, *extra_columns), season)


def read_panel(spark: SparkSession, data: Location, season: Season) -> DataFrame:
    """Build the weekly panel, treating null IDs as regular grouping keys."""
    return build_weekly_panel(read_sale_lines(spark, data), season)


def read_series(spark: SparkSession, data: Location, season: Season) -> DataFrame:
    """Build the weekly panel, dropping rows with null IDs because they do not identify a series."""
    return build_weekly_panel(drop_null_keys(read_sale_lines(spark, data)), season)
