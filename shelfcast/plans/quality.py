"""Data quality checks for the forecast inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import ENTITIES, PRODUCT
from shelfcast.config import Season
from shelfcast.operators.quality import (
    count_failures,
    failing_lines,
    find_duplicates,
    summarize_late_bookings,
    measure_drift,
    find_unmatched_keys,
)
from shelfcast.plans.common import read_history_lines, read_panel
from shelfcast.sources.inputs import (
    Location,
    read_dimension,
    read_dimensions,
    read_sale_lines,
)
from shelfcast.sources.tables import write_table
from shelfcast.workspace import resolve_output_folder


def transaction_checks(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
) -> DataFrame:
    """Write invalid sale lines with the names of their failed checks, and return failure counts per check."""
    sale_lines = read_sale_lines(spark, data, "reference_date", "revenue")
    invalid_df = failing_lines(sale_lines, read_dimensions(spark, data), season)
    stored_invalid_df = write_table(
        invalid_df, resolve_output_folder(spark, data, output, "failing-lines")
    )
    return count_failures(stored_invalid_df, sale_lines.count(), season)


def repeated_transactions(spark: SparkSession, data: Location) -> DataFrame:
    """Find duplicate sale lines and the excess quantity they add to demand."""
    sale_lines = read_sale_lines(spark, data, "reference_date", "revenue")
    return find_duplicates(sale_lines)


def unmatched_keys(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Find sales keys missing from the dimension tables, and dimension keys with no sales to forecast from."""
    sale_lines = read_history_lines(spark, data, season)
    unmatched_stores, unmatched_products = (
        find_unmatched_keys(sale_lines, read_dimension(spark, data, e), e)
        for e in ENTITIES
    )
    return unmatched_stores.unionByName(unmatched_products)


def late_booking_effect(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Measure late-booked demand per week to determine when a week is complete enough to train on."""
    return summarize_late_bookings(
        read_history_lines(spark, data, season, "reference_date")
    )


def demand_drift(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Measure drift in each category's weekly quantities since the training period, as a retraining signal."""
    products = read_dimension(spark, data, PRODUCT)
    return measure_drift(read_panel(spark, data, season), products, season.split_week)
