"""Exploratory reports on the year of historical sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PRODUCT, STORE
from shelfcast.config import Season
from shelfcast.operators.analysis import (
    rank_best_sellers,
    classify_by_revenue,
    distribution_by_store_category,
    fit_product_trends,
    fit_price_elasticities,
    roll_up_categories,
    compute_seasonal_pattern,
)
from shelfcast.operators.history import classify_demand, find_gaps
from shelfcast.plans.common import read_history_lines, read_panel, read_series
from shelfcast.sources.inputs import Location, read_dimension, read_dimensions
from shelfcast.workspace import materialize


def category_sales_rollup(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Roll up sales by premise, store category and product category, with subtotals."""
    lines = read_history_lines(spark, data, season, "revenue")
    return roll_up_categories(lines, read_dimensions(spark, data))


def store_category_distribution(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Summarize the distribution of weekly quantities by store category."""
    panel = materialize(
        read_panel(spark, data, season).select("pdv", "quantidade"), "panel"
    )
    return distribution_by_store_category(panel, read_dimension(spark, data, STORE))


def seasonal_index(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute each product category's weekly sales relative to its weekly average."""
    lines = read_history_lines(spark, data, season)
    return compute_seasonal_pattern(
        lines, read_dimension(spark, data, PRODUCT), season.last_week
    )


def product_trends(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Fit a linear trend to each product's weekly sales to identify growth or decline."""
    return fit_product_trends(read_history_lines(spark, data, season), season.last_week)


def demand_patterns(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Classify each series by demand frequency and variability to help choose a forecasting method."""
    return classify_demand(read_series(spark, data, season), season.last_week)


def pair_abc_classes(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Rank pairs by revenue and assign ABC classes to show where forecast errors cost most."""
    return classify_by_revenue(read_history_lines(spark, data, season, "revenue"))


def top_products_per_store(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Return each store's ten best-selling products as the basis for its reorder list."""
    return rank_best_sellers(
        read_series(spark, data, season), read_dimension(spark, data, PRODUCT)
    )


def sales_gaps(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Find sales gaps of four or more weeks, which may indicate stockouts or discontinued products."""
    return find_gaps(read_series(spark, data, season), season.last_week)


def price_elasticity(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Estimate each product's price elasticity of weekly demand, with store fixed effects."""
    return fit_price_elasticities(read_history_lines(spark, data, season, "revenue"))
