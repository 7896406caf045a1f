"""Jobs that build and summarize the weekly sales panel used by every forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ENTITIES, PAIR_KEY, PRODUCT, STORE
from shelfcast.config import Season
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.panel import (
    history_lines,
    pair_totals,
    summarize_panel,
    build_weekly_panel,
)
from shelfcast.operators.statistics import compute_entity_statistics
from shelfcast.plans.common import read_panel
from shelfcast.sources.inputs import Location, read_dimensions, read_sale_lines
from shelfcast.sources.tables import write_table
from shelfcast.workspace import resolve_output_folder


def weekly_sales(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
) -> DataFrame:
    """Write the units sold per week, store and product. A rerun overwrites the table."""
    panel_df = build_weekly_panel(read_sale_lines(spark, data), season)
    output_df = panel_df.select(F.lit(season.year).alias("year"), "*")
    return write_table(
        output_df, resolve_output_folder(spark, data, output, "weekly-sales")
    )


def weekly_sales_enriched(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Enrich the panel with all store and product attributes. Unmatched rows are kept and flagged."""
    panel_df = read_panel(spark, data, season)
    for entity, dimension_df in read_dimensions(spark, data).items():
        panel_df = join_dimension(panel_df, dimension_df, entity)
    flag_cols = [entity.listed for entity in ENTITIES]
    return panel_df.select(
        *[name for name in panel_df.columns if name not in flag_cols], *flag_cols
    )


def panel_summary(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Summarize the panel's size and week range against the raw input, as a check before training."""
    return summarize_panel(read_sale_lines(spark, data), season)


def store_stats(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute the five weekly demand statistics used as model features for each store."""
    return compute_entity_statistics(read_panel(spark, data, season), STORE)


def product_stats(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute the five weekly demand statistics used as model features for each product."""
    return compute_entity_statistics(read_panel(spark, data, season), PRODUCT)


def pair_stats(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Compute mean weekly demand, weeks observed and week range for each store-product pair to forecast."""
    lines_df = history_lines(read_sale_lines(spark, data), season)
    pairs_df = pair_totals(
        lines_df, F.min("week").alias("first_week"), F.max("week").alias("last_week")
    )
    return pairs_df.select(
        *PAIR_KEY, "pair_mean", "weeks_observed", "first_week", "last_week"
    )
