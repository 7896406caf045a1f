"""Assortment planning, allocation and replenishment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PAIR_KEY, PRODUCT, STORE
from shelfcast.config import Season
from shelfcast.models.assortment import recommend_products
from shelfcast.operators.panel import build_horizon_actuals
from shelfcast.operators.planning import (
    allocate_top_down,
    simulate_replenishment,
    build_cold_start_assortments,
    suggest_orders,
)
from shelfcast.plans.common import read_series
from shelfcast.sources.inputs import (
    Location,
    read_pair_table,
    read_dimension,
    read_sale_lines,
)
from shelfcast.sources.tables import write_table
from shelfcast.workspace import materialize, resolve_output_folder


def cold_start_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Build initial assortments for stores with no sales history, based on stores in the same category."""
    stores = read_dimension(spark, data, STORE)
    return build_cold_start_assortments(read_sale_lines(spark, data), stores, season)


def top_down_forecast(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Allocate each product's weekly total across its stores in whole units, preserving the total."""
    return allocate_top_down(read_sale_lines(spark, data), season)


def replenishment_suggestions(
    spark: SparkSession,
    data: Location,
    output: str | None = None,
    season: Season = Season(),
) -> DataFrame:
    """Suggest whole-pack orders for store-product pairs with recent demand, and write the nonzero orders."""
    orders = suggest_orders(
        read_sale_lines(spark, data),
        read_pair_table(spark, data, "stock_counts"),
        read_dimension(spark, data, PRODUCT, "pack_size"),
        season,
    )
    suggestions = materialize(orders, "suggestions")
    write_table(
        suggestions.filter(F.col("order_qty") > 0),
        resolve_output_folder(spark, data, output, "orders"),
    )
    return suggestions


def replenishment_backtest(
    spark: SparkSession, data: Location, season: Season = Season()
) -> DataFrame:
    """Backtest replenishment over the validation weeks, reporting fill rate, stockouts and inventory."""
    products = read_dimension(spark, data, PRODUCT, "pack_size")
    return simulate_replenishment(read_series(spark, data, season), products, season)


def assortment_recommendations(
    spark: SparkSession,
    data: Location,
    season: Season = Season(),
    size: int = 10,
    prior_stores: float = 100,
) -> DataFrame:
    """Recommend products each store does not carry yet, flagging those it sold during the forecast horizon."""
    stores = read_dimension(spark, data, STORE)
    recommendations = recommend_products(
        read_series(spark, data, season), stores, season.last_week, size, prior_stores
    )
    sold_pairs = build_horizon_actuals(read_sale_lines(spark, data), season).select(
        *PAIR_KEY, F.lit(True).alias("sold_later")
    )
    flagged_df = recommendations.join(
        sold_pairs.distinct(), list(PAIR_KEY), "left"
    ).fillna(False)
    return flagged_df.select(
        "pdv", "suggestion_rank", "produto", "score", "sold_later", "carried_products"
    )
