"""Descriptive analytics for a year of sales: category rollups, seasonality, trends and rankings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PRODUCT, STORE, Entity
from shelfcast.functions.dates import explode_weeks
from shelfcast.functions.numbers import snap_to_zero, sum_money, total
from shelfcast.functions.series import units_in_week, collect_weekly_map
from shelfcast.operators.grouping import sum_small_groups
from shelfcast.operators.joins import join_lookup, join_dimension_attributes
from shelfcast.operators.panel import drop_null_keys, sum_units, with_string_ids
from shelfcast.operators.ranking import exact_percentiles, running_totals
from shelfcast.sources.tables import records_to_dataframe
from shelfcast.workspace import materialize

# A pair gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked pairs.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def roll_up_categories(
    lines: DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Aggregate sales by premise, store category and product category, with subtotals and a grand total."""
    categorised = join_dimension_attributes(
        with_string_ids(lines), dimensions[PRODUCT], PRODUCT, "categoria"
    )
    # A rollup duplicates each row once per level, so pre-aggregate to a few rows per store.
    per_store = sum_units(
        categorised,
        ["pdv", "categoria"],
        F.count("*").alias("line_count"),
        F.sum("revenue").alias("revenue"),
    )
    levels = (*STORE.attributes, "categoria")
    enriched = join_dimension_attributes(
        per_store, dimensions[STORE], STORE, *STORE.attributes
    )
    rollup = enriched.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("level"),
        total("line_count").alias("line_count"),
        F.count_distinct("pdv").alias("store_count"),
        total(LABEL).alias("quantity"),
        sum_money("revenue").alias("revenue"),
    )
    zero_metrics = dict.fromkeys(
        ("line_count", "store_count", "quantity", "revenue"), 0
    )
    report = materialize(
        rollup.select("level", *levels, *zero_metrics), "category-rollup"
    )
    grand_total = report.filter(F.col("level") == 0).first()
    if (
        grand_total is None
    ):  # On empty input, Spark's rollup returns no rows rather than a zero total
        grand_total = {"level": 0, **zero_metrics}
        report = records_to_dataframe(
            lines.sparkSession, [grand_total], report.schema.toDDL()
        )
    return report.withColumn(
        "quantity_share", F.try_divide("quantity", F.lit(grand_total["quantity"]))
    )


def distribution_by_store_category(panel: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the mean, min, max and exact percentiles of weekly quantities per store category."""
    enriched = join_dimension_attributes(panel, stores, STORE, "categoria_pdv")
    quantiles = {
        "min_qty": 0.0,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "p99": 0.99,
        "max_qty": 1.0,
    }
    distribution = exact_percentiles(enriched, ["categoria_pdv"], LABEL, quantiles)
    active_stores = join_dimension_attributes(
        panel.select("pdv").distinct(), stores, STORE, "categoria_pdv"
    )
    store_counts = active_stores.groupBy("categoria_pdv").agg(
        F.count("pdv").alias("store_count")
    )
    return join_lookup(
        distribution, store_counts, ["categoria_pdv"], match_nulls=True
    ).select(
        "categoria_pdv",
        "store_count",
        F.col("value_count").alias("panel_rows"),
        F.col("mean").alias("mean_qty"),
        *quantiles,
    )


def compute_seasonal_pattern(
    lines: DataFrame, products: DataFrame, last_week: int
) -> DataFrame:
    """Compute each product category's seasonal index (weekly units over their mean) and flag its peak week."""
    per_product = sum_units(lines, ["produto", "week"])
    categorised = join_dimension_attributes(per_product, products, PRODUCT, "categoria")
    weekly = categorised.groupBy("categoria", "week").agg(F.sum(LABEL).alias(LABEL))
    category_window = Window.partitionBy("categoria")
    mean = F.avg(LABEL).over(category_window)
    rank_window = category_window.orderBy(F.col(LABEL).desc(), "week")
    return _fill_missing_weeks(weekly, "categoria", last_week).select(
        "categoria",
        "week",
        LABEL,
        F.when(mean > 0, F.try_divide(F.col(LABEL), mean)).alias("seasonal_index"),
        (F.row_number().over(rank_window) == 1).alias("is_peak"),
    )


def fit_product_trends(lines: DataFrame, last_week: int) -> DataFrame:
    """Fit a least-squares linear trend to each product's weekly units across all stores."""
    weekly = sum_units(drop_null_keys(lines, ["produto"]), ["produto", "week"])
    has_variance = F.min(LABEL) < F.max(LABEL)
    slope = F.when(has_variance, F.regr_slope(LABEL, "week")).otherwise(0.0)
    r_squared = F.try_divide(slope * slope * F.var_pop("week"), F.var_pop(LABEL))
    return (
        _fill_missing_weeks(weekly, "produto", last_week)
        .groupBy("produto")
        .agg(
            F.count_if("active").cast("int").alias("active_weeks"),
            snap_to_zero(F.avg(LABEL)).alias("mean_qty"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(F.avg(LABEL) - slope * F.avg("week")).alias("intercept"),
            snap_to_zero(F.when(has_variance, r_squared)).alias("r_squared"),
        )
    )


def classify_by_revenue(lines: DataFrame) -> DataFrame:
    """Rank store-product pairs with positive revenue and assign their ABC classes.

    A pair's class depends on the cumulative revenue of higher-ranked pairs. Totals use integer cents,
    so floating-point error cannot misclassify a pair at a class boundary.
    """
    pairs = with_string_ids(
        drop_null_keys(lines)
        .groupBy(*PAIR_KEY)
        .agg(sum_money("revenue").alias("revenue"))
    )
    cents = F.rint(F.col("revenue") * 100).cast("bigint")
    pairs_with_revenue = pairs.filter(F.col("revenue") > 0).withColumn("cents", cents)
    ranked = running_totals(
        pairs_with_revenue, [], [F.col("cents").desc(), *PAIR_KEY], "cents"
    )

    preceding_cents = (F.col("running_total") - F.col("cents")).cast("decimal(20,0)")
    total_cents = F.col("group_total").cast("decimal(20,0)")
    classes = [
        F.when(preceding_cents * 100 < total_cents * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        *PAIR_KEY,
        "revenue",
        F.col("group_rank").alias("revenue_rank"),
        (F.col("running_total") / F.col("group_total")).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def rank_best_sellers(
    panel: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each store's top ``limit`` products by units sold, with their share of the store's units."""
    pairs = panel.groupBy(*PAIR_KEY).agg(
        F.sum(LABEL).alias("total_qty"),
        F.count_if(F.col(LABEL) > 0).cast("int").alias("selling_weeks"),
    )
    pairs_with_sales = materialize(pairs.filter(F.col("total_qty") > 0), "pair-totals")
    # A rank-only window lets each task keep just its top rows before the shuffle. Adding a windowed
    # store total would prevent that, so the totals are aggregated and joined instead.
    rank_window = Window.partitionBy("pdv").orderBy(
        F.col("total_qty").desc(), "produto"
    )
    ranked = pairs_with_sales.withColumn("sales_rank", F.row_number().over(rank_window))
    store_totals = pairs_with_sales.groupBy("pdv").agg(
        F.sum("total_qty").alias("store_qty")
    )
    top_products = ranked.filter(F.col("sales_rank") <= limit).join(store_totals, "pdv")
    return join_dimension_attributes(
        top_products, products, PRODUCT, "categoria"
    ).select(
        "pdv",
        "sales_rank",
        "produto",
        "categoria",
        "total_qty",
        "selling_weeks",
        (F.col("total_qty") / F.col("store_qty")).alias("store_share"),
    )


def _fill_missing_weeks(weekly: DataFrame, key: str, last_week: int) -> DataFrame:
    """Zero-fill gaps in series with one row per week; ``active`` flags the weeks present in the input."""
    return (
        weekly.groupBy(key)
        .agg(collect_weekly_map().alias("sold"))
        .withColumn("week", explode_weeks(1, last_week))
        .select(
            key,
            "week",
            units_in_week("sold", "week").alias(LABEL),
            F.try_element_at("sold", "week").isNotNull().alias("active"),
        )
    )


def fit_price_elasticities(
    lines: DataFrame, min_price_variation: float = 0.001
) -> DataFrame:
    """Regress log weekly units on log price paid for each product, with store fixed effects.

    The elasticity is null when price variation is below ``min_price_variation``. Its standard error is
    also null when there are no residual degrees of freedom.
    """
    paid_lines = drop_null_keys(lines).filter(
        (F.col("quantity") > 0) & (F.col("revenue") > 0)
    )
    observations = sum_small_groups(
        paid_lines,
        ["week", *PAIR_KEY],
        {LABEL: "quantity", "revenue": "revenue"},
        PAIR_KEY,
    )
    x = F.ln(F.col("revenue") / F.col(LABEL))
    y = F.ln(LABEL)
    moments = {"xx": F.var_pop(x), "xy": F.covar_pop(x, y), "yy": F.var_pop(y)}
    pair_stats = observations.groupBy(*PAIR_KEY).agg(
        F.count("*").alias("point_count"),
        *[(F.count("*") * moment).alias(name) for name, moment in moments.items()],
    )
    product_stats = pair_stats.groupBy("produto").agg(
        F.count("*").alias("store_count"),
        *[F.sum(name).alias(name) for name in ("point_count", *moments)],
    )
    slope = F.when(F.col("xx") >= min_price_variation, F.try_divide("xy", "xx"))
    degrees_of_freedom = F.col("point_count") - F.col("store_count") - 1
    std_error = F.sqrt(
        F.try_divide(
            F.abs(F.col("yy") - slope * F.col("xy")), degrees_of_freedom * F.col("xx")
        )
    )
    estimates = [
        snap_to_zero(slope, 1e-5).alias("elasticity"),
        snap_to_zero(std_error, 1e-5).alias("std_error"),
    ]
    return with_string_ids(product_stats).select(
        "produto", "store_count", "point_count", *estimates
    )
