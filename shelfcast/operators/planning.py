"""Inventory planning: cold-start assortments, allocations and replenishment orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PRODUCT
from shelfcast.config import Season
from shelfcast.errors import InputError
from shelfcast.functions.dates import midnight
from shelfcast.functions.numbers import (
    EXACT_BITS,
    to_exact_decimal,
    exact_mul_divmod,
    non_negative,
    total,
    to_whole_units,
)
from shelfcast.functions.series import array_sum, units_in_week, collect_weekly_map
from shelfcast.operators.joins import join_lookup, join_dimension_attributes
from shelfcast.operators.panel import (
    history_lines,
    drop_null_keys,
    pair_totals,
    sum_units,
)
from shelfcast.operators.ranking import running_totals
from shelfcast.workspace import materialize

RECENT_WEEKS = 8


def build_cold_start_assortments(
    lines: DataFrame, stores: DataFrame, season: Season, top_n: int = 10
) -> DataFrame:
    """For each store in ``stores`` without history, select the ``top_n`` products carried by the most peers.

    Peers are the stores with sales in the same category, falling back to all stores with sales.
    """
    pairs = pair_totals(drop_null_keys(history_lines(lines, season)))
    store_categories = stores.select("pdv", "categoria_pdv")
    pairs_with_category = join_lookup(pairs, store_categories, ["pdv"], "inner")
    popularity = pairs_with_category.groupingSets(
        [["categoria_pdv", "produto"], ["produto"]], "categoria_pdv", "produto"
    ).agg(
        F.when(F.grouping("categoria_pdv") == 1, "all")
        .otherwise("category")
        .alias("basis"),
        F.count("*").alias("peer_stores"),
        to_whole_units(F.sum(LABEL) / F.sum("weeks_observed")).alias("weekly_qty"),
    )
    peer_group = ("basis", "categoria_pdv")
    popularity_window = Window.partitionBy(*peer_group).orderBy(
        F.col("peer_stores").desc(), "produto"
    )
    item = F.struct("produto", "basis", "peer_stores", "weekly_qty")
    assortments = materialize(
        popularity.withColumn("rank", F.row_number().over(popularity_window))
        .filter(F.col("rank") <= top_n)
        .groupBy(*peer_group)
        .agg(F.collect_list(item).alias("items")),
        "assortments",
    )
    fallback_items = (
        assortments.filter(F.col("basis") == "all").select("items").scalar()
    )
    new_stores = store_categories.join(
        pairs.select("pdv").distinct(), "pdv", "left_anti"
    )
    joined = join_lookup(new_stores, assortments.drop("basis"), ["categoria_pdv"])
    store_assortments = joined.select(
        "pdv", F.coalesce(F.col("items"), fallback_items).alias("items")
    )
    return store_assortments.select("pdv", F.inline("items"))


def allocate_top_down(lines: DataFrame, season: Season) -> DataFrame:
    """Allocate each product's recent weekly total to its stores in proportion to their annual units.

    Uses the largest remainder method: each store gets the integer part of its quota, and leftover
    units go to the largest remainders. A product's weights are scaled to integers by a power of two,
    so remainders compare exactly. Every store may sell the same product, so ranking is bucketed.
    """
    recent_qty = total(F.when(_is_recent(season), F.col("quantity"))).alias(
        "recent_qty"
    )
    pairs = materialize(
        sum_units(drop_null_keys(history_lines(lines, season)), PAIR_KEY, recent_qty),
        "pair-weights",
    )

    has_net_sales = F.col(LABEL) > 0
    magnitude = F.ceil(F.log2(F.sum(F.when(has_net_sales, F.col(LABEL)))))
    products = pairs.groupBy("produto").agg(
        (F.sum("recent_qty") / RECENT_WEEKS).alias("weekly_units"),
        F.pow(2, F.least(EXACT_BITS - 1 - magnitude, F.lit(1023))).alias("scale"),
    )
    weighted = join_lookup(
        pairs.filter(has_net_sales),
        materialize(products, "product-totals"),
        ["produto"],
        "inner",
    )
    scaled = F.col(LABEL) * F.col("scale")
    if invalid_row := weighted.filter(
        (scaled < 1) | (scaled % 1 != 0) | (F.col("weekly_units") >= 2.0**63)
    ).first():
        raise InputError(
            f"the quantities of product {invalid_row.produto} are too large or too far apart to share exactly"
        )
    shares = weighted.withColumns(
        {
            "parts": to_exact_decimal(scaled),
            "product_total": to_whole_units("weekly_units"),
        }
    )
    weight_totals = shares.groupBy("produto").agg(F.sum("parts").alias("all_parts"))
    quotient, remainder = exact_mul_divmod(
        F.col("product_total"), F.col("parts"), F.col("all_parts")
    )
    quotas = join_lookup(shares, weight_totals, ["produto"], "inner").select(
        *PAIR_KEY,
        F.col(LABEL).alias("weight"),
        "product_total",
        quotient.alias("whole"),
        remainder.alias("remainder"),
    )
    ranked = running_totals(
        quotas, ["produto"], [F.col("remainder").desc(), "pdv"], "whole"
    )
    unallocated_qty = F.col("product_total") - F.col("group_total")
    weekly_qty = F.col("whole") + (F.col("group_rank") <= unallocated_qty).cast("int")
    return ranked.select(
        *PAIR_KEY, "weight", "product_total", weekly_qty.alias("weekly_qty")
    )


def get_latest_stock(stock_counts: DataFrame, season: Season) -> DataFrame:
    """Return each pair's latest valid stock count before the forecast horizon, taking the lowest on a tie."""
    before_horizon = F.col("counted_at") < midnight(season.horizon_days[0])
    valid_counts = drop_null_keys(stock_counts, [*PAIR_KEY, "on_hand"]).filter(
        before_horizon
    )
    latest = F.max(F.struct("counted_at", (-F.col("on_hand")).alias("negated")))
    return valid_counts.groupBy(*PAIR_KEY).agg(
        latest["counted_at"].alias("counted_at"), (-latest["negated"]).alias("on_hand")
    )


def suggest_orders(
    lines: DataFrame, stock_counts: DataFrame, products: DataFrame, season: Season
) -> DataFrame:
    """Suggest the smallest whole-pack order that covers the horizon at the recent sales rate, net of stock on hand."""
    recent_sales = sum_units(
        drop_null_keys(history_lines(lines, season)).filter(_is_recent(season)),
        PAIR_KEY,
    )
    demand = recent_sales.withColumn(
        "demand_qty", F.col(LABEL) * season.horizon / RECENT_WEEKS
    )
    with_stock = demand.filter(F.col("demand_qty") > 0).join(
        get_latest_stock(stock_counts, season), list(PAIR_KEY), "left"
    )
    requirements = join_dimension_attributes(
        with_stock, products, PRODUCT, "pack_size"
    ).select(
        *PAIR_KEY,
        "demand_qty",
        "counted_at",
        non_negative("on_hand").alias("on_hand"),
        F.greatest("pack_size", F.lit(1)).alias("pack_size"),
    )
    num_packs = F.ceil(
        non_negative(F.col("demand_qty") - F.col("on_hand")) / F.col("pack_size")
    )
    return requirements.withColumn("order_qty", num_packs * F.col("pack_size"))


def simulate_replenishment(
    panel: DataFrame, products: DataFrame, season: Season
) -> DataFrame:
    """Simulate the ``suggest_orders`` policy for each week after the split, starting with zero stock.

    Orders have zero lead time, unmet demand is lost, and stock carries over between weeks.
    """
    series = join_dimension_attributes(
        panel.groupBy(*PAIR_KEY).agg(collect_weekly_map().alias("sold")),
        products,
        PRODUCT,
        "pack_size",
    )
    weeks = list(range(season.split_week + 1, season.last_week + 1))
    pack_size = F.greatest("pack_size", F.lit(1))

    def build_week_inputs(week: Column) -> Column:
        recent_qty = array_sum(
            F.transform(
                F.sequence(week - RECENT_WEEKS, week - 1),
                lambda w: units_in_week("sold", w),
            )
        )
        target = recent_qty * season.horizon / RECENT_WEEKS
        demand = non_negative(units_in_week("sold", week))
        return F.struct(target.alias("target"), demand.alias("demand"))

    def simulate_week(state: Column, week: Column) -> Column:
        order_qty = (
            F.ceil(non_negative(week["target"] - state["stock"]) / pack_size)
            * pack_size
        )
        served_qty = F.least(week["demand"], state["stock"] + order_qty)
        closing_stock = state["stock"] + order_qty - served_qty
        deltas = {
            "demand_qty": week["demand"],
            "ordered_qty": order_qty,
            "served_qty": served_qty,
            "stockout_weeks": (served_qty < week["demand"]).cast("int"),
            "held": closing_stock,
        }
        return F.struct(
            *[(state[name] + delta).alias(name) for name, delta in deltas.items()],
            closing_stock.alias("stock"),
        )

    totals_schema = (
        "demand_qty double, ordered_qty bigint, served_qty double, stockout_weeks int"
    )
    initial_state = F.struct(*[F.lit(0)] * 6).cast(
        f"struct<{totals_schema}, held double, stock double>"
    )
    final_state = F.aggregate(
        F.transform(F.lit(weeks).cast("array<int>"), build_week_inputs),
        initial_state,
        simulate_week,
    )
    ratios = {
        "mean_stock": F.try_divide("held", F.lit(len(weeks))),
        "fill_rate": F.try_divide("served_qty", "demand_qty"),
    }
    return (
        series.select(*PAIR_KEY, F.inline(F.array(final_state)))
        .withColumns(ratios)
        .drop("held", "stock")
    )


def _is_recent(season: Season) -> Column:
    return F.col("week").between(season.iso_weeks - RECENT_WEEKS + 1, season.iso_weeks)
