"""Additive store, product and week effects on log demand, fitted by backfitting."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.functions.numbers import snap_to_zero, null_to_zero, total
from shelfcast.operators.history import selling_rows
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.panel import drop_null_keys
from shelfcast.workspace import materialize, release

_ENTITY_NAMES = {"pdv": "store", "produto": "product", "week": "week"}


def fit_effects(
    panel: DataFrame, iterations: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Decompose centred log demand into additive effects, returned as ``entity, id, panel_rows, effect``.

    Each iteration refits the store, product and week effects in turn, each on the residuals of the other
    two. ``shrinkage`` is a pseudo-count that pulls effects estimated from few rows towards zero.

    Only sums are needed, so each step reads the two two-way aggregates that contain its key instead of the
    panel. Every row is counted in both, which is why the key's own sums are halved.
    """
    sales = materialize(selling_rows(drop_null_keys(panel)), "selling-rows")
    total_aggs = (F.count("*").alias("rows"), F.sum(F.ln(LABEL)).alias("log_units"))
    totals = {
        frozenset(keys): materialize(
            sales.groupBy(*keys).agg(*total_aggs), "two-way-totals"
        )
        for keys in combinations(_ENTITY_NAMES, 2)
    }
    global_mean = sales.agg(null_to_zero(F.avg(F.ln(LABEL)))).first()[0]
    release(sales)
    row_count = F.sum("rows") / 2
    residual_sum = F.sum(F.col("log_units") - global_mean * F.col("rows")) / 2 - total(
        F.col("rows") * F.col("effect")
    )
    effect_aggs = (
        row_count.cast("bigint").alias("panel_rows"),
        (residual_sum / (row_count + shrinkage)).alias("effect"),
    )
    effects: dict[str, DataFrame] = {}

    def join_effect(other: str, totals_df: DataFrame) -> DataFrame:
        if other not in effects:
            return totals_df.withColumn("effect", F.lit(0.0)).drop(other)
        return join_lookup(
            totals_df, effects[other].select(other, "effect"), [other]
        ).drop(other)

    for key in list(_ENTITY_NAMES) * iterations:
        joined = [
            join_effect(other, totals[frozenset((key, other))])
            for other in _ENTITY_NAMES
            if other != key
        ]
        refitted = materialize(
            reduce(DataFrame.unionByName, joined).groupBy(key).agg(*effect_aggs),
            f"{key}-effects",
        )
        if key in effects:
            release(effects[key])
        effects[key] = refitted
    release(*totals.values())

    effect_dfs = [
        effects[key].select(
            F.lit(name).alias("entity"),
            F.col(key).cast("string").alias("id"),
            "panel_rows",
            snap_to_zero(F.col("effect")).alias("effect"),
        )
        for key, name in _ENTITY_NAMES.items()
    ]
    return reduce(DataFrame.unionByName, effect_dfs)
