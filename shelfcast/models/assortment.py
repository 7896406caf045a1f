"""Recommend products that a store does not carry yet but is likely to sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import PAIR_KEY, STORE
from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.joins import join_lookup, join_dimension_attributes
from shelfcast.operators.ranking import running_totals
from shelfcast.workspace import materialize

_HALF_LIFE_WEEKS = 6


def recommend_products(
    panel: DataFrame, stores: DataFrame, last_week: int, top_n: int, prior_stores: float
) -> DataFrame:
    """Return each store's ``top_n`` new products as ``suggestion_rank, produto, score, carried_products``.

    A product's score is its recency-weighted sales frequency among stores of the same category, smoothed
    towards the network-wide rate with a prior weight of ``prior_stores`` stores.

    A store's recommendations must rank within ``top_n + carried_products`` in either its category or the
    network. Only those candidates are joined, which avoids a cross join of stores and products.
    """
    weighted_weeks = panel.groupBy(*PAIR_KEY).agg(
        F.sum(F.pow(0.5, (last_week - F.col("week")) / _HALF_LIFE_WEEKS)).alias("weeks")
    )
    category = F.coalesce(F.lower(F.trim("categoria_pdv")), F.lit("")).alias("kind")
    weighted_weeks = join_dimension_attributes(
        weighted_weeks, stores, STORE, "categoria_pdv"
    )
    carried = materialize(
        weighted_weeks.select(*PAIR_KEY, "weeks", category), "carried"
    )
    assortment_sizes = materialize(
        carried.groupBy("pdv", "kind").agg(F.count("*").alias("carried_products")),
        "shelves",
    )

    prior = (prior_stores * F.sum("weeks") / max(assortment_sizes.count(), 1)).alias(
        "prior"
    )
    network_rates = materialize(carried.groupBy("produto").agg(prior), "network-rates")
    category_weeks = carried.groupBy("kind", "produto").agg(F.sum("weeks").alias("own"))
    category_rates = materialize(
        join_lookup(category_weeks, network_rates, ["produto"]), "kind-rates"
    )
    smoothed_weeks = null_to_zero("own") + F.col("prior")

    candidate_ranks = assortment_sizes.withColumn(
        "group_rank", F.explode(F.sequence(F.lit(1), F.col("carried_products") + top_n))
    )
    category_ranking = running_totals(
        category_rates, ["kind"], [smoothed_weeks.desc(), "produto"], "prior"
    )
    network_ranking = running_totals(
        network_rates, [], [F.desc("prior"), "produto"], "prior"
    )
    # Hint sort-merge joins to prevent a broadcast. These tables have a row per store-product pair, but Spark
    # estimates their size from their small on-disk footprint and ignores the explode.
    category_candidates, network_candidates = (
        join_lookup(candidate_ranks, ranking.hint("merge"), join_keys, "inner").select(
            *assortment_sizes.columns, "produto", "prior"
        )
        for ranking, join_keys in (
            (category_ranking, ["kind", "group_rank"]),
            (network_ranking, ["group_rank"]),
        )
    )
    candidates = (
        category_candidates.union(network_candidates)
        .distinct()
        .join(carried.hint("merge"), list(PAIR_KEY), "left_anti")
    )
    with_rates = join_lookup(
        candidates, category_rates.drop("prior"), ["kind", "produto"]
    )
    with_store_counts = join_lookup(
        with_rates, assortment_sizes.groupBy("kind").count(), ["kind"]
    )
    scored = with_store_counts.withColumn(
        "score", smoothed_weeks / (F.col("count") + prior_stores)
    )
    rank = F.row_number().over(
        Window.partitionBy("pdv").orderBy(F.desc("score"), "produto")
    )
    ranked = scored.select(
        "pdv", rank.alias("suggestion_rank"), "produto", "score", "carried_products"
    )
    return ranked.filter(F.col("suggestion_rank") <= top_n)
