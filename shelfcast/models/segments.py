"""Store segmentation by product category mix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PRODUCT
from shelfcast.functions.numbers import snap_to_zero, null_to_zero
from shelfcast.functions.series import array_sum
from shelfcast.models.training import VECTOR
from shelfcast.operators.joins import join_dimension_attributes
from shelfcast.operators.panel import drop_null_keys, sum_units, with_string_ids
from shelfcast.workspace import materialize


@dataclass(frozen=True)
class Segmentation:
    """Each store's segment assignment (``stores``) and each segment's size and mean category mix (``segments``)."""

    stores: DataFrame
    segments: DataFrame


def segment_stores(
    lines_df: DataFrame, products_df: DataFrame, num_segments: int = 8, seed: int = 42
) -> Segmentation:
    """Cluster stores with k-means on each category's share of their units sold."""
    sales_df = with_string_ids(drop_null_keys(lines_df).filter(F.col("quantity") > 0))
    enriched_df = drop_null_keys(
        join_dimension_attributes(sales_df, products_df, PRODUCT, "categoria"),
        ["categoria"],
    )
    store_totals_df = (
        sum_units(enriched_df, ["pdv", "categoria"])
        .groupBy("pdv")
        .agg(
            F.sum(LABEL).alias("total_qty"),
            F.map_from_entries(F.collect_list(F.struct("categoria", LABEL))).alias(
                "units"
            ),
        )
    )
    # Each category in the product dimension is one feature, so the category count sets the model size.
    categories = F.lit(
        products_df.agg(F.sort_array(F.collect_set("categoria"))).first()[0]
    )
    categories = categories.cast("array<string>")
    mix = F.transform(
        categories,
        lambda c: null_to_zero(F.try_element_at("units", c)) / F.col("total_qty"),
    )
    store_mix_df = materialize(
        store_totals_df.select("pdv", "total_qty", mix.alias("mix")), "store-mixes"
    )

    vectors_df = store_mix_df.withColumn(VECTOR, array_to_vector(F.col("mix")))
    if store_mix_df.isEmpty():
        clustered_df = vectors_df.withColumn("segment", F.lit(0))
    else:
        estimator = KMeans(
            featuresCol=VECTOR,
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=30,
        )
        clustered_df = estimator.fit(vectors_df).transform(vectors_df)
    centroids_df = materialize(
        clustered_df.groupBy("segment").agg(
            F.count("*").alias("store_count"),
            vector_to_array(Summarizer.mean(F.col(VECTOR))).alias("centre"),
        ),
        "segment-centres",
    )
    distance = F.sqrt(
        array_sum(F.zip_with("mix", "centre", lambda a, b: (a - b) * (a - b)))
    )
    joined_df = clustered_df.join(
        F.broadcast(centroids_df), "segment"
    )  # broadcasts at most ``num_segments`` rows
    return Segmentation(
        stores=joined_df.select(
            "pdv", "total_qty", "segment", snap_to_zero(distance).alias("distance")
        ),
        segments=centroids_df.select(
            "segment",
            "store_count",
            F.map_from_arrays(categories, "centre").alias("mean_mix"),
        ),
    )
