"""Ordinal encoding of categorical store and product attributes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ENTITIES, Entity, encoded
from shelfcast.operators.joins import join_lookup, join_dimension_attributes

UNKNOWN_CODE = -1


def fit_codes(
    active_ids: Mapping[Entity, DataFrame], dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Assign zero-based codes to each attribute's values in code point order, as ``attribute, value, code``.

    Only the values of ``active_ids`` are encoded, so a store with no sales does not affect the codes. If an
    active id has a null value, the attribute also gets a row mapping null to ``UNKNOWN_CODE``.
    """
    attribute_values = []
    for entity in ENTITIES:
        ids = active_ids[entity].select(entity.key)
        enriched = join_dimension_attributes(
            ids, dimensions[entity], entity, *entity.attributes
        )
        attribute_values.append(
            enriched.unpivot([], list(entity.attributes), "attribute", "value")
        )
    # The window sorts only an attribute's distinct values, not the store, product or sales rows.
    value_window = Window.partitionBy("attribute").orderBy(
        F.col("value").asc_nulls_last()
    )
    code = F.when(F.col("value").isNull(), UNKNOWN_CODE).otherwise(
        F.row_number().over(value_window) - 1
    )
    return (
        reduce(DataFrame.unionByName, attribute_values)
        .distinct()
        .withColumn("code", code)
    )


def apply_codes(df: DataFrame, codes: DataFrame, entity: Entity) -> DataFrame:
    """Add ``<attribute>_encoded`` for each entity attribute; null or unseen values get ``UNKNOWN_CODE``."""
    for attribute in entity.attributes:
        lookup = codes.filter(F.col("attribute") == attribute).select(
            F.col("value").alias(attribute), F.col("code").alias(encoded(attribute))
        )
        df = join_lookup(df, lookup, [attribute]).fillna(
            {encoded(attribute): UNKNOWN_CODE}
        )
    return df
