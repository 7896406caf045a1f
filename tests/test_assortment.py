"""Tests that recommendations do not broadcast tables with one row per store-product pair."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shelfcast.models.assortment import recommend_products
from tests.support import get_executed_plan


def test_rank_lookup_and_anti_joins_are_not_broadcast(spark):
    ids = spark.range(0, 60, 1, 1)
    key_columns = [
        (F.col("id") % cardinality).cast("string").alias(key)
        for key, cardinality in (("pdv", 7), ("produto", 20))
    ]
    stores = ids.filter("id < 7").select(
        key_columns[0], F.lit("bar").alias("categoria_pdv")
    )
    plan = get_executed_plan(
        recommend_products(
            ids.select(*key_columns, F.lit(50).alias("week")), stores, 52, 3, 10
        )
    )
    joins = [
        line
        for line in plan.splitlines()
        if re.search("Join.*(_lookup_group_rank|LeftAnti)", line)
    ]
    assert len(joins) >= 3 and not any("Broadcast" in line for line in joins)
