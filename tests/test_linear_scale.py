"""Test that the correlation and linear model jobs avoid partition skew when one product has half the rows."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.config import SIMPLE
from shelfcast.operators.joins import join_lookup
from shelfcast.plans import classical


@pytest.mark.parametrize(
    "job", [classical.feature_correlations, classical.linear_model_holdout]
)
def test_skewed_product_is_split_across_partitions(
    spark, settings, as_if_large, monkeypatch, job
):
    size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "16k" for name in size_configs})
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.files.minPartitionNum": 8,
        }
    )
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": False})
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn(
        "produto", F.col("id") % 2 * (F.col("id") % 1000)
    )
    columns = {name: F.col("id") % 7 for name in (LABEL, *SIMPLE.features)} | {
        "split": F.lit("train")
    }
    df = join_lookup(
        skewed_df,
        spark.range(1000).withColumns(columns).withColumnRenamed("id", "produto"),
        ["produto"],
    )
    history = SimpleNamespace(
        training_set=lambda preset: df.withColumn(LABEL, F.col("id"))
    )

    def raise_max_partition_size(train_df, *_):
        raise StopIteration(
            max(
                row["count"]
                for row in train_df.groupBy(F.spark_partition_id()).count().collect()
            )
        )

    monkeypatch.setattr(classical.History, "read", lambda *_: history)
    monkeypatch.setattr(classical, "correlations", raise_max_partition_size)
    monkeypatch.setattr(classical.Ridge, "fit", raise_max_partition_size)
    with pytest.raises(StopIteration) as exc_info:
        job(spark, "unused")
    assert exc_info.value.value < 40_000 / 3
