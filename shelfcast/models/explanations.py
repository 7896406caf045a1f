"""Decompose a forest's predictions into a base value and feature-group contributions (Saabas, 2014)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.binned_forest import BinnedForest
from shelfcast.models.forest import Forest
from shelfcast.models.training import sort_partitions_by_demand, feature_vector
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import materialize, scratch_folder

_NODE_COLUMNS = [
    f"nodeData.{field}"
    for field in ("id", "prediction", "leftChild", "rightChild", "split.featureIndex")
]


def explain(
    forest: Forest | BinnedForest,
    rows: DataFrame,
    keys: Sequence[str],
    feature_groups: Mapping[str, str],
) -> DataFrame:
    """Return ``prediction``, ``base_value`` and the group contributions per row, uniquely identified by ``keys``.

    ``feature_groups`` maps each feature to its output column. A split attributes the child's mean label minus
    the parent's to the split feature. The contributions along a path depend only on its leaf, so they are
    summed once per leaf, joined to each row's leaf assignments, and averaged over the trees.
    """
    if isinstance(forest, BinnedForest):
        return forest.explain(rows, keys, feature_groups)
    scored = sort_partitions_by_demand(rows, forest.features).select(
        *keys, feature_vector(forest.features)
    )
    leaf_cols = [f"_leaves_{i}" for i in range(len(forest.groves))]
    for name, subforest in zip(leaf_cols, forest.groves):
        scored = subforest.transform(scored, {subforest.leafCol: name})
    leaves = F.concat(*[vector_to_array(F.col(name)) for name in leaf_cols]).cast(
        "array<int>"
    )
    leaf_assignments = scored.select(*keys, F.posexplode(leaves).alias("tree", "leaf"))
    contributions = _compute_leaf_contributions(
        rows.sparkSession, forest, feature_groups
    )
    means = [F.avg(name).alias(name) for name in contributions.columns[2:]]
    return (
        join_lookup(leaf_assignments, contributions, ["tree", "leaf"], "inner")
        .groupBy(*keys)
        .agg(*means)
    )


def _compute_leaf_contributions(
    spark: SparkSession, forest: Forest, feature_groups: Mapping[str, str]
) -> DataFrame:
    """Compute per-leaf contributions from MLlib's saved node tables, which number nodes and leaves in preorder."""
    columns = list(dict.fromkeys(feature_groups.values()))
    group_indices = np.array(
        [columns.index(feature_groups[feature]) for feature in forest.features]
    )

    def compute_tree_contributions(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("id")
        value, left, right, feature = (column.to_numpy() for column in tree.columns[2:])
        sums = np.zeros((len(tree), len(columns)))
        level = np.array([0])
        while len(level := level[left[level] >= 0]):
            parents = np.tile(level, 2)
            level = np.concatenate([left[level], right[level]])
            sums[level] = sums[parents]
            sums[level, group_indices[feature[parents]]] += (
                value[level] - value[parents]
            )
        leaf_ids = np.cumsum(left < 0, dtype=np.int32) - 1
        nodes = {
            "tree": tree["tree"],
            "leaf": leaf_ids,
            "prediction": value,
            "base_value": np.full(len(tree), value[0]),
        }
        return pa.table(nodes | dict(zip(columns, sums.T))).filter(left < 0)

    model_dir = scratch_folder(spark, "trees")
    node_dfs = []
    tree_offset = 0
    for name, subforest in zip(forest.save(model_dir), forest.groves):
        node_df = spark.read.parquet((model_dir / name / "data").path)
        node_dfs.append(
            node_df.select(
                (F.col("treeID") + tree_offset).alias("tree"), *_NODE_COLUMNS
            )
        )
        tree_offset += subforest.getNumTrees
    schema = "tree int, leaf int, " + ", ".join(
        f"{name} double" for name in ("prediction", "base_value", *columns)
    )
    contributions = materialize(
        reduce(DataFrame.union, node_dfs)
        .groupBy("tree")
        .applyInArrow(compute_tree_contributions, schema),
        "leaf-credits",
    )
    model_dir.discard()
    return contributions
