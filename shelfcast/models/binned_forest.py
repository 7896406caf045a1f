"""A random forest for training sets that span many partitions.

MLlib keeps several objects per row and sub-forest, and shuffles a histogram from every partition for every
node, however few rows the node has. Here each row takes one byte per feature and is shared by all trees. Large
nodes are split level by level, from histograms that Spark groups by tree. The rows of the remaining branches
are shuffled once, and each branch is then grown within a single task (Panda et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, PAIR_KEY, PANEL_KEY
from shelfcast.config import ForestSettings
from shelfcast.models import tree_paths, tree_tasks
from shelfcast.models.training import rank_feature_importances
from shelfcast.models.tree_paths import TreeTopLevels, descend, take_unchecked
from shelfcast.models.tree_tasks import (
    LEAF,
    MAX_BINS,
    NODE,
    OPEN,
    Batches,
    FeatureKinds,
    GrowthState,
    as_block,
    bin_rows,
    iter_binned_slices,
    links,
    updated,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.tables import read_output_table, write_table
from shelfcast.workspace import (
    cached,
    map_concurrently,
    core_count,
    materialize,
    release,
)

# Pickle these modules with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(tree_paths)
cloudpickle.register_pickle_by_value(tree_tasks)

# A forest's ordered feature names and its hyperparameters.
ForestSpec = tuple[Sequence[str], ForestSettings]

# A second forest keeps the cores busy while the first is between passes.
_FORESTS_AT_ONCE = 2
BLOCK_ROWS = 2_000_000
# Maximum row count of a branch that is grown within a single task.
BRANCH_ROWS = 400_000
_THRESHOLD_ROWS = 50_000
_HISTOGRAMS_PER_GROUP = 4096
PARCELS = "tree long, block long, part long, content binary"
_SPLITS = "tree long, wanted long, content binary, nodes binary"
_BRANCHES = "tree long, nodes binary"
_TREE = {
    "left": "int",
    "feature": "smallint",
    "threshold": "double",
    "value": "double",
    "gains": "double",
}


@dataclass(frozen=True)
class BinnedForest:
    """A random forest on binned features. Each tree holds level-order node arrays and per-feature ``gains``.

    A node's ``cut`` is the index of its split threshold in the ``thresholds`` of its feature.
    """

    TABLE = "trees"

    features: tuple[str, ...]
    thresholds: Sequence[np.ndarray]
    trees: Broadcast

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        rows: int,
    ) -> BinnedForest:
        """Fit each tree on a bootstrap sample of all ``rows`` rows, determined by the seed and the row keys."""
        return cls.fit_each(train, [(features, settings)], rows)[0]

    @classmethod
    def fit_each(
        cls, train: DataFrame, specs: Sequence[ForestSpec], rows: int
    ) -> list[BinnedForest]:
        """Fit one forest per spec, binning the rows once. All specs must share ``max_bins`` and the first feature.

        A split does not depend on the levels below it. When specs differ only in depth, only the deepest forest
        is trained, and the others are derived by truncating it.
        """
        spark = train.sparkSession
        bins = specs[0][1].max_bins
        all_features = list(
            dict.fromkeys(name for features, _ in specs for name in features)
        )
        deepest = {
            _spec_without_depth(*spec): spec
            for spec in sorted(specs, key=lambda spec: spec[1].max_depth)
        }
        label_range = train.agg(F.min(LABEL), F.max(LABEL)).first()
        with binned_input(train, all_features, bins, rows) as binned:
            fitted = map_concurrently(
                spark,
                lambda spec: _grow_forest(binned, all_features, *spec),
                deepest.values(),
                _FORESTS_AT_ONCE,
            )

        def build_forest(
            features: Sequence[str], settings: ForestSettings
        ) -> BinnedForest:
            thresholds = [
                binned.thresholds[all_features.index(name)] for name in features
            ]
            node_tables = fitted[
                list(deepest).index(_spec_without_depth(features, settings))
            ]
            trees = [
                to_scoring_tree(
                    _truncate_tree(nodes, settings.max_depth),
                    len(features),
                    *label_range,
                )
                for nodes in node_tables
            ]
            return cls(tuple(features), thresholds, spark.sparkContext.broadcast(trees))

        return [build_forest(*spec) for spec in specs]

    @property
    def tree_count(self) -> int:
        return len(self.trees.value)

    @property
    def node_count(self) -> int:
        return sum(len(tree["value"]) for tree in self.trees.value)

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a column with the mean prediction of all trees, without clamping or truncating it."""
        return rows.select("*", self._leaf_means()[0].alias(output))

    def explain(
        self, rows: DataFrame, keys: Sequence[str], parts: Mapping[str, str]
    ) -> DataFrame:
        """Compute the output of ``explanations.explain`` in a single pass, without a shuffle."""
        columns = list(dict.fromkeys(parts.values()))
        means = self._leaf_means(
            np.array(
                [
                    [parts[name] == column for column in columns]
                    for name in self.features
                ]
            )
        )
        output_cols = [
            F.col("_means")[i].alias(name)
            for i, name in enumerate(("prediction", "base_value", *columns))
        ]
        return rows.select(*keys, means.alias("_means")).select(*keys, *output_cols)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the split gain in descending order, with ties broken by name."""
        normalized_gains = (
            tree["gains"] / (tree["gains"].sum() or 1.0) for tree in self.trees.value
        )
        return rank_feature_importances(self.features, sum(normalized_gains))

    def save(self, folder: Folder) -> list[str]:
        """Write a table with one row per tree to ``folder``, and return its name in a list."""
        trees = self.trees
        thresholds = np.array(
            [
                np.append(edges, [np.inf] * (MAX_BINS - len(edges)))
                for edges in self.thresholds
            ]
        )

        def serialize_trees(batches: Batches) -> Batches:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                tree = trees.value[tree_id]
                tree = tree | {"threshold": thresholds[tree["feature"], tree["cut"]]}
                yield pa.record_batch(
                    {"tree": [tree_id]} | {name: [tree[name]] for name in _TREE}
                )

        schema = "tree long, " + ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _TREE.items()
        )
        write_table(
            folder.spark.range(self.tree_count).mapInArrow(serialize_trees, schema),
            folder / self.TABLE,
        )
        return [self.TABLE]

    @classmethod
    def load(cls, folder: Folder, features: Sequence[str]) -> BinnedForest:
        table = read_output_table(folder / cls.TABLE).toArrow()
        order = np.argsort(table["tree"].to_numpy())
        trees = [
            {name: table[name][row].values.to_numpy() for name in _TREE}
            for row in order
        ]
        thresholds, trees = _index_thresholds(trees, len(features))
        return cls(
            tuple(features), thresholds, folder.spark.sparkContext.broadcast(trees)
        )

    def _leaf_means(self, group_mask: np.ndarray | None = None) -> Column:
        """Return an array column whose first element is the leaf value averaged over all trees.

        ``group_mask`` assigns each feature to a group. If given, the mean root value and group contributions follow.
        """
        trees, thresholds = self.trees, self.thresholds

        def build_node_table(tree: dict) -> tuple[np.ndarray, int]:
            left = tree["left"]
            value = tree["value"]
            level = np.array([0])
            depth = 0
            table = value[:, None]
            if group_mask is not None:
                contributions = np.zeros((len(value), group_mask.shape[1]))
                table = np.column_stack(
                    [value, np.full(len(value), value[0]), contributions]
                )
            while len(level := level[left[level] != level]):
                parents = np.tile(level, 2)
                level = np.concatenate([left[level], left[level] + 1])
                depth = depth + 1
                if group_mask is not None:
                    delta = (value[level] - value[parents])[:, None] * group_mask[
                        tree["feature"][parents]
                    ]
                    table[level, 2:] = table[parents, 2:] + delta
            return table, depth

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables, depths = zip(*map(build_node_table, trees.value))
            tree_links = [
                (tree["left"].astype(np.intp), tree["feature"], tree["cut"])
                for tree in trees.value
            ]
            top_levels = TreeTopLevels(tree_links, max(depths))
            for bins in iter_binned_slices(batches, thresholds):
                decisions = top_levels.answers(bins)
                rows = np.arange(bins.shape[1])
                sums = np.zeros((len(rows), tables[0].shape[1]))
                for tree, (table, depth) in enumerate(zip(tables, depths)):
                    start_nodes = take_unchecked(
                        top_levels.ends[tree],
                        top_levels.turns(tree, decisions, len(rows)),
                    )
                    sums += take_unchecked(
                        table,
                        descend(
                            bins,
                            rows,
                            tree_links[tree],
                            depth - top_levels.levels,
                            start_nodes,
                        ),
                    )
                offsets = np.arange(len(rows) + 1, dtype=np.int32) * sums.shape[1]
                yield pa.ListArray.from_arrays(offsets, sums.ravel() / len(tables))

        return F.arrow_udf(score_batches, "array<double>")(
            F.array(*self.features).cast("array<double>")
        )


@dataclass(frozen=True)
class BinnedInput:
    """Binned training rows, packed into one block per partition. A series never spans blocks."""

    blocks: DataFrame
    partitions: int
    thresholds: Sequence[np.ndarray]
    kinds: FeatureKinds


@contextmanager
def binned_input(
    train: DataFrame, features: Sequence[str], bins: int, rows: int
) -> Iterator[BinnedInput]:
    """Bin ``train`` to one byte per feature and cache it until the context exits. ``rows`` is its row count."""
    cores = core_count(train.sparkSession)
    keyed = train.select(
        F.xxhash64(*PAIR_KEY).alias("series"),
        F.xxhash64(*PANEL_KEY).alias("key"),
        F.col(LABEL).cast("double").alias("label"),
        *[
            F.col(name).cast("double").alias(f"feature_{i}")
            for i, name in enumerate(features)
        ],
    )
    sample = keyed.filter(
        F.pmod("key", F.lit(math.ceil(rows / _THRESHOLD_ROWS))) == 0
    ).toArrow()
    thresholds = [
        _compute_bin_thresholds(column.to_numpy(), bins)
        for column in sample.columns[3:]
    ]
    num_partitions = cores * math.ceil(rows / (cores * BLOCK_ROWS))
    binned = keyed.mapInArrow(
        partial(bin_rows, thresholds=thresholds, blocks=num_partitions),
        "block int, content binary",
    )
    packed = binned.repartitionById(num_partitions, "block").mapInArrow(
        partial(as_block, histogram_shape=(len(features), bins)),
        "block long, content binary, evidence binary",
    )
    with cached(packed) as blocks:
        kinds = FeatureKinds.of(blocks.select("evidence").toArrow()["evidence"])
        yield BinnedInput(blocks.drop("evidence"), num_partitions, thresholds, kinds)


def _compute_bin_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints of adjacent distinct values: all if they fit in ``bins``, else those nearest the quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < bins:
        return midpoints
    midranks = counts.cumsum()[:-1] + counts[1:] / 2
    bin_ids = np.arange(bins - 1)
    nearest = np.searchsorted(midranks, (bin_ids + 1) * len(values) / bins)
    # When a frequent value spans several quantiles, shift the duplicate thresholds to the following values.
    indices = np.maximum.accumulate(nearest - bin_ids) + bin_ids
    return midpoints[np.unique(indices.clip(max=len(midpoints) - 1))]


def _spec_without_depth(
    features: Sequence[str], settings: ForestSettings
) -> ForestSpec:
    return tuple(features), replace(settings, max_depth=0)


def _truncate_tree(nodes: np.ndarray, depth: int) -> np.ndarray:
    """Truncate a tree at ``depth``, turning the nodes at that depth into leaves."""
    truncated = nodes[nodes["id"] >> depth < 2]
    truncated["feature"][truncated["id"] >> depth == 1] = LEAF
    return truncated


def _grow_forest(
    binned: BinnedInput,
    all_features: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
) -> Sequence[np.ndarray]:
    """Train a forest on ``features``, a subset of the binned ``all_features``, and return each tree's nodes."""
    feature_indices = [all_features.index(name) for name in features]
    growth = GrowthState(
        settings.max_depth,
        settings.min_leaf_rows,
        settings.seed,
        (len(features), settings.max_bins),
        BRANCH_ROWS,
        trees=[np.array([(1, OPEN, 0, 0)], NODE)] * settings.trees,
        wanted=[[1]] * settings.trees,
        kinds=binned.kinds.among(feature_indices),
        columns=feature_indices,
    )
    return _finish_branches(
        binned.blocks, _split_large_nodes(binned.blocks, binned.partitions, growth)
    )


def _split_large_nodes(
    blocks: DataFrame, num_partitions: int, growth: GrowthState
) -> GrowthState:
    """Grow all trees by one level per pass over the blocks, until only small branches remain."""
    levels = []
    while any(growth.wanted):
        histograms = blocks.mapInArrow(growth.sum_blocks, PARCELS)
        if levels:
            parents = levels[-1].dropna(subset=["wanted"])
            histograms = histograms.union(
                parents.select("tree", F.lit(0), F.shiftright("wanted", 1), "content")
            )
        num_buckets = math.ceil(
            max(map(len, growth.wanted)) * num_partitions / _HISTOGRAMS_PER_GROUP
        )
        parent_id = F.when(F.col("part") < 1 << growth.depth, F.col("part")).otherwise(
            F.shiftright("part", 1)
        )
        bucketed = histograms.withColumn(
            "lane", F.pmod(F.hash(parent_id), F.lit(num_buckets))
        )
        groups = bucketed.repartition(
            _estimate_task_count(blocks, num_buckets * len(growth.trees)),
            "tree",
            "lane",
        ).groupBy("tree", "lane")
        levels.append(
            materialize(
                groups.applyInArrow(_as_group_function(growth.choose_splits), _SPLITS),
                "splits",
            )
        )
        splits = levels[-1].drop("content").collect()
        pending_nodes = [[] for _ in growth.trees]
        for split in splits:
            if split.wanted:
                pending_nodes[split.tree].append(split.wanted)
        growth = replace(
            growth,
            trees=_attach_subtrees(growth.trees, splits),
            wanted=pending_nodes,
            depth=growth.depth + 1,
        )
    release(*levels)
    return growth


def _finish_branches(blocks: DataFrame, growth: GrowthState) -> Sequence[np.ndarray]:
    num_groups = sum(
        int(growth.branch_groups(tree_id).max()) + 1
        for tree_id in range(len(growth.trees))
    )
    if not num_groups:
        return growth.trees
    shuffled = blocks.mapInArrow(growth.deal_rows, PARCELS).repartition(
        _estimate_task_count(blocks, num_groups), "tree", "part"
    )
    branches = shuffled.groupBy("tree", "part").applyInArrow(
        _as_group_function(growth.finish_branches), _BRANCHES
    )
    return _attach_subtrees(growth.trees, branches.collect())


def _as_group_function(
    method: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a bound method, since Spark counts ``self`` as a parameter and would also pass the grouping key."""
    return lambda group: method(group)


def _estimate_task_count(blocks: DataFrame, num_groups: int) -> int:
    """Derive the task count from the number of groups, since compressed size gives Spark a poor cost estimate."""
    cores = core_count(blocks.sparkSession)
    return cores * math.ceil(num_groups / (16 * cores))


def _attach_subtrees(
    trees: Sequence[np.ndarray], subtrees: Iterable[Row]
) -> list[np.ndarray]:
    tables_by_tree = [[nodes] for nodes in trees]
    for row in subtrees:
        if row.nodes:
            tables_by_tree[row.tree].append(np.frombuffer(row.nodes, NODE))
    return [updated(*tables) for tables in tables_by_tree]


def to_scoring_tree(
    nodes: np.ndarray, features: int, min_label: float, max_label: float
) -> dict:
    left, feature, cut = links(nodes)
    counts = nodes["total"].real
    split_nodes = np.flatnonzero(nodes["feature"] >= 0)
    # Clip so that rounding errors from subtracting sums cannot push a mean outside the label range.
    value = (nodes["total"].imag / np.maximum(counts, 1)).clip(min_label, max_label)
    child = left[split_nodes]
    split_gains = (
        counts[child]
        * counts[child + 1]
        / counts[split_nodes]
        * (value[child] - value[child + 1]) ** 2
    )
    gains = np.bincount(feature[split_nodes], split_gains, features).astype(float)
    tree_links = {
        "left": left.astype(np.int32),
        "feature": feature.astype(np.int16),
        "cut": cut,
    }
    return tree_links | {"value": value, "gains": gains}


def _index_thresholds(
    saved_trees: Sequence[dict], features: int
) -> tuple[list[np.ndarray], list[dict]]:
    """Return the distinct thresholds per feature, and the trees with each threshold replaced by its index."""
    trees = [
        tree | {"cut": np.full(len(tree["left"]), MAX_BINS - 1, np.uint8)}
        for tree in saved_trees
    ]
    thresholds = []
    split_values = [tree.pop("threshold") for tree in trees]
    for feature in range(features):
        nodes = [
            np.flatnonzero((tree["feature"] == feature) & (values < np.inf))
            for tree, values in zip(trees, split_values)
        ]
        thresholds.append(
            np.unique(
                np.concatenate(
                    [values[indices] for values, indices in zip(split_values, nodes)]
                )
            )
        )
        for tree, values, indices in zip(trees, split_values, nodes):
            tree["cut"][indices] = np.searchsorted(thresholds[-1], values[indices])
    return thresholds, trees
