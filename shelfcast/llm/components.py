"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tasks import Batches, Columns, map_batches
from shelfcast.operators.joins import join_lookup
from shelfcast.workspace import materialize, release

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected ``node, root`` edges.

    The minimum node has no row of its own. Each iteration first contracts edges within each partition,
    which eliminates most iterations. Results are materialized per iteration, so losing an executor
    reruns only that executor's tasks.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
            )
            if buffer.shape[1] >= links_per_task:
                yield dict(zip(("node", "root"), contract_local_edges(*buffer)))
                buffer = buffer[:, :0]
        yield dict(zip(("node", "root"), contract_local_edges(*buffer)))

    edges = materialize(edges, "links")
    while True:
        num_partitions = max(math.ceil(edges.count() / links_per_task), 1)
        stars = materialize(
            map_batches(
                edges.coalesce(num_partitions), contract_partition, EDGE_SCHEMA
            ),
            "stars",
        )
        release(edges)
        if _are_disjoint(stars):
            return stars
        edges = materialize(_apply_small_star(_apply_large_star(stars)), "links")
        release(stars)


def contract_local_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the ``(src, dst)`` edges to at most one outgoing edge per node, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _are_disjoint(stars: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    endpoints = stars.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).count() == 0


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return (
        join_lookup(edges, min_roots, ["root"])
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_lookup(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        "inner",
    )
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        src_node.alias("node"), F.col("least").alias("root")
    ).distinct()
