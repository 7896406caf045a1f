"""Vectorised decision tree traversal for the rows of a single Spark task.

Input is column-major: ``columns`` holds one array per feature. A tree is encoded as ``Links``: each node's left child
index, split feature and threshold. The right child is stored directly after the left, and a leaf points to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Links = tuple[np.ndarray, np.ndarray, np.ndarray]

# The cost of bitset traversal doubles with each level; beyond this depth, per-row traversal is cheaper.
CROWN_LEVELS = 7


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be valid; bounds checking would double the runtime."""
    return values.take(indices, axis=0, mode="clip")


def descend(
    columns: np.ndarray,
    rows: np.ndarray,
    links: Links,
    steps: int,
    node_indices: np.ndarray,
) -> np.ndarray:
    """Return the node indices that ``rows`` reach after descending ``steps`` levels from ``node_indices``."""
    left, feature, threshold = links
    values = columns.ravel()
    feature_offsets = feature.astype(np.intp) * columns.shape[1]
    for _ in range(steps):
        flat_indices = take_unchecked(feature_offsets, node_indices)
        flat_indices += rows
        goes_right = take_unchecked(values, flat_indices) > take_unchecked(
            threshold, node_indices
        )
        node_indices = take_unchecked(left, node_indices)
        node_indices += goes_right
    return node_indices


class TreeTopLevels:
    """Bitset traversal of the top ``levels`` of a set of trees.

    The top levels share many splits, so each distinct split is evaluated once for all trees, with one bit per row.
    A row's path through these levels is encoded in one byte, which ``ends[tree]`` maps to the node index reached.
    """

    def __init__(self, trees: Sequence[Links], depth: int) -> None:
        self.levels = min(depth, CROWN_LEVELS)
        self.ends = []
        splits = [np.empty((0, 2))]
        for left, feature, threshold in trees:
            nodes = np.zeros(1, np.intp)
            for _ in range(self.levels):
                splits.append(np.column_stack([feature[nodes], threshold[nodes]]))
                nodes = np.concatenate(
                    [left[nodes], left[nodes] + (left[nodes] != nodes)], dtype=np.intp
                )
            self.ends.append(nodes)
        self._questions, split_indices = np.unique(
            np.concatenate(splits), axis=0, return_inverse=True
        )
        self._asked = split_indices.reshape(len(trees), (1 << self.levels) - 1)

    def answers(self, columns: np.ndarray) -> np.ndarray:
        """Return, for each distinct split, a bitset of the rows that go right."""
        features = self._questions[:, 0]
        thresholds = self._questions[:, 1:].astype(columns.dtype)
        return np.vstack(
            [
                np.packbits(column > thresholds[features == i], axis=1)
                for i, column in enumerate(columns)
            ]
        )

    def turns(self, tree: int, split_bitsets: np.ndarray, count: int) -> np.ndarray:
        """Return the path of each of ``count`` rows, encoded as one bit per level that is set if it goes right."""
        paths = np.zeros(count, np.uint8)
        node_bitsets = np.empty((1 << self.levels, split_bitsets.shape[1]), np.uint8)
        node_bitsets[0] = 255
        for width in (1 << level for level in range(self.levels)):
            left = node_bitsets[:width]
            right = node_bitsets[width : 2 * width]
            split_bitsets.take(
                self._asked[tree, width - 1 : 2 * width - 1],
                axis=0,
                out=right,
                mode="clip",
            )
            right &= left
            left ^= right
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=count) * np.uint8(
                width
            )
        return paths
