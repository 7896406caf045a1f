"""A BK-tree over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.tasks import sizes_to_offsets, expand_ranges

# Entry d is a bitmask covering distances 1 to d.
_DISTANCE_MASKS = np.array([(1 << distance) - 1 for distance in range(65)], np.uint64)


@dataclass(frozen=True)
class BKTree:
    """Distinct fingerprints in breadth-first order, each with a bitmask of its child keys.

    A child's key is the Hamming distance from its parent to every fingerprint in the child's
    subtree. Bit ``d - 1`` of ``edges`` is set if a child with key d exists. Children are stored in
    key order, so a popcount gives their offsets.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> BKTree:
        """Build the tree breadth-first, one level per iteration."""
        values = np.empty_like(fingerprints)
        edges = np.zeros_like(fingerprints)
        values[0], size = fingerprints[0], 1
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        while len(pending):
            branches = parents * 64 + np.bitwise_count(pending ^ values[parents]) - 1
            branches, first_indices, branch_indices = np.unique(
                branches, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(
                edges, branches // 64, np.uint64(1) << (branches % 64).astype(np.uint64)
            )
            values[size : size + len(branches)] = pending[first_indices]
            pending = np.delete(pending, first_indices)
            parents = np.delete(size + branch_indices, first_indices)
            size += len(branches)
        return cls(values, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> BKTree:
        return cls(*np.frombuffer(data, "<u8").reshape(2, -1))

    def to_bytes(self) -> bytes:
        return np.stack([self.values, self.edges]).astype("<u8").tobytes()

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, indexed fingerprint) pairs with a Hamming distance of at most ``radius``.

        By the triangle inequality, a query at distance d from a node can only match in the
        subtrees with keys from ``d - radius`` to ``d + radius``.
        """
        first_child = 1 + sizes_to_offsets(np.bitwise_count(self.edges))
        nodes = np.zeros(len(queries), np.int64)
        matched_queries = [queries[:0]]
        matched_values = [queries[:0]]
        while len(queries):
            distances = np.bitwise_count(queries ^ self.values[nodes]).astype(np.int64)
            within_radius = distances <= radius
            matched_queries.append(queries[within_radius])
            matched_values.append(self.values[nodes[within_radius]])
            edges = self.edges[nodes]
            offsets = first_child[nodes]
            starts = offsets + np.bitwise_count(
                edges & _DISTANCE_MASKS.take(distances - radius - 1, mode="clip")
            )
            ends = offsets + np.bitwise_count(
                edges & _DISTANCE_MASKS.take(distances + radius, mode="clip")
            )
            query_indices, nodes = expand_ranges(starts, ends)
            queries = queries[query_indices]
        return np.concatenate(matched_queries), np.concatenate(matched_values)
