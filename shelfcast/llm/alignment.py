"""Batched local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
# Penalty for a word substitution, insertion or deletion.
EDIT_PENALTY = 1
_CELLS_PER_ROW = 1 << 17


class Spans(NamedTuple):
    """Variable-length sequences stored as ``words[start:end]`` slices of one flat array."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def padded(self, indices: np.ndarray, pad_value: int) -> np.ndarray:
        starts = self.starts[indices, None]
        ends = self.ends[indices, None]
        positions = starts + np.arange((ends - starts).max())
        return np.where(
            positions < ends, self.words.take(positions, mode="clip"), pad_value
        )


def align(items: Spans, passages: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return each item-passage pair's best alignment score and exclusive end offset in ``passages.words``.

    Pairs are batched by passage length, and only one row of each scoring matrix is kept in memory.
    """
    scores, ends = np.zeros((2, len(items.starts)), np.int64)
    length_buckets = np.frexp(passages.ends - passages.starts)[1]
    for bucket in np.unique(length_buckets).tolist():
        indices = np.flatnonzero(length_buckets == bucket)
        batch_size = max(_CELLS_PER_ROW >> bucket, 1)
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            best_scores = _best_scores_by_end(
                items.padded(batch, 0), passages.padded(batch, 1)
            )
            scores[batch], ends[batch] = best_scores.max(axis=1), passages.starts[
                batch
            ] + best_scores.argmax(axis=1)
    return scores, ends


def max_subarray_sums(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the maximum subarray sum of ``values`` per group. ``group_ids`` must be sorted ascending."""
    # Offset each group's prefix sums below all earlier ones, so one running minimum works for all groups.
    prefix_sums = np.cumsum(values) - group_ids * np.abs(values).sum()
    subarray_sums = prefix_sums - np.minimum.accumulate(prefix_sums - values)
    return np.maximum.reduceat(
        subarray_sums, np.flatnonzero(np.diff(group_ids, prepend=-1))
    )


def _best_scores_by_end(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best_scores = row.copy()
    gap_penalties = EDIT_PENALTY * np.arange(row.shape[1], dtype=np.int32)
    for word in items.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], np.int32(MATCH_SCORE), np.int32(-EDIT_PENALTY)
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] - EDIT_PENALTY), 0)
        # The gap penalty is linear, so a running maximum evaluates all gap lengths in one pass.
        row = np.maximum.accumulate(row + gap_penalties, axis=1) - gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return best_scores
