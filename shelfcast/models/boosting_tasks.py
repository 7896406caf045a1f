"""Executor-side code for boosting on large inputs: aggregate the residuals of earlier trees into histograms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from shelfcast.models.tree_paths import TreeTopLevels, Links, take_unchecked
from shelfcast.models.tree_tasks import (
    Batches,
    GrowthState,
    links,
    node_slots,
    read_blocks,
    row_slices,
)


def sum_residuals(
    batches: Batches, growth: GrowthState, earlier: Sequence[tuple[Links, np.ndarray]]
) -> Batches:
    """Yield a residual histogram per block and pending node of the current tree, giving every row weight 1.

    ``earlier`` holds each previous tree's links and weighted node values. Every tree must fit in ``TreeTopLevels``.
    """
    (nodes,), (pending_nodes,) = growth.trees, growth.wanted
    top_levels = TreeTopLevels(
        [*(tree_links for tree_links, _ in earlier), links(nodes)], growth.max_depth
    )
    leaf_values = [
        values[leaves] for (_, values), leaves in zip(earlier, top_levels.ends)
    ]
    slots = node_slots(nodes, pending_nodes)[top_levels.ends[-1]]
    for block, _, rows in read_blocks(batches):
        residuals, assignments = rows.labels.copy(), []
        for chunk in row_slices(len(residuals)):
            decisions = top_levels.answers(rows.bins[:, chunk])
            row_count = len(residuals[chunk])
            for tree_id, values in enumerate(leaf_values):
                residuals[chunk] -= take_unchecked(
                    values, top_levels.turns(tree_id, decisions, row_count)
                )
            row_slots = take_unchecked(
                slots, top_levels.turns(len(leaf_values), decisions, row_count)
            )
            active = np.flatnonzero(row_slots >= 0)
            assignments.append(
                (
                    active + chunk.start,
                    np.ones(len(active), np.uint8),
                    take_unchecked(row_slots, active),
                )
            )
        yield from growth.summed(0, block, replace(rows, labels=residuals), assignments)
