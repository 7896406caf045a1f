"""Spark task logic for ``BinnedForest``: build block histograms, choose splits and grow subtrees.

A node's children have the ids ``2 * id`` and ``2 * id + 1``. A *total* is a complex number with the row count
in its real part and the label sum in its imaginary part, so that one addition updates both.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.models.tree_paths import TreeTopLevels, Links, descend, take_unchecked

Batches = Iterator[pa.RecordBatch]

NODE = np.dtype([("id", "u4"), ("feature", "i2"), ("cut", "u1"), ("total", "c16")])
# Sentinel feature indices: LEAF if no split reduces the error, OPEN if the node has not been evaluated.
LEAF, OPEN = -1, -2
MAX_BINS = 256

_SLICE_ROWS = 1 << 15
_PIECE_CELLS = 1 << 14
_DEALT_ROWS = 1 << 18
# Flag bit added to the bootstrap weight of the first row in a run.
_STARTS_RUN = 128
# Shuffling one block's histogram for a node costs about as much as shuffling this many rows.
_ROWS_PER_HISTOGRAM = 500
# Lookup table from 16 random bits to a Poisson(1) bootstrap weight.
_COPIES = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class BinnedRows:
    """Binned rows in columnar layout. Consecutive rows with the same ``series`` value belong to one series."""

    series: np.ndarray
    bins: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class FeatureKinds:
    """Features grouped by how often they must be aggregated and shuffled, inferred from all training rows.

    ``steady`` features are constant within every series and are aggregated once per *run* (consecutive rows
    of a series in the same node). ``following`` features are derived from the first feature's bin through
    a lookup table. All other features are ``varying``.
    """

    steady: Sequence[int]
    following: Mapping[int, np.ndarray]
    varying: Sequence[int]

    @staticmethod
    def evidence(rows: BinnedRows, num_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each feature varies within a series, and its bin co-occurrence with the first feature."""
        same_series = rows.series[1:] == rows.series[:-1]
        offsets = rows.bins[0].astype(np.intp) * num_bins
        varies = [
            ((column[1:] != column[:-1]) & same_series).any() for column in rows.bins
        ]
        cooccurs = [
            np.bincount(offsets + column, minlength=num_bins * num_bins) > 0
            for column in rows.bins
        ]
        return np.array(varies), np.reshape(cooccurs, (-1, num_bins, num_bins))

    @classmethod
    def of(cls, evidence: Iterable[pa.Scalar]) -> FeatureKinds:
        varies = cooccurs = False
        for block_varies, block_cooccurs in map(_unpack, evidence):
            varies, cooccurs = varies | block_varies, cooccurs | block_cooccurs
        dynamic = np.flatnonzero(varies).tolist()
        derived = {
            i: cooccurs[i].argmax(axis=1).astype(np.uint8)
            for i in dynamic
            if i and cooccurs[i].sum(1).max() == 1
        }
        return cls(
            np.flatnonzero(~varies).tolist(),
            derived,
            [i for i in dynamic if i not in derived],
        )

    def among(self, columns: Sequence[int]) -> FeatureKinds:
        """Select the features in ``columns``, reindexed by position. ``columns`` must start with the first feature."""
        return FeatureKinds(
            [i for i, column in enumerate(columns) if column in self.steady],
            {
                i: self.following[column]
                for i, column in enumerate(columns)
                if column in self.following
            },
            [i for i, column in enumerate(columns) if column in self.varying],
        )

    def histograms(
        self, shape: tuple[int, ...], rows: BinnedRows, samples: Iterable[tuple]
    ) -> np.ndarray:
        """Build one histogram per slot from slices of ``(row indices, weights, slots)``."""
        sums = np.zeros(shape, complex)
        cells = [sums.reshape(-1)[feature * shape[2] :] for feature in range(shape[1])]

        def accumulate(
            features: Sequence[int],
            row_idx: np.ndarray,
            offsets: np.ndarray,
            totals: np.ndarray,
        ) -> None:
            for feature in features:
                np.add.at(
                    cells[feature],
                    offsets + take_unchecked(rows.bins[feature], row_idx),
                    totals,
                )

        for row_idx, weights, slots in samples:
            if len(valid := np.flatnonzero(slots >= 0)) < len(slots):
                row_idx, weights, slots = (
                    take_unchecked(row_idx, valid),
                    take_unchecked(weights, valid),
                    take_unchecked(slots, valid),
                )
            offsets, totals = slots * (shape[1] * shape[2]), np.empty(
                len(row_idx), complex
            )
            totals.real = weights
            totals.imag = totals.real * take_unchecked(rows.labels, row_idx)
            accumulate(self.varying, row_idx, offsets, totals)
            is_run_start = _detect_changes(
                take_unchecked(rows.series, row_idx)
            ) | _detect_changes(slots)
            run_starts = np.flatnonzero(is_run_start)
            run_totals = np.zeros(len(run_starts) + 1, complex)
            np.add.at(run_totals, is_run_start.astype(np.intp).cumsum(), totals)
            accumulate(
                self.steady,
                take_unchecked(row_idx, run_starts),
                take_unchecked(offsets, run_starts),
                run_totals[1:],
            )
        for feature, lookup in self.following.items():
            target_cells = (
                np.arange(0, sums.size, shape[1] * shape[2])[:, None] + lookup
            )
            np.add.at(cells[feature], target_cells.ravel(), sums[:, 0].flatten())
        return sums

    def records(self, rows: BinnedRows) -> tuple[np.ndarray, np.ndarray]:
        """Encode rows as per-series and per-row byte records for the shuffle.

        A row record holds the varying bins, the label (0 unless an integer from 1 to 255) and a weight placeholder.
        """
        byte_labels = np.nan_to_num(rows.labels).clip(0, 255).astype(np.uint8)
        per_row = np.column_stack(
            [
                *rows.bins[self.varying],
                byte_labels * (byte_labels == rows.labels),
                np.zeros_like(byte_labels),
            ]
        )
        return (
            rows.bins[self.steady]
            .compress(_detect_changes(rows.series), axis=1)
            .T.copy(),
            per_row,
        )

    def received(self, payloads: Iterable[pa.Scalar]) -> tuple[BinnedRows, np.ndarray]:
        """Decode shuffled records into rows and bootstrap weights, treating each run as a separate series."""
        per_run, per_row, float_labels = map(b"".join, zip(*map(_unpack, payloads)))
        *varying, byte_labels, flagged_weights = (
            np.frombuffer(per_row, np.uint8).reshape(-1, len(self.varying) + 2).T
        )
        run_ids = np.cumsum(flagged_weights >= _STARTS_RUN) - 1
        labels = byte_labels.astype(float)
        labels[byte_labels == 0] = np.frombuffer(float_labels)
        static = take_unchecked(
            np.frombuffer(per_run, np.uint8).reshape(run_ids[-1] + 1, len(self.steady)),
            run_ids,
        ).T
        columns = dict(zip([*self.varying, *self.steady], [*varying, *static]))
        columns |= {
            feature: take_unchecked(lookup, columns[0])
            for feature, lookup in self.following.items()
        }
        return BinnedRows(
            run_ids, np.array([columns[i] for i in range(len(columns))]), labels
        ), flagged_weights & (_STARTS_RUN - 1)


@dataclass(frozen=True)
class SparseHistograms:
    """Histograms of the nodes ``ids`` in a CSR-like layout, since most cells are empty deep in a tree.

    Consecutive ``bounds`` delimit a node's cells. For each cell, ``totals`` holds its total and ``places``
    its index in the flattened histogram.
    """

    ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, sums: np.ndarray) -> SparseHistograms:
        nonempty = np.flatnonzero(sums.real > 0)
        size = sums[0].size
        bounds = np.searchsorted(nonempty, np.arange(len(ids) + 1) * size)
        return cls(
            ids,
            bounds,
            (nonempty % size).astype(np.min_scalar_type(size)),
            take_unchecked(sums.ravel(), nonempty),
        )

    def children(self, ids: np.ndarray, sums: np.ndarray) -> SparseHistograms:
        """Return both child histograms for a subset of the nodes, given one child of each in parent order.

        The sibling's histogram is derived by subtraction from the parent's, so its rows are never aggregated.
        """
        counts = np.diff(self.bounds)
        cell_idx = self.places
        totals = self.totals
        if len(ids) < len(self.ids):
            is_parent = np.isin(self.ids, ids // 2)
            cell_mask = is_parent.repeat(counts)
            counts = counts[is_parent]
            cell_idx = cell_idx[cell_mask]
            totals = totals[cell_mask]
        child_totals = np.empty((2, len(cell_idx)), complex)
        sums.take(
            (np.arange(len(ids)) * sums[0].size).repeat(counts) + cell_idx,
            out=child_totals[0],
            mode="clip",
        )
        np.subtract(totals, child_totals[0], out=child_totals[1])
        nonempty = np.flatnonzero(child_totals.real > 0)
        bounds = np.searchsorted(nonempty, np.r_[0, counts, counts].cumsum())
        cell_idx = take_unchecked(np.tile(cell_idx, 2), nonempty)
        totals = take_unchecked(child_totals.ravel(), nonempty)
        return SparseHistograms(np.append(ids, ids ^ 1), bounds, cell_idx, totals)

    def pieces(self) -> Iterator[SparseHistograms]:
        """Yield chunks of nodes whose cells are small enough to stay in the CPU cache."""
        starts = np.flatnonzero(
            _detect_changes(self.bounds[:-1] // _PIECE_CELLS)
        ).tolist()
        for start, end in pairwise([*starts, len(self.ids)]):
            cells = slice(self.bounds[start], self.bounds[end])
            bounds = self.bounds[start : end + 1] - cells.start
            yield SparseHistograms(
                self.ids[start:end], bounds, self.places[cells], self.totals[cells]
            )

    def left_totals(self, num_bins: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the left total for a split after each cell (0 for a feature's last cell), and each node's total."""
        is_feature_start = _detect_changes(self.places // num_bins)
        is_feature_start[self.bounds[:-1]] = True
        starts = np.flatnonzero(is_feature_start)
        last_cells = np.append(starts[1:], len(self.places)) - 1
        increments = self.totals.copy()
        increments[last_cells], partial_sums = 0, np.zeros(len(starts), complex)
        # Add in the same order as the cumulative sum, so that it resets to exactly 0 after every feature.
        np.add.at(
            partial_sums,
            np.arange(len(starts)).repeat(last_cells + 1 - starts),
            increments,
        )
        increments[last_cells] = -partial_sums
        first_features = np.searchsorted(starts, self.bounds[:-1])
        return (
            increments.cumsum(),
            partial_sums[first_features] + self.totals[last_cells[first_features]],
        )


@dataclass(frozen=True)
class GrowthState:
    """Training state: the trees grown to ``depth`` and, in ``wanted``, each tree's nodes that need histograms.

    ``columns`` selects the block features to train on; all are used by default.
    """

    max_depth: int
    min_leaf_rows: int
    seed: int
    histogram_shape: tuple[int, int]
    branch_rows: int
    trees: Sequence[np.ndarray]
    wanted: Sequence[Sequence[int]]
    depth: int = 0
    kinds: FeatureKinds | None = None
    columns: list[int] | None = None

    def sum_blocks(self, batches: Batches) -> Batches:
        """Compute feature histograms for each block, tree and requested node."""
        top_levels = TreeTopLevels([links(nodes) for nodes in self.trees], self.depth)
        for block, keys, rows in read_blocks(batches, self.columns):
            split_bits = [
                top_levels.answers(rows.bins[:, chunk])
                for chunk in row_slices(len(keys))
            ]
            for tree, node_ids in enumerate(self.wanted):
                if node_ids:
                    slots = node_slots(self.trees[tree], node_ids)
                    yield from self.summed(
                        tree,
                        block,
                        rows,
                        self._sample(tree, keys, rows, top_levels, split_bits, slots),
                    )

    def choose_splits(self, shuffled: pa.Table) -> pa.Table:
        """Split a group of nodes in one tree, given their per-block histograms and their parents' histograms.

        Every output row but the last passes a histogram to the next level, with the child to aggregate there.
        """
        ids, slots = np.unique(shuffled["part"].to_numpy(), return_inverse=True)
        sums = np.zeros((len(ids), *self.histogram_shape), complex)
        payloads = list(shuffled["content"])
        for row in np.argsort(shuffled["block"].to_numpy()):
            _add_histogram(sums[slots[row]], payloads[row])
        if self.depth:
            level_start = np.searchsorted(ids, 1 << self.depth)
            siblings = (
                sums[np.searchsorted(ids, ids[level_start:] // 2)] - sums[level_start:]
            )
            ids = np.append(ids[level_start:], ids[level_start:] ^ 1)
            sums = np.concatenate([sums[level_start:], siblings])
        nodes, children = self._split(SparseHistograms.of(ids, sums))
        sizes = children["total"].real
        remaining_levels = self.max_depth - self.depth - 1
        histogram_cost = (
            len(shuffled["block"].unique()) * _ROWS_PER_HISTOGRAM
        ) << remaining_levels
        keep_distributed = (sizes.max(axis=1) > self.branch_rows) | (
            sizes.sum(axis=1) > histogram_cost
        )
        next_ids = _smaller_child_ids(
            children[keep_distributed & (remaining_levels > 0)]
        ).tolist()
        histogram_by_id = dict(zip(ids.tolist(), sums))
        parent_histograms = [
            _pack_histogram(histogram_by_id[child // 2]) for child in next_ids
        ]
        return pa.table(
            {
                "tree": shuffled["tree"].take([0] * (len(next_ids) + 1)),
                "wanted": pa.array([*next_ids, None], pa.int64()),
                "content": pa.array([*parent_histograms, None], pa.binary()),
                "nodes": [
                    *[None] * len(next_ids),
                    np.append(nodes, children).tobytes(),
                ],
            }
        )

    def branch_groups(self, tree: int) -> np.ndarray:
        """Assign each splittable node to a subtree group; all other nodes get -1."""
        nodes = self.trees[tree]
        splittable = self._may_split(nodes)
        cumulative_rows = np.cumsum(nodes["total"].real * splittable)
        return np.where(
            splittable, cumulative_rows // (self.branch_rows / 4), -1
        ).astype(np.int32)

    def deal_rows(self, batches: Batches) -> Batches:
        """Partition each block's sampled rows by tree and subtree group."""
        top_levels = TreeTopLevels([links(nodes) for nodes in self.trees], self.depth)
        for block, keys, rows in read_blocks(batches, self.columns):
            split_bits = [
                top_levels.answers(rows.bins[:, chunk])
                for chunk in row_slices(len(keys))
            ]
            series_records, row_records = self.kinds.records(rows)
            for tree in range(len(self.trees)):
                node_groups = self.branch_groups(tree)
                if node_groups.max() < 0:
                    continue
                slots = np.where(node_groups >= 0, np.arange(len(node_groups)), -1)
                row_idx, weights, node_idx = map(
                    np.concatenate,
                    zip(*self._sample(tree, keys, rows, top_levels, split_bits, slots)),
                )
                series = take_unchecked(rows.series, row_idx)
                per_row = take_unchecked(row_records, row_idx)
                is_run_start = _detect_changes(series) | _detect_changes(node_idx)
                per_row[:, -1] = weights + is_run_start * np.uint8(_STARTS_RUN)
                run_starts = np.flatnonzero(is_run_start)
                float_idx = np.flatnonzero(per_row[:, -2] == 0)
                per_run = take_unchecked(
                    series_records, take_unchecked(series, run_starts)
                )
                float_labels = rows.labels[row_idx[float_idx]]
                num_groups = int(node_groups.max()) + 2
                groups = take_unchecked(
                    (node_groups + 1).astype(np.min_scalar_type(num_groups)), node_idx
                )
                outputs = (
                    (per_run, take_unchecked(groups, run_starts)),
                    (per_row, groups),
                    (float_labels, take_unchecked(groups, float_idx)),
                )
                _, *payloads = zip(
                    *(
                        _serialize_by_group(records, group_ids, num_groups)
                        for records, group_ids in outputs
                    )
                )
                if nonempty := [
                    group for group, payload in enumerate(payloads) if any(payload)
                ]:
                    yield _to_record_batch(
                        tree,
                        block,
                        nonempty,
                        [_pack(payloads[group]) for group in nonempty],
                    )

    def finish_branches(self, shuffled: pa.Table) -> pa.Table:
        """Grow one group of subtrees to full depth from all their rows."""
        rows, weights = self.kinds.received(shuffled.sort_by("block")["content"])
        top_nodes = self.trees[shuffled["tree"][0].as_py()]
        run_starts = np.flatnonzero(_detect_changes(rows.series))
        node_idx = descend(
            rows.bins,
            run_starts,
            links(top_nodes),
            self.depth,
            np.zeros_like(run_starts),
        )
        has_rows = np.bincount(node_idx, minlength=len(top_nodes)) > 0
        ids, node_idx = top_nodes["id"][has_rows], take_unchecked(
            take_unchecked(np.cumsum(has_rows) - 1, node_idx), rows.series
        )
        row_idx, new_nodes = np.arange(len(weights)), []

        def build_histograms(count: int, slots: np.ndarray) -> np.ndarray:
            samples = (
                (row_idx[chunk], weights[chunk], take_unchecked(slots, node_idx[chunk]))
                for chunk in row_slices(len(weights))
            )
            return self.kinds.histograms((count, *self.histogram_shape), rows, samples)

        # ``node_idx`` holds the index of each row's node in ``level``, or ``len(level)`` once it has reached a leaf.
        level = ids
        histograms = SparseHistograms.of(
            ids, build_histograms(len(ids), np.arange(len(ids)))
        )
        while True:
            nodes, children = self._split(histograms)
            new_nodes += [nodes, children.ravel()]
            next_ids = _smaller_child_ids(
                children[self._may_split(children).any(axis=1)]
            )
            if not len(next_ids):
                return pa.table(
                    {
                        "tree": shuffled["tree"][:1],
                        "nodes": [updated(*new_nodes).tobytes()],
                    }
                )
            next_level = updated(children.ravel())
            node_idx, level = (
                descend(
                    rows.bins,
                    row_idx,
                    _build_level_links(level, nodes, next_level),
                    1,
                    node_idx,
                ),
                next_level["id"],
            )
            histograms = histograms.children(
                next_ids,
                build_histograms(
                    len(next_ids), np.append(node_slots(next_level, next_ids), -1)
                ),
            )

    def summed(
        self, tree: int, block: int, rows: BinnedRows, samples: Iterable[tuple]
    ) -> Batches:
        """Yield a block's histograms for a tree's requested nodes, from slices of ``(row indices, weights, slots)``."""
        node_ids = self.wanted[tree]
        sums = self.kinds.histograms(
            (len(node_ids), *self.histogram_shape), rows, samples
        )
        if len(nonempty := np.flatnonzero(sums[:, 0].any(axis=1))):
            yield _to_record_batch(
                tree,
                block,
                np.take(node_ids, nonempty),
                [_pack_histogram(sums[slot]) for slot in nonempty],
            )

    def _sample(
        self,
        tree: int,
        keys: np.ndarray,
        rows: BinnedRows,
        top_levels: TreeTopLevels,
        split_bits: Sequence[np.ndarray],
        slots: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield slices of a tree's bootstrap sample: row indices, weights and the ``slots`` of the nodes reached.

        Rows are skipped when the tree's top levels show that they cannot reach a node with a slot.
        """
        tree_links = links(self.trees[tree])
        end_nodes = top_levels.ends[tree]
        steps = self.depth - top_levels.levels
        reaches_slot = slots >= 0
        is_split = self.trees[tree]["feature"] >= 0
        for _ in range(steps):
            reaches_slot |= (
                reaches_slot[tree_links[0]] | reaches_slot[tree_links[0] + is_split]
            )
        paths = np.concatenate(
            [top_levels.turns(tree, bits, 8 * bits.shape[1]) for bits in split_bits]
        )[: len(keys)]
        for row_idx, weights, sampled_paths in self._bootstrap(
            tree, keys, paths, reaches_slot[end_nodes]
        ):
            yield row_idx, weights, take_unchecked(
                slots,
                descend(
                    rows.bins,
                    row_idx,
                    tree_links,
                    steps,
                    take_unchecked(end_nodes, sampled_paths),
                ),
            )

    def _bootstrap(
        self,
        tree: int,
        keys: np.ndarray,
        paths: np.ndarray,
        path_mask: np.ndarray | None = None,
    ) -> Iterator[tuple]:
        """Yield a tree's bootstrap sample as slices of ``(row indices, weights, paths)``, filtered by ``path_mask``."""
        salt, multiplier = np.random.SeedSequence(
            [self.seed % (1 << 64), tree]
        ).generate_state(2, np.uint64)
        min_sampled_hash = np.uint64(int(np.searchsorted(_COPIES, np.uint8(1))) << 48)
        for chunk in row_slices(len(keys)):
            hashes = keys[chunk] ^ salt
            hashes *= multiplier | np.uint64(1)
            sampled = hashes >= min_sampled_hash
            if path_mask is not None and not path_mask.all():
                sampled &= take_unchecked(path_mask, paths[chunk])
            sampled = np.flatnonzero(sampled)
            weights = take_unchecked(
                _COPIES,
                (take_unchecked(hashes, sampled) >> np.uint64(48)).view(np.int64),
            )
            yield sampled + chunk.start, weights, take_unchecked(paths[chunk], sampled)

    def _may_split(self, nodes: np.ndarray) -> np.ndarray:
        has_enough_rows = nodes["total"].real >= 2 * self.min_leaf_rows
        return (
            (nodes["feature"] == OPEN)
            & (nodes["id"] < 1 << self.max_depth)
            & has_enough_rows
        )

    def _split(self, histograms: SparseHistograms) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes with the splits that most reduce the squared error, and their pairs of children."""
        has_gain, cell_idx, left, total = map(
            np.concatenate, zip(*map(self._best_cuts, histograms.pieces()))
        )
        nodes = np.zeros(len(total), NODE)
        children = np.zeros((len(total), 2), NODE)
        nodes["id"], children["id"], children["feature"] = (
            histograms.ids,
            2 * histograms.ids[:, None] + [0, 1],
            OPEN,
        )
        feature, nodes["cut"] = np.divmod(
            cell_idx.astype(np.intp), self.histogram_shape[1]
        )
        nodes["feature"], nodes["total"] = np.where(has_gain, feature, LEAF), total
        children["total"] = np.column_stack([left, total - left])
        return nodes, children[has_gain]

    def _best_cuts(self, histograms: SparseHistograms) -> tuple[np.ndarray, ...]:
        """Find each node's best split and return ``(has gain, cell index, left total, node total)`` arrays."""
        (left, total), starts = (
            histograms.left_totals(self.histogram_shape[1]),
            histograms.bounds[:-1],
        )
        left_rows = left.real.copy()
        counts = np.diff(histograms.bounds)
        right_rows = total.real.repeat(counts) - left_rows
        residual = left.imag - left_rows * (total.imag / total.real).repeat(counts)
        gains = (
            residual
            * residual
            / np.maximum(left_rows * right_rows, 1)
            * (np.minimum(left_rows, right_rows) >= self.min_leaf_rows)
        )
        max_gain_idx = np.flatnonzero(
            ~(gains < np.maximum.reduceat(gains, starts).repeat(counts))
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, starts)]
        # A residual that is negligible relative to the label sum is floating-point error among equal labels.
        has_gain = (gains[best] > 0) & (
            np.abs(residual[best]) > 1e-10 * np.abs(left[best].imag)
        )
        return has_gain, histograms.places[best], left[best], total


def bin_rows(
    batches: Batches, thresholds: Sequence[np.ndarray], blocks: int
) -> Batches:
    """Bin rows of series, key, label and features, and partition them into blocks by series.

    A feature's bin is the number of thresholds below its value.
    """

    def partition_by_block(buffer: list[np.ndarray]) -> pa.RecordBatch:
        records = np.concatenate(buffer).view(row_dtype)
        payloads = _serialize_by_group(
            records,
            (records["series"] % blocks).astype(np.min_scalar_type(blocks)),
            blocks,
        )
        nonempty = [block for block, payload in enumerate(payloads) if payload]
        return pa.record_batch(
            {
                "block": np.int32(nonempty),
                "content": [_pack(payloads[block]) for block in nonempty],
            }
        )

    row_dtype, buffer = _binned_row_dtype(len(thresholds)), []
    for batch in filter(len, batches):
        records = np.empty(len(batch), row_dtype)
        for name in row_dtype.names[:3]:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        for feature, (bin_edges, column) in enumerate(
            zip(thresholds, batch.columns[3:])
        ):
            records["bins"][:, feature] = np.searchsorted(bin_edges, column.to_numpy())
        buffer.append(records.view(np.uint8))
        if sum(map(len, buffer)) >= _DEALT_ROWS * row_dtype.itemsize:
            yield partition_by_block(buffer)
            buffer = []
    if buffer:
        yield partition_by_block(buffer)


def iter_binned_slices(
    batches: Iterable[pa.Array], thresholds: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Bin feature vectors into one byte per feature and row, preserving order. NaN maps to bin 0.

    Small batches are coalesced, so that a tree scores many rows once it is in the CPU cache.
    """
    buffer = []
    for batch in filter(len, batches):
        columns = batch.flatten().to_numpy().reshape(len(batch), -1).T.copy()
        threshold_masks = (
            column > bin_edges[:, None]
            for column, bin_edges in zip(columns, thresholds)
        )
        buffer.append(
            np.array(
                [
                    mask.view(np.uint8).sum(axis=0, dtype=np.uint8)
                    for mask in threshold_masks
                ]
            )
        )
        if sum(bins.shape[1] for bins in buffer) + len(batch) > _SLICE_ROWS:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def as_block(batches: Batches, histogram_shape: tuple[int, int]) -> Batches:
    """Pack a partition's binned rows into one compressed row, sorted by series, first feature and key."""
    num_features, num_bins = histogram_shape
    if raw_bytes := b"".join(
        _unpack(content) for batch in batches for content in batch["content"]
    ):
        records = np.frombuffer(raw_bytes, _binned_row_dtype(num_features))
        records = records.take(
            np.lexsort([records["key"], records["bins"][:, 0], records["series"]])
        )
        keys = records["key"].astype(np.uint64)
        is_series_start = _detect_changes(records["series"])
        rows = BinnedRows(
            records["series"], records["bins"].T.copy(), records["label"].copy()
        )
        content = (keys, is_series_start, rows.bins, rows.labels)
        feature_stats = FeatureKinds.evidence(rows, num_bins)
        yield pa.record_batch(
            {
                "block": records["key"][:1],
                "content": [_pack(content)],
                "evidence": [_pack(feature_stats)],
            }
        )


def updated(*tables: np.ndarray) -> np.ndarray:
    """Merge node tables, sorting by id and keeping the last record for each id."""
    nodes = np.concatenate(tables)[::-1]
    return nodes[np.unique(nodes["id"], return_index=True)[1]]


def links(nodes: np.ndarray) -> Links:
    """Return each node's left child index, split feature and split bin. A leaf points to itself."""
    is_leaf = nodes["feature"] < 0
    left = np.where(
        is_leaf, np.arange(len(nodes)), np.searchsorted(nodes["id"], 2 * nodes["id"])
    )
    return (
        left,
        nodes["feature"].clip(min=0).astype(np.intp),
        np.where(is_leaf, np.uint8(MAX_BINS - 1), nodes["cut"]),
    )


def _build_level_links(
    level: np.ndarray, nodes: np.ndarray, next_level: np.ndarray
) -> Links:
    """Link the split ``nodes`` in a ``level`` of ids to their children; all others point to ``len(next_level)``."""
    split_nodes = nodes[nodes["feature"] >= 0]
    count = len(level) + 1
    left = np.full(count, len(next_level))
    feature = np.zeros(count, np.intp)
    split_bin = np.full(count, MAX_BINS - 1, np.uint8)
    idx = np.searchsorted(level, split_nodes["id"])
    left[idx], feature[idx], split_bin[idx] = (
        np.searchsorted(next_level["id"], 2 * split_nodes["id"]),
        split_nodes["feature"],
        split_nodes["cut"],
    )
    return left, feature, split_bin


def _binned_row_dtype(features: int) -> np.dtype:
    return np.dtype(
        [("series", "i8"), ("key", "i8"), ("label", "f8"), ("bins", "u1", (features,))]
    )


def _detect_changes(values: np.ndarray) -> np.ndarray:
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes


def _serialize_by_group(
    records: np.ndarray, groups: np.ndarray, count: int
) -> list[bytes]:
    """Serialize each group's records to bytes, preserving their order."""
    order = np.argsort(groups, kind="stable")
    starts = np.searchsorted(
        take_unchecked(groups, order), np.arange(count, dtype=groups.dtype)
    )
    records = take_unchecked(records, order)
    return [
        records[start:end].tobytes()
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]


def row_slices(count: int) -> list[slice]:
    return [slice(start, start + _SLICE_ROWS) for start in range(0, count, _SLICE_ROWS)]


def node_slots(nodes: np.ndarray, wanted: Sequence[int]) -> np.ndarray:
    slots = np.full(len(nodes), -1)
    slots[np.searchsorted(nodes["id"], wanted)] = np.arange(len(wanted))
    return slots


def _smaller_child_ids(children: np.ndarray) -> np.ndarray:
    return children["id"][:, 0] + children["total"].real.argmin(axis=1)


def read_blocks(
    batches: Batches, columns: list[int] | None = None
) -> Iterator[tuple[int, np.ndarray, BinnedRows]]:
    for batch in batches:
        for block, (keys, is_series_start, bins, labels) in zip(
            batch["block"].to_pylist(), map(_unpack, batch["content"])
        ):
            bins = bins[columns] if columns else bins
            yield block, keys, BinnedRows(
                np.cumsum(is_series_start, dtype=np.int32) - 1, bins, labels
            )


def _to_record_batch(
    tree: int, block: int, parts: Sequence[int], payloads: list[bytes]
) -> pa.RecordBatch:
    count = len(payloads)
    return pa.record_batch(
        {
            "tree": [tree] * count,
            "block": [block] * count,
            "part": np.array(parts, np.int64),
            "content": payloads,
        }
    )


def _pack_histogram(sums: np.ndarray) -> bytes:
    """Serialize a histogram as the totals of its non-empty cells and a bitmap of their positions."""
    nonempty = sums.real > 0
    return _pack((sums[nonempty].tobytes(), np.packbits(nonempty).tobytes()))


def _add_histogram(sums: np.ndarray, content: pa.Scalar) -> None:
    totals, bitmap = _unpack(content)
    nonempty = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
    np.add.at(sums.reshape(-1), nonempty, np.frombuffer(totals, complex))


def _pack(arrays: object) -> bytes:
    pickled = pickle.dumps(arrays, protocol=5)
    return len(pickled).to_bytes(8, "little") + pa.compress(
        pickled, "zstd", asbytes=True
    )


def _unpack(content: pa.Scalar):
    packed = content.as_buffer()
    return pickle.loads(
        pa.decompress(
            packed[8:], int.from_bytes(packed[:8].to_pybytes(), "little"), "zstd"
        )
    )
