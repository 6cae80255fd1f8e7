"""Histogram-based tree growing: per-block histogram aggregation and split finding.

Each sampled row has two integer statistics, ``signal`` and ``size``. For a random forest, they are
its bootstrap count times its label, and its bootstrap count. For boosting, they are its fixed-point
gradient and Hessian. Integer sums are exact, so the trees do not depend on how rows are partitioned
into blocks.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortlens.models.trees import Trees, gather

NUM_BINS = 32
# A block's signal and size sums each stay below this limit, so both pack exactly into one double.
SUM_LIMIT = 2.0**26

_CUMSUM_MATRIX = np.triu(np.ones((NUM_BINS, NUM_BINS)))
_MAX_CELLS_PER_CHUNK = 15_000
_MAX_JOINT_BINS = 4096


@dataclass(frozen=True)
class SplitCriterion:
    """Split criterion that maximises the sum of signal**2 / mass over the child nodes.

    With mass = size + tilt * signal + shrink, this is the class-weighted Gini gain for a forest
    and the regularised second-order gain for boosting. The ``*_unit`` fields are scale factors that
    convert the integer sums to real values.
    """

    max_depth: int
    min_size: float
    tilt: float = 0.0
    shrink: float = 1e-9
    min_gain: float = 1e-6
    value_unit: float = 1.0
    mass_unit: float = 1.0
    gain_unit: float = 1.0
    stops_when_pure: bool = False

    def mass(self, signal: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (
            size + self.shrink + self.tilt * signal if self.tilt else size + self.shrink
        )

    def merit(self, signal: np.ndarray, size: np.ndarray) -> np.ndarray:
        return signal * signal / self.mass(signal, size)

    def can_split(self, signal: np.ndarray, size: np.ndarray) -> np.ndarray:
        size_ok = size >= 2 * self.min_size
        return (
            size_ok & (signal > 0) & (signal < size)
            if self.stops_when_pure
            else size_ok
        )


class Splits(NamedTuple):
    """The best split for each active node. ``sums`` has axes (signal/size, node, left/right)."""

    input_nos: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    sums: np.ndarray

    def to_matrix(self) -> np.ndarray:
        """Serialise the splits to a matrix with one row per node."""
        return np.column_stack([self.input_nos, self.cuts, self.gains, *self.sums])

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> Splits:
        sums = np.stack([matrix[:, 3:5], matrix[:, 5:]])
        return cls(*matrix[:, :2].T.astype(np.intp), matrix[:, 2], sums)


class LevelRouting(NamedTuple):
    """Row routing for one tree level. ``slots`` is each child's active-node index, or -1."""

    input_nos: np.ndarray
    cuts: np.ndarray
    slots: np.ndarray


class Histogram(NamedTuple):
    """Sparse histogram over (active node, candidate feature, bin), cumulative across bins."""

    cells: np.ndarray
    signal: np.ndarray
    size: np.ndarray

    @classmethod
    def of_block(cls, packed: np.ndarray) -> Histogram:
        """Build a histogram from one block's packed ``TreeSample.sums``."""
        cells = np.flatnonzero(packed != 0)
        return cls(
            cells,
            *unpack_sums((packed.reshape(-1, NUM_BINS) @ _CUMSUM_MATRIX).take(cells)),
        )

    @classmethod
    def of_blocks(cls, sums: np.ndarray) -> Histogram:
        """Build a histogram from unpacked ``TreeSample.sums`` aggregated across blocks."""
        cells = np.flatnonzero(sums.any(axis=0))
        return cls(cells, *(stat.cumsum(axis=-1).take(cells) for stat in sums))


def unpack_sums(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack packed sums into signal and size arrays."""
    signal = np.floor(packed / SUM_LIMIT)
    return signal, packed - signal * SUM_LIMIT


class TreeSample:
    """One block's sampled rows for a group of trees, with each row's current active node."""

    def __init__(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        signal: np.ndarray,
        size: np.ndarray,
    ):
        self.bins = bins
        self.rows = rows
        self.nodes = nodes
        self.amounts = signal * SUM_LIMIT + size

    def at(self, nodes: np.ndarray) -> TreeSample:
        """Return the subset of rows at the given nodes, reindexing the nodes from 0."""
        slots = np.full(nodes.max(initial=0) + 2, -1)
        slots[nodes] = np.arange(len(nodes))
        subset = copy.copy(self)
        subset._keep(slots.take(self.nodes, mode="clip"))
        return subset

    def descend(self, routing: LevelRouting) -> None:
        self._keep(routing.slots.take(self._children(routing)))

    def sums(self, candidates: np.ndarray) -> np.ndarray:
        """Return packed signal and size sums per active node, candidate feature and bin."""
        sums = np.empty((*candidates.shape, NUM_BINS))
        node_offsets = self.nodes * NUM_BINS
        for i, bins in enumerate(self._bins_of(candidates.T)):
            bin_sums = np.bincount(
                node_offsets + bins, self.amounts, len(candidates) * NUM_BINS
            )
            sums[:, i] = bin_sums.reshape(-1, NUM_BINS)
        return sums

    def _children(self, routing: LevelRouting) -> np.ndarray:
        (bins,) = self._bins_of(routing.input_nos[None])
        return 2 * self.nodes + (bins > gather(routing.cuts, self.nodes))

    def _bins_of(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """For each node-to-feature mapping, yield every row's bin for its node's feature."""
        is_column_major = self.bins.flags.f_contiguous
        bin_matrix = self.bins.T if is_column_major else self.bins
        row_offsets = self.rows if is_column_major else self.rows * bin_matrix.shape[1]
        for feature_offsets in (
            features * bin_matrix.shape[1] if is_column_major else features
        ):
            flat_indices = gather(feature_offsets, self.nodes)
            flat_indices += row_offsets
            yield gather(bin_matrix, flat_indices)

    def _keep(self, nodes: np.ndarray) -> None:
        self.rows, self.nodes, self.amounts = self._placed(nodes)

    def _placed(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active = np.flatnonzero(slots >= 0)
        return (
            gather(self.rows, active),
            gather(slots, active),
            gather(self.amounts, active),
        )


class SharedFeatureSample(TreeSample):
    """A sample for trees whose nodes all share the same candidate features.

    Uses histogram subtraction: once a level's sums are known, only the smaller child is aggregated,
    and the larger child's sums are the parent's minus its sibling's.
    """

    _cells = _sums = None

    def descend(self, routing: LevelRouting) -> None:
        children = self._children(routing)
        if self._sums is not None:
            sibling_slots = routing.slots.reshape(-1, 2)
            parents = np.flatnonzero(sibling_slots.max(axis=1) >= 0)
            row_counts = np.bincount(children, minlength=sibling_slots.size).reshape(
                -1, 2
            )
            smaller_children = 2 * parents + row_counts[parents].argmin(axis=1)
            smaller_slots = np.full(sibling_slots.size, -1)
            smaller_slots[smaller_children] = np.arange(len(parents))
            smaller_sums = self._sum_rows(
                *self._placed(smaller_slots.take(children)), len(parents)
            )
            # Inactive children have slot -1, so they are written to a trailing scratch row.
            sums = np.empty((routing.slots.max() + 2, smaller_sums.shape[1]))
            sums[routing.slots[smaller_children]] = smaller_sums
            sums[routing.slots[smaller_children ^ 1]] = (
                self._sums[parents] - smaller_sums
            )
            self._sums = sums[:-1]
        self._keep(routing.slots.take(children))

    def sums(self, candidates: np.ndarray) -> np.ndarray:
        if self._sums is None:
            offsets = np.arange(0, candidates.shape[1] * NUM_BINS, NUM_BINS, np.int32)
            self._cells = self.bins.take(candidates[0], axis=1) + offsets
            self._sums = self._sum_rows(
                self.rows, self.nodes, self.amounts, len(candidates)
            )
        return self._sums.reshape(*candidates.shape, NUM_BINS)

    def _sum_rows(
        self, rows: np.ndarray, nodes: np.ndarray, packed: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        num_features = self._cells.shape[1]
        sums = np.zeros((num_nodes, num_features * NUM_BINS))
        chunk_size = max(_MAX_CELLS_PER_CHUNK // num_features, NUM_BINS)
        order = np.argsort(nodes.astype(np.int16), kind="stable")
        for start in range(0, len(rows), chunk_size):
            chunk = order[start : start + chunk_size]
            min_node = nodes[chunk[0]]
            max_node = nodes[chunk[-1]]
            cells = self._cells.take(rows.take(chunk), axis=0)
            if max_node > min_node:
                cells += ((nodes.take(chunk) - min_node) * sums.shape[1]).astype(
                    np.int32
                )[:, None]
            view = sums[min_node : max_node + 1].ravel()
            view += np.bincount(
                cells.ravel(), packed.take(chunk).repeat(num_features), len(view)
            )
        return sums


class DenseSample(TreeSample):
    """A sample for a single level of trees whose nodes all share the same candidate features.

    It keeps every row of the block, with one array of nodes and packed statistics per tree, so bins
    can be read as whole ``columns``. Unsampled rows have zero signal and size.
    """

    def __init__(
        self,
        columns: np.ndarray,
        nodes: np.ndarray,
        signal: np.ndarray,
        size: np.ndarray,
    ):
        super().__init__(columns.T, np.arange(columns.shape[1]), nodes, signal, size)

    def sums(self, candidates: np.ndarray) -> np.ndarray:
        """Compute per-feature sums as the marginals of joint histograms over feature groups."""
        columns = [self.bins[:, feature_idx] for feature_idx in candidates[0]]
        bin_counts = [int(column.max()) + 1 for column in columns]
        # Rows with no active node have slot -1, so they are counted in a leading scratch row.
        num_slots = len(candidates) + 1
        capacity = max(
            NUM_BINS, min(_MAX_JOINT_BINS, self.amounts.size // (3 * num_slots))
        )
        slots = (self.nodes + 1).astype(np.min_scalar_type(num_slots * capacity))
        sums = np.zeros((len(columns), NUM_BINS, num_slots))
        for group in _group_by_capacity(bin_counts, capacity):
            cells, shape = slots, [num_slots]
            for i in group:
                cells = cells + columns[i] * slots.dtype.type(math.prod(shape))
                shape.append(bin_counts[i])
            joint = np.bincount(cells.ravel(), self.amounts.ravel(), math.prod(shape))
            for i in reversed(group):
                joint = joint.reshape(bin_counts[i], -1, num_slots)
                sums[i, : bin_counts[i]], joint = np.einsum(
                    "ijk->ik", joint
                ), joint.sum(axis=0)
        return np.ascontiguousarray(sums.transpose(2, 0, 1)[1:])

    def _keep(self, nodes: np.ndarray) -> None:
        self.nodes = nodes


def _group_by_capacity(sizes: list[int], capacity: int) -> list[list[int]]:
    """Group indices first-fit decreasing, so each product of ``sizes`` is at most ``capacity``."""
    groups = [[] for _ in sizes]
    products = [1] * len(sizes)
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        group_idx = next(
            j for j, product in enumerate(products) if product * sizes[i] <= capacity
        )
        groups[group_idx].append(i)
        products[group_idx] *= sizes[i]
    return list(filter(None, groups))


def find_best_splits(
    rule: SplitCriterion, candidates: np.ndarray, histogram: Histogram
) -> Splits:
    """Find the best split for each active node, choosing the first in case of a tie."""
    cells, signal, size = histogram
    n_nodes = len(candidates)
    cells_per_node = candidates.shape[1] * NUM_BINS
    splits = Splits(
        *np.zeros((2, n_nodes), np.intp), np.zeros(n_nodes), np.zeros((2, n_nodes, 2))
    )
    bounds = np.searchsorted(cells, np.arange(n_nodes + 1) * cells_per_node)
    nodes = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(nodes):
        starts = bounds[nodes]
        ends = bounds[nodes + 1] - 1
        lengths = ends - starts + 1
        totals = (signal[ends], size[ends])
        right_signal = totals[0].repeat(lengths) - signal
        right_size = totals[1].repeat(lengths) - size
        scores = rule.merit(signal, size) + rule.merit(right_signal, right_size)
        scores *= np.minimum(size, right_size) >= rule.min_size
        max_scores = np.maximum.reduceat(scores, starts)
        max_indices = np.flatnonzero(scores == max_scores.repeat(lengths))
        best = max_indices[np.searchsorted(max_indices, starts)]
        splits.input_nos[nodes] = candidates.take(cells[best] // NUM_BINS)
        splits.cuts[nodes] = cells[best] % NUM_BINS
        splits.gains[nodes] = (max_scores - rule.merit(*totals)) * rule.gain_unit
        splits.sums[:, nodes, 0] = signal[best], size[best]
        splits.sums[:, nodes, 1] = right_signal[best], right_size[best]
    return splits


class TreeGrower:
    """Grow a group of trees level-wise, one level per histogram.

    ``draw_inputs`` returns the candidate features of nodes, given their tree IDs and binary-heap
    positions. Subtrees start from the ``positions`` of their roots. A node whose size is at most
    ``parked_size`` is deferred (parked), to be grown later as a separate subtree.
    """

    def __init__(
        self,
        rule: SplitCriterion,
        draw_inputs: Callable[[np.ndarray, np.ndarray], np.ndarray],
        tree_ids: np.ndarray,
        positions: np.ndarray | int = 1,
        parked_size: float = 0,
    ):
        self.rule = rule
        self.draw_inputs = draw_inputs
        self._parked_size = parked_size
        self.node_count = self._root_count = len(tree_ids)
        self._is_at_roots = True
        self._sums = [np.zeros((2, len(tree_ids)))]
        self._splits = [np.zeros((4, 0), np.int64)]
        self._parked = [np.zeros((4, 0), np.int64)]
        self._open(*np.broadcast_arrays(np.arange(len(tree_ids)), tree_ids, positions))

    @property
    def is_done(self) -> bool:
        return not len(self.nodes)

    def extend(self, splits: Splits) -> LevelRouting:
        """Apply splits with gain above ``min_gain``, then activate or defer splittable children."""
        accepted = np.flatnonzero(splits.gains > self.rule.min_gain)
        if self._is_at_roots:
            self._sums, self._is_at_roots = [splits.sums.sum(axis=2)], False
        signal, size = sums = splits.sums[:, accepted].reshape(2, -1)
        self._sums.append(sums)
        self._splits.append(
            (
                self.nodes[accepted],
                splits.input_nos[accepted],
                splits.cuts[accepted],
                splits.gains[accepted],
            )
        )
        parents = accepted.repeat(2)
        child_idx = np.arange(len(size))
        positions = 2 * self._positions[parents] + child_idx % 2
        children = np.array(
            [
                self.node_count + child_idx,
                self._tree_nos[parents],
                positions,
                size.astype(np.int64),
            ]
        )
        splittable = (positions >> self.rule.max_depth == 0) & self.rule.can_split(
            signal, size
        )
        active = np.flatnonzero(splittable & (size > self._parked_size))
        self._parked.append(children[:, splittable & (size <= self._parked_size)])
        slots = np.full(2 * len(self.nodes), -1)
        slots[2 * parents[active] + active % 2] = np.arange(len(active))
        self.node_count += len(size)
        self._open(*children[:3, active])
        return LevelRouting(splits.input_nos, splits.cuts.astype(np.uint8), slots)

    def complete(self, sample: TreeSample) -> Trees:
        """Grow all remaining levels locally from an in-memory sample."""
        while True:
            histogram = Histogram.of_block(sample.sums(self.candidates))
            routing = self.extend(
                find_best_splits(self.rule, self.candidates, histogram)
            )
            if self.is_done:
                return self.trees()
            sample.descend(routing)

    def parked(self) -> np.ndarray:
        """Return the deferred nodes as four rows: node IDs, tree IDs, heap positions and sizes."""
        return np.concatenate(self._parked, axis=1)

    def trees(self) -> Trees:
        """Return the current trees with bin indices as thresholds. Internal nodes have values."""
        nodes, features, thresholds, gains = map(np.concatenate, zip(*self._splits))
        signal, size = np.concatenate(self._sums, axis=1)
        mass = self.rule.mass(signal, size)
        num_nodes = self.node_count
        trees = Trees(
            roots=np.arange(self._root_count),
            left=np.arange(num_nodes, dtype=np.int32),
            input_no=np.zeros(num_nodes, np.int16),
            threshold=np.full(num_nodes, np.inf),
            value=self.rule.value_unit * signal / mass,
            cover=self.rule.mass_unit * mass,
            gain=np.zeros(num_nodes, np.float32),
        )
        trees.left[nodes] = np.arange(self._root_count, num_nodes, 2)
        trees.input_no[nodes], trees.threshold[nodes], trees.gain[nodes] = (
            features,
            thresholds,
            gains,
        )
        return trees

    def _open(
        self, nodes: np.ndarray, tree_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        self.nodes, self._tree_nos, self._positions = nodes, tree_ids, positions
        self.candidates = self.draw_inputs(tree_ids, positions)
