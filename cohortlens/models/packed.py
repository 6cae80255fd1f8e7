"""Compact encoding of a forest's trees: about three bytes per node, a tenth of the unpacked size."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cohortlens.learning.splits import NUM_BINS, SplitCriterion
from cohortlens.models.trees import Trees, gather

# No row falls above the last bin, so it is never a split threshold and can serve as a sentinel.
_LEAF_MARKER = NUM_BINS - 1


class PackedTrees(NamedTuple):
    """Tree nodes in breadth-first order, which makes child pointers implicit.

    Each node has a bin threshold in ``cuts`` and each split a feature index in ``input_nos``. Each
    entry of ``leaves`` indexes a column of ``counts``, which holds that leaf's signal and size.
    Node values, covers and gains can be reconstructed exactly from these.
    """

    cuts: np.ndarray
    input_nos: np.ndarray
    leaves: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, trees: Trees, criterion: SplitCriterion) -> PackedTrees:
        """Pack trees that were trained with ``criterion`` and use bin indices as thresholds."""
        levels = [trees.roots]
        while len(splits := levels[-1][trees.is_split[levels[-1]]]):
            levels.append((trees.left[splits, None] + np.arange(2)).ravel())
        nodes = np.concatenate(levels)
        is_split = trees.is_split[nodes]
        leaves = nodes[~is_split]
        mass = trees.cover[leaves] / criterion.mass_unit
        signal = np.rint(trees.value[leaves] * mass / criterion.value_unit).astype(
            np.uint64
        )
        size = np.rint(mass - criterion.shrink - criterion.tilt * signal).astype(
            np.uint64
        )
        unique_stats, leaf_codes = np.unique(signal << 32 | size, return_inverse=True)
        cuts = np.where(is_split, trees.threshold[nodes], _LEAF_MARKER)
        counts = np.stack(np.divmod(unique_stats, 2**32))
        return cls(
            *map(_downcast, (cuts, trees.input_no[nodes[is_split]], leaf_codes, counts))
        )

    @property
    def tree_count(self) -> int:
        return len(self.leaves) - len(self.input_nos)

    def unpacked(
        self, criterion: SplitCriterion, edges: np.ndarray | None = None
    ) -> Trees:
        """Reconstruct the full trees. Thresholds are feature values if bin ``edges`` are given."""
        trees, levels, leaves = self._outline(edges)
        signal, size = node_stats = np.zeros((2, len(self.cuts)))
        node_stats[:, leaves] = self.counts.take(self.leaves, axis=1)
        for nodes in reversed(levels):
            left = trees.left[nodes]
            for stat in node_stats:
                stat[nodes] = stat[left] + stat[left + 1]
        mass = criterion.mass(signal, size)
        scores = criterion.merit(signal, size)
        trees.value[:], trees.cover[:] = (
            criterion.value_unit * signal / mass,
            criterion.mass_unit * mass,
        )
        child_scores = scores[len(trees) :: 2] + scores[len(trees) + 1 :: 2]
        trees.gain[trees.is_split] = (
            child_scores - scores[trees.is_split]
        ) * criterion.gain_unit
        return trees

    def votes(
        self, criterion: SplitCriterion, edges: np.ndarray | None, inputs: np.ndarray
    ) -> np.ndarray:
        """Return the predicted leaf value for each tree and row."""
        trees, levels, leaves = self._outline(edges)
        signal, size = self.counts.astype(float)
        trees.value[leaves] = (
            criterion.value_unit * signal / criterion.mass(signal, size)
        ).take(self.leaves)
        row_indices = np.arange(len(inputs))
        depth = max(len(levels), 1)
        return gather(
            trees.value, trees.descend(inputs, row_indices, trees.roots[:, None], depth)
        )

    def _outline(
        self, edges: np.ndarray | None
    ) -> tuple[Trees, list[np.ndarray], np.ndarray]:
        """Return the trees without node statistics, each level's split nodes, and the leaf nodes."""
        n_nodes = len(self.cuts)
        n_trees = self.tree_count
        is_split = self.cuts != _LEAF_MARKER
        splits = np.flatnonzero(is_split)
        left = np.arange(n_nodes, dtype=np.int32)
        input_indices = np.zeros(n_nodes, np.int16)
        left[splits], input_indices[splits] = (
            np.arange(n_trees, n_nodes, 2),
            self.input_nos,
        )
        threshold = np.full(n_nodes, np.inf)
        cuts = self.cuts.take(splits)
        threshold[splits] = cuts if edges is None else edges[self.input_nos, cuts]
        level_offsets = [0]
        while level_offsets[-1] < len(splits):
            level_offsets.append(
                np.searchsorted(splits, n_trees + 2 * level_offsets[-1])
            )
            if level_offsets[-1] <= level_offsets[-2]:
                raise ValueError("A tree's nodes do not form a tree.")
        empty_stats = (*np.zeros((2, n_nodes)), np.zeros(n_nodes, np.float32))
        trees = Trees(np.arange(n_trees), left, input_indices, threshold, *empty_stats)
        return (
            trees,
            [splits[start:end] for start, end in pairwise(level_offsets)],
            np.flatnonzero(~is_split),
        )


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
