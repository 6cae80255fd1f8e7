"""Decision trees stored as flat arrays, for vectorised traversal of all trees per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np

# Maximum number of nodes collected at once or shipped to every task (about 1 GB).
MAX_NODES = 30_000_000

# (row, tree) pairs per traversal chunk, sized so that the working arrays fit in the CPU cache.
_TRAVERSAL_CHUNK_CELLS = 15_000
# Up to this depth, a sweep (evaluating every split on whole columns) beats traversal on large batches.
_MAX_SWEEP_DEPTH = 6
_FEWEST_SWEPT_ROWS, _SWEPT_CELLS = 2048, 2**21


def validate_node_count(num_nodes: int) -> None:
    """Raise ``ValueError`` if the trees are too large to collect or ship to executors."""
    if num_nodes > MAX_NODES:
        raise ValueError(
            f"The trees have {num_nodes} nodes, where {MAX_NODES} are allowed. "
            "Use fewer or shallower trees, or larger leaves."
        )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at flat ``indices``, which must be valid: the costly bounds check is skipped."""
    return values.take(indices, mode="wrap")


@dataclass(frozen=True, eq=False)
class Trees:
    """The nodes of a tree ensemble, stored as parallel arrays.

    A row moves to ``left`` if its feature value is at most ``threshold``, else to ``left + 1``.
    A leaf points to itself and has an infinite threshold, so further traversal steps are no-ops.
    """

    roots: np.ndarray
    left: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_nodes(
        cls, nodes: Sequence[Mapping], feature_indices: Mapping[str, int]
    ) -> Trees:
        """Build one tree from node records that reference children by list index; 0 is the root."""
        queue, records = [0], []
        for index, source_index in enumerate(queue):
            node = nodes[source_index]
            if node["left_child"] is None:
                records.append(
                    (index, 0, np.inf, node["leaf_value"], node["cover"], 0.0)
                )
                continue
            if node["input_name"] not in feature_indices:
                raise ValueError(
                    f"A tree splits on {node['input_name']}, which is not an input."
                )
            if len(queue) >= len(nodes):
                raise ValueError("A tree's nodes do not form a tree.")
            split = (feature_indices[node["input_name"]], node["threshold"])
            records.append((len(queue), *split, 0.0, node["cover"], node["gain"]))
            queue += [node["left_child"], node["right_child"]]
        return cls(np.zeros(1, np.intp), *map(np.array, zip(*records)))

    def to_nodes(self, root: int, feature_names: Sequence[str]) -> list[dict]:
        """Serialise the tree under ``root`` to the record format that ``from_nodes`` reads."""
        queue, nodes = [root], []
        for index in queue:
            node = {"cover": float(self.cover[index]), "left_child": None}
            if self.is_split[index]:
                node |= {
                    "input_name": feature_names[self.input_no[index]],
                    "threshold": float(self.threshold[index]),
                    "left_child": len(queue),
                    "right_child": len(queue) + 1,
                    "gain": float(self.gain[index]),
                }
                queue += [self.left[index], self.left[index] + 1]
            else:
                node["leaf_value"] = float(self.value[index])
            nodes.append(node)
        return nodes

    @classmethod
    def concatenate(cls, ensembles: Sequence[Trees]) -> Trees:
        offsets = np.cumsum(
            [0, *(len(ensemble.left) for ensemble in ensembles)]
        ).tolist()

        def concat_field(name: str) -> np.ndarray:
            needs_offset = name in ("roots", "left")
            return np.concatenate(
                [
                    getattr(ensemble, name) + needs_offset * offset
                    for ensemble, offset in zip(ensembles, offsets)
                ]
            )

        return cls(*(concat_field(field.name) for field in fields(cls)))

    def grafted(self, leaves: np.ndarray, subtrees: Sequence[Trees]) -> Trees:
        """Return a copy with ``leaves`` replaced, in order, by the trees in ``subtrees``."""
        combined = Trees.concatenate([self, *subtrees])
        subtree_roots = combined.roots[len(self) :]
        node_indices = np.arange(len(combined.left))
        node_indices[leaves] = subtree_roots
        return combined._of_nodes(self.roots, np.delete(node_indices, subtree_roots))

    def only(self, roots: np.ndarray) -> Trees:
        """Return the trees under ``roots``, dropping all other nodes."""
        splits = (nodes for nodes, _ in replace(self, roots=roots).split_levels())
        children = (self.left[nodes] + side for nodes in splits for side in (0, 1))
        node_indices = np.sort(np.concatenate([roots, *children]))
        return self._of_nodes(np.searchsorted(node_indices, roots), node_indices)

    def _of_nodes(self, roots: np.ndarray, node_indices: np.ndarray) -> Trees:
        """Select and reindex ``node_indices``. Pointers to any other node keep their old index."""
        index_map = np.arange(len(self.left), dtype=self.left.dtype)
        index_map[node_indices] = np.arange(len(node_indices))
        other_fields = (
            getattr(self, field.name)[node_indices] for field in fields(self)[2:]
        )
        return Trees(roots, index_map[self.left[node_indices]], *other_fields)

    def __len__(self) -> int:
        return len(self.roots)

    @cached_property
    def is_split(self) -> np.ndarray:
        return self.left != np.arange(len(self.left))

    @cached_property
    def depth(self) -> int:
        return sum(1 for _ in self.split_levels())

    def split_levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's split nodes and their tree indices, starting at the roots."""
        nodes = self.roots
        tree_indices = np.arange(len(self))
        while (split_mask := self.is_split[nodes]).any():
            nodes = nodes[split_mask]
            tree_indices = tree_indices[split_mask]
            yield nodes, tree_indices
            left = self.left[nodes]
            nodes = np.append(left, left + 1)
            tree_indices = np.tile(tree_indices, 2)

    def descend(
        self,
        features: np.ndarray,
        row_indices: np.ndarray,
        nodes: np.ndarray,
        steps: int,
    ) -> np.ndarray:
        """Advance each (row, node) pair by ``steps`` levels and return the nodes reached."""
        row_offsets = row_indices * features.shape[1]
        for _ in range(steps):
            values = gather(features, row_offsets + gather(self.input_no, nodes))
            goes_right = values > gather(self.threshold, nodes)
            nodes = np.add(gather(self.left, nodes), goes_right, dtype=np.intp)
        return nodes

    def head_start(self, columns: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a start node on each (tree, row) decision path, and the steps left for ``descend``.

        ``columns`` is the transposed feature matrix.
        """
        start_nodes = np.empty((len(self), columns.shape[1]), np.intp)
        if columns.shape[1] < _FEWEST_SWEPT_ROWS:
            start_nodes[:] = self.roots[:, None]
            return start_nodes, self.depth
        for tree_start_nodes, (nodes, end_indices) in zip(
            start_nodes, self._sweep(columns)
        ):
            tree_start_nodes[:] = gather(nodes, end_indices)
        return start_nodes, max(self.depth - _MAX_SWEEP_DEPTH, 0)

    def total(
        self,
        features: np.ndarray,
        num_trees: int | None = None,
        max_depth: int | None = None,
    ) -> np.ndarray:
        """Sum the tree outputs per row, optionally limited to the first ``num_trees`` and ``max_depth``."""
        is_full_ensemble = num_trees is None and max_depth is None
        if (
            is_full_ensemble
            and self.depth <= _MAX_SWEEP_DEPTH
            and len(features) >= _FEWEST_SWEPT_ROWS
        ):
            sweep_chunk_size = max(_SWEPT_CELLS // len(self), _FEWEST_SWEPT_ROWS)
            chunks = np.array_split(features, max(1, len(features) // sweep_chunk_size))
            return np.concatenate(list(map(self._swept_total, chunks)))
        features = np.ascontiguousarray(features)
        roots = self.roots[:num_trees]
        steps = self.depth if max_depth is None else min(max_depth, self.depth)
        chunk_size = max(1, min(_TRAVERSAL_CHUNK_CELLS // len(roots), len(features)))
        row_indices = np.repeat(np.arange(chunk_size), len(roots))
        start_nodes = np.tile(roots, chunk_size)
        totals = np.empty(len(features))
        for offset in range(0, len(features), chunk_size):
            chunk = features[offset : offset + chunk_size]
            num_pairs = len(chunk) * len(roots)
            end_nodes = self.descend(
                chunk, row_indices[:num_pairs], start_nodes[:num_pairs], steps
            )
            values = gather(self.value, end_nodes).reshape(len(chunk), -1)
            totals[offset : offset + chunk_size] = values.sum(axis=1)
        return totals

    def _swept_total(self, features: np.ndarray) -> np.ndarray:
        columns = (
            features.T
            if features.strides[0] == features.itemsize
            else features.T.copy()
        )
        values = np.empty((len(self), len(features)))
        for tree_values, (nodes, end_indices) in zip(values, self._sweep(columns)):
            tree_values[:] = gather(self.value[nodes], end_indices)
        # Sum row-wise, as traversal does, so floating-point rounding does not depend on batch size.
        chunks = np.array_split(
            values.T, values.size // (4 * _TRAVERSAL_CHUNK_CELLS) + 1
        )
        return np.concatenate([chunk.copy().sum(axis=1) for chunk in chunks])

    def _sweep(self, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tree's top nodes and the index of the one each row reaches, resolved bottom-up."""
        conditions, top_levels = self._tops
        goes_right = {
            (feature, threshold): (columns[feature] > threshold).view(np.uint8)
            for feature, threshold in conditions
        }
        for nodes, splits in top_levels:
            end_indices = list(np.arange(len(nodes), dtype=np.uint8))
            for index, left, condition in reversed(splits):
                end_indices[index] = end_indices[left] ^ goes_right[condition] * (
                    end_indices[left] ^ end_indices[left + 1]
                )
                end_indices[left] = end_indices[left + 1] = None
            yield nodes, end_indices[0]

    @cached_property
    def _tops(self) -> tuple[list[tuple], list[tuple[np.ndarray, list[tuple]]]]:
        """The distinct split conditions in the top levels, and each tree's nodes and splits there."""
        top_levels = []
        for root in self.roots.tolist():
            nodes, depths, splits = [root], [0], []
            for index, node in enumerate(nodes):
                if depths[index] < _MAX_SWEEP_DEPTH and self.is_split[node]:
                    left = int(self.left[node])
                    threshold = float(self.threshold[node])
                    # An integer threshold avoids upcasting binned features for the comparison.
                    condition = int(self.input_no[node]), (
                        int(threshold) if threshold.is_integer() else threshold
                    )
                    splits.append((index, len(nodes), condition))
                    nodes += [left, left + 1]
                    depths += [depths[index] + 1] * 2
            top_levels.append((np.array(nodes), splits))
        return (
            sorted({condition for _, splits in top_levels for *_, condition in splits}),
            top_levels,
        )
