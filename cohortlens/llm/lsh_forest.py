"""MinHash labels and task-local LSH Forest search over sorted prefix tries (Bawa et al. 2005).

Each text has one label per tree: a sequence of digits, each derived from one MinHash. Two texts with
Jaccard similarity s share a prefix of d digits in some tree with probability at least
1 - (1 - s**d)**trees, so finding less similar pairs requires matching shorter prefixes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.words import TokenizedTexts, mix64, offsets, sorted_distinct

EMPTY_MINHASH = -1

_MAX_TREES = 63
_LONGEST_ROOT, _DIGITS_BELOW_ROOT = 6, 2
_SHINGLE_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class LSHForest:
    """MinHash LSH Forest that finds pairs at or above ``threshold`` with probability ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "Threshold and recall must be shares, and a shingle must have words."
            )
        if not 0 < self.trees <= _MAX_TREES or self.root_depth < 1:
            raise ValueError(
                f"Use enough trees to reach the recall, and at most {_MAX_TREES}."
            )

    @cached_property
    def root_depth(self) -> int:
        """The minimum prefix length any search needs. Subtries below this depth are independent."""
        return int(min(self.depth_for(np.float64(self.threshold)), _LONGEST_ROOT))

    @property
    def depth(self) -> int:
        return self.root_depth + _DIGITS_BELOW_ROOT

    def bits_below(self, depth: int) -> int:
        """Return the number of label bits that follow a prefix of ``depth`` digits."""
        return (self.depth - depth) * (64 // self.depth)

    def depth_for(self, similarity: np.ndarray) -> np.ndarray:
        """Return the maximum prefix length that meets the target recall at this similarity."""
        per_tree_recall = 1 - (1 - self.recall) ** (1 / self.trees)
        return np.floor(
            math.log(per_tree_recall) / np.log(np.minimum(similarity, 1 - 1e-9))
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, in order, and each text's offset into them."""
        words = TokenizedTexts.between_blanks(texts)
        word_hashes = words._replace(distinct=pc.utf8_lower(words.distinct)).hashes()[
            words.indices
        ]
        remaining_words = np.repeat(words.bounds[1:], words.counts) - np.arange(
            len(word_hashes)
        )
        hashes = np.zeros_like(word_hashes)
        for shift in range(self.shingle_words):
            hashes = mix64(
                hashes + np.roll(word_hashes, -shift) * (remaining_words > shift)
            )
        is_start = remaining_words >= np.repeat(
            words.counts.clip(max=self.shingle_words), words.counts
        )
        return hashes[is_start], offsets(is_start)[words.bounds]

    def labels(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one label per tree for each non-empty shingle segment beginning at ``starts``."""
        seeds = np.arange(self.trees * self.depth, dtype=np.uint64) + (self.seed << 32)
        multipliers = mix64(seeds).astype(np.uint32) | 1
        hashes32 = (shingles >> 32).astype(np.uint32)
        permuted = np.empty_like(hashes32)
        minhashes = np.empty((len(multipliers), len(starts)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes[i] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, permuted), starts
            )
        digits = mix64(minhashes + seeds[:, None]) >> (
            64 - self.bits_below(self.depth - 1)
        )
        shifts = np.array(
            [self.bits_below(level + 1) for level in range(self.depth)], np.uint64
        )
        return (digits.T.reshape(len(starts), self.trees, self.depth) << shifts).sum(
            axis=2
        )

    def minima(
        self, shingles: np.ndarray, starts: np.ndarray, include_mask: np.ndarray
    ) -> np.ndarray:
        """Compute a secondary MinHash per segment and tree over the shingles in ``include_mask``.

        Segments with no included shingles get ``EMPTY_MINHASH``.
        """
        seeds = np.arange(self.trees, dtype=np.uint64) + (self.seed << 32)
        exclusion_bits = np.where(include_mask, 0, EMPTY_MINHASH).view(np.uint64)
        permuted = (
            shingles * multiplier | exclusion_bits for multiplier in mix64(~seeds) | 1
        )
        minhashes = [np.minimum.reduceat(hashes, starts) for hashes in permuted]
        return np.column_stack(minhashes).view(np.int64)

    def is_remote(self, rare_counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return whether the ``minima`` of a set's rare shingles are enough to find all its matches.

        Suppose common shingles are removed from two sets that match at threshold t. If one loses c
        shingles and keeps r, the remainders still have a similarity of at least t - (1 - t) c / r.
        Such pairs must be found reliably enough that the combined false negative rate of the minima
        and the labels still meets the target recall.
        """
        miss_budget = (
            1 - self.recall - (1 - self.threshold**self.root_depth) ** self.trees
        )
        min_similarity = 1 - max(miss_budget, 0) ** (1 / self.trees)
        return (self.threshold - min_similarity) * rare_counts > (
            1 - self.threshold
        ) * (sizes - rare_counts)

    def search(
        self, tries: SortedTries, sizes: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate pairs within ``pair_mask``, given the set ``sizes``.

        Each set is searched bottom-up in all trees at once, collecting the sets under each node it
        visits. Its search stops once the least similar match still possible with any remaining set,
        given the two set sizes, would have been found with the target recall.
        """
        size_sums = sizes[:, None] + sizes
        min_overlap = np.ceil(size_sums * self.threshold / (1 + self.threshold) - 1e-9)
        pending = pair_mask & (min_overlap <= np.minimum(sizes[:, None], sizes))
        required_depth = self.depth_for(
            min_overlap / np.maximum(size_sums - min_overlap, 1)
        )
        active = pending.any(axis=1)
        candidates = np.zeros_like(pending)
        depth = self.depth
        while active.any() and depth >= self.root_depth:
            candidates |= (
                pending
                & active[:, None]
                & tries.share_node(self.bits_below(depth)).any(axis=0)
            )
            pending &= ~candidates
            active = (pending & (required_depth < depth)).any(axis=1)
            depth -= 1
        return candidates | candidates.T


class SortedTries:
    """Prefix tries stored as one sorted label array per tree, so each node is a contiguous range."""

    def __init__(self, labels: np.ndarray):
        self._order = np.argsort(labels.T, axis=1)
        self._trees = np.arange(labels.shape[1])[:, None]
        self._sorted = labels.T[self._trees, self._order]

    def share_node(self, suffix_bits: int) -> np.ndarray:
        """Return, per tree and pair of sets, whether the labels match ignoring the last ``suffix_bits``."""
        prefixes = self._sorted >> suffix_bits
        node_ids = np.zeros(self._order.shape, np.int32)
        node_ids[self._trees, self._order[:, 1:]] = (
            prefixes[:, 1:] != prefixes[:, :-1]
        ).cumsum(1)
        return node_ids[:, :, None] == node_ids[:, None, :]


def shingle_sets(forest: LSHForest, texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    shingles, bounds = forest.shingles(texts)
    return [sorted_distinct(shingles[start:end]) for start, end in pairwise(bounds)]


def frequent_shingles(sets: list[np.ndarray], count_threshold: float) -> np.ndarray:
    """Return the shingles that occur in more than ``count_threshold`` sets, in sorted order."""
    shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    return shingles[doc_freqs > count_threshold]


def jaccard_similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities of non-empty sets. Ignore the result's diagonal.

    Intersection sizes come from multiplying the incidence matrix of shared shingles by its transpose.
    Shingles are ordered by the first set containing them, so each column chunk involves few sets.
    """
    sizes = np.array(list(map(len, sets)))
    _, first_indices, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), True, True, True
    )
    is_first_shared = np.zeros(len(shingle_ids), bool)
    is_first_shared[first_indices[doc_freqs > 1]] = True
    shared_indices = np.flatnonzero(doc_freqs[shingle_ids] > 1)
    columns = np.cumsum(is_first_shared)[first_indices[shingle_ids[shared_indices]]] - 1
    order = np.argsort(columns)
    set_indices = np.repeat(np.arange(len(sets)), sizes)[shared_indices[order]]
    columns = columns[order]
    intersections = np.zeros((len(sets), len(sets)))
    chunk_starts = np.searchsorted(
        columns, np.arange(0, is_first_shared.sum(), _SHINGLE_CHUNK_SIZE)
    )
    for start, end in pairwise([*chunk_starts, len(columns)]):
        chunk_sets, rows = np.unique(set_indices[start:end], return_inverse=True)
        incidence = np.zeros(
            (len(chunk_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows, columns[start:end] - columns[start]] = 1
        intersections[np.ix_(chunk_sets, chunk_sets)] += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)
