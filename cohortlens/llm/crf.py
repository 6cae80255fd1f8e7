"""A linear-chain conditional random field over words (Lafferty et al. 2001), run on executors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlens.llm.words import TokenizedTexts, offsets

LONGEST_NGRAM, LONGEST_AFFIX = 3, 4

_WORD_START, _WORD_END = "^", "$"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_LANE_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-6
# An emission score sums dozens of weights, but a transition score is a single weight, so
# transitions need a higher learning rate.
_TRANSITION_RATE_FACTOR = 5


class WordFeatures(NamedTuple):
    """Character- and word-level feature indices of distinct words; ``bounds`` has word offsets."""

    per_character: np.ndarray
    bounds: np.ndarray
    per_word: np.ndarray


@dataclass
class LinearChainCRF:
    """A CRF with a ``weights`` row per hashed feature and a ``transitions`` row per previous label.

    Words in the ``lexicon`` have an extra feature: their entry in ``lexicon_codes``, which encodes
    the set of languages in which the word is common.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    lexicon_codes: np.ndarray

    def features(self, words: TokenizedTexts) -> WordFeatures:
        """Extract hashed character n-gram, prefix, suffix, whole-word and lexicon features."""
        delimited = pc.binary_join_element_wise(
            _WORD_START, words.distinct, _WORD_END, ""
        )
        bounds = offsets(pc.utf8_length(delimited).to_numpy())
        utf32_bytes = "".join(delimited.to_numpy(zero_copy_only=False)).encode(
            "utf-32-le"
        )
        code_points = np.frombuffer(utf32_bytes, "<u4")
        in_word_mask = code_points != ord(_WORD_END)
        lexicon_indices = pc.fill_null(
            pc.index_in(words.distinct, self.lexicon), -1
        ).to_numpy()
        word_hashes = [
            words.hashes(),
            np.append(self.lexicon_codes, np.uint64(0))[lexicon_indices],
        ]
        char_hashes = []
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, LONGEST_AFFIX + 2):
            ngram_hashes = (ngram_hashes + code_points) * _HASH_MULTIPLIER
            code_points = np.roll(code_points, -1) * in_word_mask
            if length <= LONGEST_NGRAM:
                char_hashes.append(ngram_hashes)
            else:
                suffix_starts = np.maximum(bounds[1:] - length, bounds[:-1])
                word_hashes += [ngram_hashes[bounds[:-1]], ngram_hashes[suffix_starts]]
        shift = 65 - len(self.weights).bit_length()
        char_features, word_features = (
            (np.stack(hashes) >> shift).view(np.int64)
            for hashes in (char_hashes, word_hashes)
        )
        return WordFeatures(char_features, bounds, word_features)

    def emissions(self, features: WordFeatures) -> np.ndarray:
        """Return the emission score (sum of feature weights) for each distinct word and label."""
        char_scores = sum(
            self.weights.take(indices, axis=0) for indices in features.per_character
        )
        word_scores = sum(
            self.weights.take(indices, axis=0) for indices in features.per_word
        )
        return word_scores + np.add.reduceat(char_scores, features.bounds[:-1])

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return each token's marginal label probabilities, conditioned on its entire text."""
        if not len(words.indices):
            return np.zeros((0, len(self.transitions)))
        emissions = self.emissions(self.features(words))
        return forward_backward(
            emissions, words.indices, self.transitions, words.bounds
        )[0]


class CRFTrainer:
    """Maximises a CRF's conditional likelihood in place, one AdaGrad step per labelled sequence."""

    def __init__(self, model: LinearChainCRF, learning_rate: float):
        self.field, self._rate = model, learning_rate
        self._weight_squares = np.ones_like(model.weights)
        self._transition_squares = np.ones_like(model.transitions)

    def step(self, words: TokenizedTexts, labels: np.ndarray) -> None:
        """Apply one gradient update from observed minus expected feature and transition counts."""
        model = self.field
        num_labels = len(self.field.transitions)
        features = model.features(words)
        posteriors, expected_transitions = forward_backward(
            model.emissions(features),
            words.indices,
            model.transitions,
            np.array([0, len(labels)]),
        )
        one_hot_labels = np.eye(num_labels)[labels]
        gradient = one_hot_labels[:-1].T @ one_hot_labels[1:] - expected_transitions
        self._transition_squares += gradient**2
        transition_rate = _TRANSITION_RATE_FACTOR * self._rate
        model.transitions += transition_rate * gradient / self._transition_squares**0.5
        residuals = _sum_rows(words.indices, one_hot_labels - posteriors)
        word_ids = np.arange(len(residuals))
        feature_word_ids = [np.repeat(word_ids, np.diff(features.bounds))] * len(
            features.per_character
        )
        feature_word_ids += [word_ids] * len(features.per_word)
        active_features, inverse_indices = np.unique(
            np.append(features.per_character, features.per_word), return_inverse=True
        )
        gradient = _sum_rows(
            inverse_indices, residuals[np.concatenate(feature_word_ids)]
        )
        self._weight_squares[active_features] += gradient**2
        model.weights[active_features] += (
            self._rate * gradient / self._weight_squares[active_features] ** 0.5
        )


def forward_backward(
    emissions: np.ndarray,
    indices: np.ndarray,
    transitions: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    Position i has the scores ``emissions[indices[i]]``, and ``bounds`` delimits the sequences.
    """
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True), dtype=float)
    potentials = potentials.T.take(indices, axis=1)
    edge_potentials = np.exp(transitions - transitions.max(), dtype=float)
    is_boundary = np.zeros(len(indices) + 1, bool)
    is_boundary[bounds] = True
    alpha = potentials * _forward_messages(
        potentials, edge_potentials, is_boundary[:-1]
    )
    beta = _forward_messages(
        potentials[:, ::-1], edge_potentials.T, is_boundary[:0:-1]
    )[:, ::-1]
    posteriors = alpha * beta
    prev_scores = alpha[:, :-1]
    next_scores = (potentials * beta)[:, 1:]
    scale = ~is_boundary[1:-1] / ((edge_potentials.T @ prev_scores) * next_scores).sum(
        axis=0
    )
    return (posteriors / posteriors.sum(axis=0)).T, edge_potentials * (
        (prev_scores * scale) @ next_scores.T
    )


def _forward_messages(
    potentials: np.ndarray, edge_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message for each label and position within its sequence.

    Positions are split into contiguous lanes that are vectorised together. Each lane starts from
    the preceding lane's final message in the previous iteration, until those messages converge.
    The influence of the initial message decays quickly, so two iterations usually suffice; one
    iteration per lane is always exact.
    """
    num_labels, num_positions = potentials.shape
    lane_length = min(math.isqrt(num_positions), _MAX_LANE_LENGTH)
    padding = -num_positions % lane_length
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, -1, lane_length
    )
    lanes = np.ascontiguousarray(lanes.transpose(2, 0, 1))
    is_start = np.pad(is_start, (0, padding)).reshape(-1, lane_length).T.copy()
    messages = np.empty_like(lanes)
    lane_inputs = np.full(lanes.shape[1:], 1 / num_labels)
    while True:
        message = lane_inputs
        for step in range(lane_length):
            messages[step] = np.where(is_start[step], 1 / num_labels, message)
            message = edge_potentials.T @ (messages[step] * lanes[step])
            message /= message.sum(axis=0)
        next_inputs = np.hstack([lane_inputs[:, :1], message[:, :-1]])
        if np.allclose(
            next_inputs,
            lane_inputs,
            rtol=_CONVERGENCE_TOLERANCE,
            atol=0,
            equal_nan=True,
        ):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[
                :, :num_positions
            ]
        lane_inputs = next_inputs


def _sum_rows(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_ids, column) for column in values.T])
