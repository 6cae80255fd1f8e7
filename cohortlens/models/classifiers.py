"""Fitted classifiers that map a feature matrix to placement probabilities."""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields
from functools import cached_property
from typing import ClassVar

import numpy as np

from cohortlens.learning.splits import SplitCriterion
from cohortlens.models.packed import PackedTrees
from cohortlens.models.trees import Trees

LOGISTIC, FOREST, BOOSTED = FAMILIES = ("logistic", "forest", "boosted")

_MAX_VOTES_PER_CHUNK = 2**22


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))


@dataclass(frozen=True, eq=False)
class LogisticModel:
    coefficients: np.ndarray
    intercept: float

    family: ClassVar[str] = LOGISTIC
    unit: ClassVar[str] = "log_odds"

    def output(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw additive score, in ``unit``, that explanations attribute to features."""
        # Unlike a matrix product, this is bitwise reproducible for any row position in a batch.
        return self.intercept + (inputs * self.coefficients).sum(axis=1)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.output(inputs))


@dataclass(frozen=True, eq=False)
class ForestModel:
    trees: Trees

    family: ClassVar[str] = FOREST
    unit: ClassVar[str] = "probability"
    intercept: ClassVar[float] = 0.0

    @property
    def tree_weight(self) -> float:
        return 1 / len(self.trees)

    def output(self, inputs: np.ndarray) -> np.ndarray:
        return self.trees.total(inputs) / len(self.trees)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return self.output(inputs).clip(0, 1)


@dataclass(frozen=True, eq=False)
class PackedForest:
    """A forest kept packed in memory and when serialised, and decoded part by part for scoring.

    Scores raw feature values if the training bin ``edges`` are set, otherwise bin indices.
    """

    parts: tuple[PackedTrees, ...]
    rule: SplitCriterion
    edges: np.ndarray | None = None

    family: ClassVar[str] = FOREST
    unit: ClassVar[str] = "probability"
    intercept: ClassVar[float] = 0.0

    def __reduce__(self) -> tuple:
        """Exclude the cached ``trees`` when the forest is pickled for tasks."""
        return PackedForest, (self.parts, self.rule, self.edges)

    @property
    def tree_count(self) -> int:
        return sum(part.tree_count for part in self.parts)

    @property
    def tree_weight(self) -> float:
        return 1 / self.tree_count

    @cached_property
    def trees(self) -> Trees:
        return self.unpacked()

    def unpacked(self) -> Trees:
        """Unpack all trees. Unlike ``trees``, the result is not cached."""
        return Trees.concatenate(
            [part.unpacked(self.rule, self.edges) for part in self.parts]
        )

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of the trees' votes for each row."""
        totals = np.empty(len(inputs))
        chunk_size = max(1, _MAX_VOTES_PER_CHUNK // self.tree_count)
        for start in range(0, len(inputs), chunk_size):
            chunk = np.ascontiguousarray(inputs[start : start + chunk_size])
            votes = np.concatenate(
                [part.votes(self.rule, self.edges, chunk) for part in self.parts]
            )
            totals[start : start + chunk_size] = np.ascontiguousarray(votes.T).sum(
                axis=1
            )
        return totals

    def output(self, inputs: np.ndarray) -> np.ndarray:
        return self.total(inputs) / self.tree_count

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return self.output(inputs).clip(0, 1)


@dataclass(frozen=True, eq=False)
class BoostedModel:
    trees: Trees
    intercept: float = 0.0

    family: ClassVar[str] = BOOSTED
    unit: ClassVar[str] = "log_odds"
    tree_weight: ClassVar[float] = 1.0

    def output(self, inputs: np.ndarray) -> np.ndarray:
        return self.intercept + self.trees.total(inputs)

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.output(inputs))


TreeModel = ForestModel | PackedForest | BoostedModel


@dataclass(frozen=True, eq=False)
class CalibratedModel:
    """An averaging ensemble whose members are each Platt-scaled with their own (slope, offset)."""

    members: tuple[LogisticModel | TreeModel, ...]
    sigmoids: np.ndarray

    family: ClassVar[str] = "calibrated"

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        pairs = zip(self.members, self.sigmoids)
        total = sum(
            sigmoid(slope * member.output(inputs) + offset)
            for member, (slope, offset) in pairs
        )
        return total / len(self.members)


Classifier = LogisticModel | TreeModel | CalibratedModel


def validate_input_width(model: Classifier, n_inputs: int) -> None:
    """Raise ``ValueError`` if the model is incompatible with ``n_inputs`` input features."""
    if isinstance(model, CalibratedModel):
        for member in model.members:
            validate_input_width(member, n_inputs)
    elif isinstance(model, LogisticModel):
        if len(model.coefficients) != n_inputs:
            raise ValueError(
                f"The model has {len(model.coefficients)} inputs, the data {n_inputs}."
            )
    elif _max_input_index(model) >= n_inputs:
        raise ValueError(f"The model splits on inputs beyond the data's {n_inputs}.")


def node_count(model: Classifier) -> int:
    """Count the tree nodes held unpacked during scoring, which determine the model's memory use."""
    if isinstance(model, CalibratedModel):
        return sum(map(node_count, model.members))
    if isinstance(model, PackedForest):
        return max(len(part.cuts) for part in model.parts)
    return 0 if isinstance(model, LogisticModel) else len(model.trees.left)


def to_bytes(model: Classifier) -> bytes:
    """Serialise the model as an ``.npz`` archive of plain arrays, so loading it executes no code."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **_to_arrays(model, ""))
    return archive.getvalue()


def from_bytes(content: bytes) -> Classifier:
    with np.load(io.BytesIO(content)) as arrays:
        return _from_arrays(arrays, "")


def _max_input_index(model: TreeModel) -> int:
    if isinstance(model, PackedForest):
        return max(int(part.input_nos.max(initial=0)) for part in model.parts)
    return int(model.trees.input_no.max())


def _to_arrays(model: Classifier, prefix: str) -> dict:
    arrays = {"family": model.family}
    if isinstance(model, CalibratedModel):
        arrays["sigmoids"] = model.sigmoids
        for index, member in enumerate(model.members):
            arrays |= _to_arrays(member, f"{index}.")
    elif isinstance(model, LogisticModel):
        arrays |= {"intercept": model.intercept, "coefficients": model.coefficients}
    elif isinstance(model, PackedForest):
        arrays |= {
            "parts": len(model.parts),
            "rule": astuple(model.rule),
            "edges": model.edges,
        }
        for index, part in enumerate(model.parts):
            arrays |= {
                f"{name}.{index}": array for name, array in part._asdict().items()
            }
    else:
        arrays["intercept"] = model.intercept
        arrays |= {
            field.name: getattr(model.trees, field.name) for field in fields(Trees)
        }
    return {prefix + name: value for name, value in arrays.items()}


def _from_arrays(arrays: Mapping[str, np.ndarray], prefix: str) -> Classifier:
    family = str(arrays[f"{prefix}family"])
    if family == CalibratedModel.family:
        sigmoids = arrays[f"{prefix}sigmoids"]
        members = (
            _from_arrays(arrays, f"{prefix}{index}.") for index in range(len(sigmoids))
        )
        return CalibratedModel(tuple(members), sigmoids)
    if f"{prefix}parts" in arrays:
        parts = tuple(
            PackedTrees(
                *(arrays[f"{prefix}{name}.{index}"] for name in PackedTrees._fields)
            )
            for index in range(int(arrays[f"{prefix}parts"]))
        )
        criterion = SplitCriterion(*arrays[f"{prefix}rule"].tolist())
        return PackedForest(parts, criterion, arrays[f"{prefix}edges"])
    intercept = float(arrays[f"{prefix}intercept"])
    if family == LOGISTIC:
        return LogisticModel(arrays[f"{prefix}coefficients"], intercept)
    trees = Trees(*(arrays[prefix + field.name] for field in fields(Trees)))
    return ForestModel(trees) if family == FOREST else BoostedModel(trees, intercept)
