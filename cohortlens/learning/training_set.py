"""Cached, labelled training data for iterative learners."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.operators.frames import aggregate, collect_summary
from cohortlens.operators.tasks import binary_to_byte_matrix, to_matrix


class TrainingBatch(NamedTuple):
    """A batch of training rows in a task. ``inputs`` holds doubles, or bin indices for trees."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    inputs: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> TrainingBatch:
        columns = (
            batch[name].to_numpy() for name in ("student_id", "label", "fold_no")
        )
        if "bins" in batch.schema.names:
            return cls(
                *columns,
                binary_to_byte_matrix(batch["bins"], len(batch["bins"][0].as_py())),
            )
        return cls(*columns, to_matrix(batch["inputs"]))

    def outside(self, holdout_fold: int | None) -> np.ndarray:
        """Return a mask of the rows outside the holdout fold, or of all rows if it is None."""
        return (
            np.ones(len(self.keys), bool)
            if holdout_fold is None
            else self.folds != holdout_fold
        )


class TrainingSet:
    """Context manager that caches training rows (student_id, label, fold_no, inputs).

    Pass a DataFrame read from a table or checkpoint, so that losing an executor only requires
    re-reading its partitions. ``weights`` maps labels to class weights and overrides the balanced
    weights when fitting on the full dataset.
    """

    def __init__(self, df: DataFrame, weights: Mapping[int, float] | None = None):
        self.spark = df.sparkSession
        self._weights = weights
        self.rows = df.selectExpr(
            "student_id",
            "tinyint(label) AS label",
            "tinyint(fold_no) AS fold_no",
            "inputs",
        ).persist()
        summary_df = aggregate(
            self.rows.selectExpr("*", "spark_partition_id() AS part"),
            ["fold_no", "label"],
            n="count(*)",
            width="max(size(inputs))",
            last_part="max(part)",
        )
        self._summary = collect_summary(summary_df, "folds")
        self.size = sum(row.n for row in self._summary)
        self.positives = sum(row.n for row in self._summary if row.label)
        self.folds = sorted({row.fold_no for row in self._summary})
        self.has_both_labels = len({row.label for row in self._summary}) == 2
        self.partitions = 1 + max((row.last_part for row in self._summary), default=0)

    @property
    def width(self) -> int:
        """The number of input features."""
        if not self.size:
            raise ValueError("There are no labelled students to learn from.")
        return self._summary[0].width

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    def class_weights(self, holdout_fold: int | None = None) -> tuple[float, float]:
        """Return weights for labels 0 and 1, by default balanced over the training folds."""
        if self._weights and holdout_fold is None:
            return self._weights.get(0, 1.0), self._weights.get(1, 1.0)
        counts = [row for row in self._summary if row.fold_no != holdout_fold]
        n_neg, n_pos = (
            sum(row.n for row in counts if row.label == label) for label in (0, 1)
        )
        if not (n_neg and n_pos):
            return 1.0, 1.0
        return (n_neg + n_pos) / (2 * n_neg), (n_neg + n_pos) / (2 * n_pos)


def confusion_counts(predictions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the confusion matrix counts (tn, fp, fn, tp), which can be summed across batches."""
    return np.bincount(2 * labels + predictions, minlength=4)


def f1_score(counts: np.ndarray) -> np.ndarray:
    """Compute positive-class F1 from ``confusion_counts`` on the last axis; 0 if undefined."""
    _, fp, fn, tp = np.moveaxis(counts, -1, 0)
    return 2 * tp / np.maximum(2 * tp + fp + fn, 1)
