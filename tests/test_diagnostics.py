import numpy as np
import pytest

from cohortlens.models.classifiers import sigmoid
from cohortlens.plans import evaluation
from cohortlens.sources.tables import read_labelled_students
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def names(served):
    return served["forest"].preprocessor.names


@pytest.fixture(scope="module")
def students(spark, medium_data, served):
    """Return the feature matrix, labels and class-balanced weights of the labelled students."""
    pdf = (
        served["forest"]
        .preprocessor.transform(read_labelled_students(spark, medium_data))
        .toPandas()
    )
    labels = pdf.label.to_numpy()
    return (
        np.stack(pdf.inputs),
        labels,
        (len(labels) / (2 * np.bincount(labels)))[labels],
    )


def log_loss(students, coefficients: np.ndarray) -> float:
    features, labels, weights = students
    log_odds = features @ coefficients[:-1] + coefficients[-1]
    return weights @ (np.logaddexp(0, log_odds) - labels * log_odds)


def reference_ridge_fit(features, labels, weights) -> np.ndarray:
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(8):
        p = sigmoid(design @ coefficients)
        hessian = design.T * (weights * p * (1 - p)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalty @ coefficients
        )
    return coefficients


def test_robustness_probes_match_reference_scoring(
    spark, medium_data, students, names, served
):
    features = students[0]
    first_idx, second_idx = np.argsort(
        -features.var(axis=0, ddof=1).round(4), kind="stable"
    )[:2]
    perturbed = {
        "unchanged": features,
        "zeroed": features.copy(),
        "outlier": features.copy(),
    }
    perturbed["zeroed"][:, [first_idx, second_idx]] = 0
    perturbed["outlier"][:, first_idx] = 3 * features[:, first_idx].max()
    models = {bundle.name: bundle.model for bundle in served.values()}
    results = collect_sorted_rows(evaluation.robustness_probes(spark, medium_data))
    assert len(results) == 9
    for row in results:
        before, after = map(
            models[row["model_name"]].probability, (features, perturbed[row["probe"]])
        )
        assert (row["first_input"], row["second_input"]) == (
            names[first_idx],
            names[second_idx],
        )
        assert row["n"] == row["valid_count"] == len(features)
        assert row["mean_probability"] == pytest.approx(after.mean())
        assert row["flipped"] == np.sum((before >= 0.5) != (after >= 0.5))
