import numpy as np
import pytest

from cohortlens.models.classifiers import sigmoid
from cohortlens.plans import candidates
from tests.support import (
    append_parquet_file,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)

VALID_SCORES_SQL = """SELECT DISTINCT * FROM run_scores
    WHERE true_label IN (0, 1) AND probability BETWEEN 0 AND 1 ORDER BY example_id"""


@pytest.fixture(scope="module")
def scores_dir(new_data_dir, small_data):
    """Write the generated scores plus near-tied, separable, constant and test-only candidates."""
    rng = np.random.default_rng(0)
    synthetic_scores = {
        ("crowded", "validation"): [
            (n % 2, 0.5 + 1e-5 * (n % 2 + rng.normal())) for n in range(60)
        ],
        ("crowded", "test"): [
            (n % 2, 0.5001 + 1e-7 * (n % 2 + rng.normal())) for n in range(60)
        ],
        ("separable", "validation"): [(0, 0.1), (0, 0.2), (1, 0.8)],
        ("separable", "test"): [(0, 0.0), (1, 0.5), (1, 1.0)],
        ("constant", "validation"): [(0, 0.4), (1, 0.4)],
        ("constant", "test"): [(1, 0.9)],
        ("untuned", "test"): [(1, 0.3), (0, 0.3)],
    }
    rows = [
        (*key, *score) for key, scores in synthetic_scores.items() for score in scores
    ]
    columns = ("example_id", "model_name", "split_name", "true_label", "probability")
    data_dir = new_data_dir()
    append_parquet_file(
        data_dir, "run_scores", read_table_rows(small_data, "run_scores")
    )
    append_parquet_file(
        data_dir,
        "run_scores",
        [dict(zip(columns, (i, *row))) for i, row in enumerate(rows)],
    )
    return data_dir


@pytest.fixture(scope="module")
def groups(scores_dir):
    return dict(
        list(
            run_sql(scores_dir, VALID_SCORES_SQL)
            .to_pandas()
            .groupby(["model_name", "split_name"])
        )
    )


def reference_isotonic_calibration(validation, scores) -> np.ndarray:
    """Fit isotonic regression with the max-min formula and interpolate it at `scores`."""
    points = validation.groupby("probability").true_label.agg(["sum", "count"])
    cum_pos, cum_count = (
        np.append(0, points[name].cumsum()) for name in ("sum", "count")
    )
    fitted = [
        (
            (cum_pos[i + 1 :] - cum_pos[: i + 1, None])
            / (cum_count[i + 1 :] - cum_count[: i + 1, None])
        )
        .min(1)
        .max()
        for i in range(len(points))
    ]
    return np.interp(scores, points.index, fitted)


def reference_sigmoid_calibration(validation, scores) -> np.ndarray:
    n_pos = validation.true_label.sum()
    n_neg = (1 - validation.true_label).sum()
    targets = np.where(
        validation.true_label, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
    )
    mean = validation.probability.mean()
    std = validation.probability.std()
    design = np.column_stack(
        [(validation.probability - mean) / std, np.ones(len(targets))]
    )
    weights = np.zeros(2)
    for _ in range(5000):
        weights -= 2 * design.T @ (sigmoid(design @ weights) - targets) / len(targets)
    return sigmoid(weights[0] * (scores - mean) / std + weights[1])


def test_approximate_auc_bounds_contain_exact_auc(spark, scores_dir, groups):
    estimates = collect_sorted_rows(candidates.approximate_roc_auc(spark, scores_dir))
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row["model_name"], row["split_name"]]
        assert (row["positives"], row["negatives"]) == (
            sum(group.true_label),
            sum(1 - group.true_label),
        )
        if group.true_label.nunique() < 2:
            assert row["auc_estimate"] is row["auc_low"] is row["auc_high"] is None
            continue
        exact_auc = pairwise_auc(group.true_label, group.probability)
        assert abs(row["auc_estimate"] - exact_auc) <= 0.002
        assert row["auc_low"] - 1e-9 <= exact_auc <= row["auc_high"] + 1e-9
        assert row["auc_high"] - row["auc_low"] <= 0.004


def test_isotonic_calibration_matches_reference_fit(spark, scores_dir, groups):
    result = (
        candidates.isotonic_calibration(spark, scores_dir)
        .toPandas()
        .sort_values("example_id")
    )
    assert set(result.model_name) == {
        model for model, split in groups if split == "test"
    }
    for model, group in result.groupby("model_name"):
        assert list(group.example_id) == list(groups[model, "test"].example_id)
        if model == "untuned":
            assert group.calibrated.isna().all()
        else:
            expected = reference_isotonic_calibration(
                groups[model, "validation"], group.probability
            )
            np.testing.assert_allclose(group.calibrated, expected, atol=1e-12)


def test_brier_scores_match_reference_calibrators(spark, scores_dir, groups):
    results = collect_sorted_rows(candidates.compare_calibrators(spark, scores_dir))
    models = {model for model, _ in groups} - {"constant", "untuned"}
    assert {row["model_name"] for row in results} == models
    for row in results:
        validation, test = (
            groups[row["model_name"], split] for split in ("validation", "test")
        )
        expected = {
            "brier_raw": test.probability,
            "brier_sigmoid": reference_sigmoid_calibration(
                validation, test.probability
            ),
            "brier_isotonic": reference_isotonic_calibration(
                validation, test.probability
            ),
        }
        for metric, probabilities in expected.items():
            assert row[metric] == pytest.approx(
                np.mean((probabilities - test.true_label) ** 2), abs=1e-9
            )
