import math

import numpy as np
import pytest

from cohortlens.llm import quality_model
from cohortlens.operators.frames import checkpoint_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    generate_text,
)

# Transformations that turn a text into a low-quality example.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:20] * 30,
]


def make_corpus(start: int, end: int) -> list[dict]:
    """Generate documents in which every fourth text is corrupted."""
    texts = {n: generate_text(n, 20 + n % 90) for n in range(start, end)}
    return [
        make_doc(n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text))
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def described(spark):
    return checkpoint_dataframe(
        quality_model.with_text_statistics(
            make_documents_df(spark, make_corpus(0, 500) + EDGE_CASE_ROWS)
        )
    )


@pytest.fixture(scope="module")
def model(spark, described):
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 > 0) AS label")
    return quality_model.train_quality_model(described, labels, ridge=0.1)


def test_computes_statistics_for_short_text(spark):
    (row,) = collect(
        quality_model.with_text_statistics(
            make_documents_df(spark, [make_doc(1, "Go go go go.\nOK, #1")])
        )
    )
    size_features = [math.log1p(value) for value in (6, 14 / 6, 3)]
    ratio_features = [math.sqrt(count / 6) for count in (5, 0, 1, 1, 1, 2, 1, 1, 1, 1)]
    assert row["statistics"] == pytest.approx(size_features + ratio_features)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    frequencies = rng.normal(0, 1 / 2, (3, 20_000))
    features = quality_model.FourierFeatures(np.zeros(3), np.ones(3), frequencies)(
        points
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_aggregated_normal_equations_give_the_ridge_solution(described, model):
    rows = collect(described.filter("doc_id BETWEEN 0 AND 399"), "doc_id", "statistics")
    features = model.features(np.array([row["statistics"] for row in rows]))
    residuals = features @ model.weights - [row["doc_id"] % 4 > 0 for row in rows]
    np.testing.assert_allclose(
        residuals @ features, -0.1 * np.append(model.weights[:-1], 0), atol=1e-6
    )


def test_scores_held_out_and_edge_case_rows(described, model):
    scored = collect(quality_model.score_quality(described, model))
    assert len(scored) == 500 + len(EDGE_CASE_ROWS)
    for row in scored:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        if not (row["text"] or "").strip():
            assert row["score"] == 0
        if row["doc_id"] in range(400, 500):
            assert row["predicted"] == (row["doc_id"] % 4 > 0)


def test_isotonic_fit_matches_the_minimax_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 30)
    positives = rng.binomial(counts, np.linspace(0.2, 0.8, 30))
    knots, fitted_values = quality_model.fit_isotonic_curve(
        counts, counts * np.arange(30.0), positives
    )

    def positive_rate(first: int, last: int) -> float:
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    for k in range(30):
        expected = max(
            min(positive_rate(i, j) for j in range(k, 30)) for i in range(k + 1)
        )
        assert (knots[k], fitted_values[k]) == pytest.approx((k, expected))


def test_model_trained_without_labels_returns_neutral_score(spark, described):
    labels = spark.range(0).selectExpr("id AS doc_id", "1 AS label")
    model = quality_model.train_quality_model(described, labels)
    scores = collect(quality_model.score_quality(described, model), "score")
    assert {row["score"] for row in scores} == {0, 0.5}
