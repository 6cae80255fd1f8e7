import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cohortlens.llm.quality_rules import (
    COUNT_COLUMNS,
    compute_text_counts,
    apply_quality_rules,
)
from cohortlens.llm.robust_covariance import chi_square_quantile, with_robust_distances
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
    generate_text,
)


def count_by_hand(row: dict) -> dict:
    text = row["text"] or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return {"doc_id": row["doc_id"]} | dict(zip(COUNT_COLUMNS, counts))


def test_text_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b# ", "\n", "<é>\r\n"]
    rows = [
        make_doc(size, "".join(rng.choices(fragments, k=size))) for size in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        make_doc(200, "x " * 8),
        make_doc(201, "x " * 9),
        make_doc(202, "a b c d e f g h " * 2),
    ]
    actual = collect(
        compute_text_counts(make_documents_df(spark, rows), ["doc_id"]),
        "doc_id",
        *COUNT_COLUMNS
    )
    assert sort_rows(actual) == sort_rows(map(count_by_hand, rows))


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 2), (0.999, 6))]
    assert actual == pytest.approx([3.8415, 1.3863, 22.4577], abs=1e-4)


def test_robust_distances_resist_outlier_masking(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2000)
    outliers = rng.normal([2, -2], 0.2, (450, 2))
    points = np.vstack([inliers, outliers, inliers + 50, [[0, 0], [2, -2]]])
    sources = ["dirty"] * 2450 + [None] * 2000 + ["tiny"] * 2
    points_pdf = pd.DataFrame(
        {"x": points[:, 0], "y": points[:, 1], "source": sources}
    ).reset_index()
    points_pdf["lang"] = np.where(points_pdf.source.isna(), "bb", "aa")
    points_df = spark.createDataFrame(points_pdf)
    result = with_robust_distances(
        points_df, {"x": 0.01, "y": 0.01}, ["lang", "source"]
    ).toPandas()
    distances = result.sort_values("index").distance.to_numpy()
    threshold = chi_square_quantile(0.999, 2)
    true_distances = (inliers @ np.linalg.inv(covariance) * inliers).sum(1)
    assert (distances[:2000] < threshold).mean() > 0.99 and distances[
        2000:2450
    ].min() > threshold
    assert np.median(distances[2450:-2] / true_distances) == pytest.approx(1, abs=0.1)
    assert np.corrcoef(distances[2450:-2], true_distances)[0, 1] > 0.98
    # The "tiny" source has too few rows, so it falls back to the language-level estimate.
    assert distances[-2] < threshold < distances[-1]


def test_detects_outliers_relative_to_source_distribution(spark):
    rows = [make_doc(n, generate_text(n, 40 + n)) for n in range(60)]
    rows += [
        make_doc(100 + n, generate_text(n, 40 + n).replace(" ", " | "), source="tables")
        for n in range(60)
    ]
    rows += [
        make_doc(200, generate_text(0, 60).replace(" ", " | ")),
        make_doc(201, generate_text(0, 60).upper()),
    ]
    rows += [
        make_doc(202, generate_text(0, 19)),
        make_doc(203, generate_text(0, 30) + " again" * 14),
        *EDGE_CASE_ROWS,
    ]
    result = collect(apply_quality_rules(make_documents_df(spark, rows), min_group=30))
    assert len(result) == len(rows)
    failed_ids = {row["doc_id"] for row in result if row["base_failed"]}
    assert failed_ids == {202, 203, 9001, 9002, 9003, 9004, -9008, None}
    assert not any(
        row["kept"] or row["distance"] for row in result if row["base_failed"]
    )
    outlier_ids = {
        row["doc_id"] for row in result if not (row["kept"] or row["base_failed"])
    }
    assert outlier_ids == {200, 201, 9005}


def test_no_outliers_when_too_few_rows_to_estimate_covariance(spark):
    (row,) = collect(
        apply_quality_rules(
            make_documents_df(spark, [make_doc(1, generate_text(1, 20).upper())])
        )
    )
    assert row["kept"] and row["distance"] is None
