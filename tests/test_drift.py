import math

import pytest

from cohortlens.functions.sql import normal_cdf
from cohortlens.operators import drift
from cohortlens.operators.frames import create_small_dataframe
from tests.support import collect_sorted_rows

UNIFORM_HISTOGRAM = [10] * 10


def test_drift_status_uses_strict_thresholds(spark):
    cases = {
        "same": (100, 0.0, UNIFORM_HISTOGRAM, "ok"),
        "on_the_limit": (100, 0.05, UNIFORM_HISTOGRAM, "ok"),
        "shifted": (100, 0.06, UNIFORM_HISTOGRAM, "warn"),
        "far_shifted": (20, 0.11, UNIFORM_HISTOGRAM, "alert"),
        "tilted": (100, 0.0, [14] * 5 + [6] * 5, "warn"),
        "emptied_bin": (90, 0.0, [0] + [10] * 9, "alert"),
        "quiet": (19, 0.9, [19] + [0] * 9, "insufficient_data"),
    }
    current_df = create_small_dataframe(
        spark,
        [(name, *case) for name, case in cases.items()],
        "model_name string, n_predictions bigint, current_mean double, histogram array<bigint>, "
        "expected string",
    )
    baseline_df = create_small_dataframe(
        spark,
        [(name, 0.0, UNIFORM_HISTOGRAM) for name in cases],
        "model_name string, baseline_mean double, baseline_histogram array<bigint>",
    )
    results = {
        row["model_name"]: row
        for row in collect_sorted_rows(drift.assess_drift(current_df, baseline_df))
    }
    assert all(row["drift_status"] == row["expected"] for row in results.values())
    assert (
        results["same"]["psi"]
        == results["quiet"]["psi"]
        == results["quiet"]["current_mean"]
        == 0
    )
    assert results["tilted"]["psi"] == pytest.approx(0.2 * math.log(14 / 6))


def test_normal_cdf_is_accurate(spark):
    z_scores_df = spark.range(-120, 121).selectExpr("id / 10 AS z")
    for z, cdf in z_scores_df.selectExpr("z", normal_cdf("z")).collect():
        assert cdf == pytest.approx(math.erfc(-z / math.sqrt(2)) / 2, abs=1e-14)
