"""Filter cohorts and format their scores for reporting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.grades import (
    cgpa_filter_band,
    to_percentage,
    predicted_status,
    risk_tier,
)
from cohortlens.functions.sql import clamp, double, text

Filters = Mapping[str, str] | None

ALL = "ALL"

# Maps each cohort filter to the SQL expression that its value is compared with.
FILTERS = {
    "department": "department",
    "gender": "gender",
    "placement_training": "placement_training",
    "extracurricular_activities": "extracurricular_activities",
    "cgpa_band": cgpa_filter_band("cgpa"),
}

# Students below this placement probability, in tenths of a percent, are at critical risk.
CRITICAL_RISK_THRESHOLD_TENTHS = 400

# Competencies used in peer comparisons, and the factors that normalise them to a 0-100 scale.
COMPETENCY_SCALE_FACTORS = {
    "cgpa": 10,
    "ssc_percentage": 1,
    "hsc_percentage": 1,
    "aptitude_test_score": 1,
    "soft_skills_rating": 20,
    "projects": 33.3,
    "certifications": 33.3,
}


def filter_cohort(
    students_df: DataFrame,
    filters: Filters = None,
    student_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the students who match every filter exactly, restricted to ``student_ids`` if given.

    Filters set to ``ALL`` are ignored.
    """
    filters = filters or {}
    if unknown_filters := sorted(set(filters) - set(FILTERS)):
        raise ValueError(
            f"Unknown filters {unknown_filters}; choose from {list(FILTERS)}."
        )
    for name, value in filters.items():
        if value != ALL:
            students_df = students_df.filter(f"{FILTERS[name]} = {text(value)}")
    if student_ids is not None:
        students_df = students_df.filter(
            students_df["student_id"].isin(list(student_ids))
        )
    return students_df


def competency_score(name: str, value_expr: str) -> str:
    """Return SQL that normalises a value of the named competency to 0-100, with null as 0."""
    return f"coalesce({clamp(f'({value_expr} * {double(COMPETENCY_SCALE_FACTORS[name])})', 0, 100)}, 0D)"


def with_readiness_columns(scored_df: DataFrame) -> DataFrame:
    """Add the percentage, predicted status and risk tier derived from ``probability``."""
    return scored_df.selectExpr(
        "*",
        f"{to_percentage('probability')} AS placement_prob",
        f"{predicted_status('probability')} AS predicted_status",
        f"{risk_tier('probability')} AS risk_tier",
    )
