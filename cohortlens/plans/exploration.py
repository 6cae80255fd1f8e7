"""Exploratory reports on the raw tables, including duplicate rows and invalid values."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlens.fields import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PROFILE_COLUMNS
from cohortlens.functions.labels import IS_UNLABELLED, IS_PLACED_NORMALIZED
from cohortlens.operators import profiling
from cohortlens.operators.frames import aggregate
from cohortlens.sources.tables import read_table

COUNT_FIELDS = ("internships", "projects", "certifications")
SCORE_FIELDS = (
    "cgpa",
    "ssc_percentage",
    "hsc_percentage",
    "aptitude_test_score",
    "soft_skills_rating",
)

_logger = logging.getLogger(__name__)


def profile_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set's row, null and duplicate counts, and numeric summary statistics."""
    students = read_table(spark, data_dir, "students")
    _logger.info("students has %d columns: %s", len(students.columns), students.dtypes)
    value_counts = profiling.count_values(students, NUMERIC_COLUMNS, "double")
    numeric_stats = profiling.describe_value_counts(
        value_counts, ["field_name"], parts=4
    ).selectExpr(
        "field_name AS column_name",
        "mean",
        "if(n > 1, sqrt(squares / (n - 1)), NULL) AS std",
        "edges[0] AS min_value",
        "edges[1] AS q1",
        "edges[2] AS median",
        "edges[3] AS q3",
        "edges[4] AS max_value",
    )
    quality_counts = profiling.count_nulls_and_duplicates(
        students, [*PROFILE_COLUMNS, "placement_status"]
    )
    return quality_counts.select(
        "column_name", "row_count", "duplicate_rows", "null_count"
    ).join(numeric_stats, "column_name", "left")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank categorical and outcome values to expose inconsistent spellings."""
    students = read_table(spark, data_dir, "students")
    return profiling.compute_value_distribution(
        students, [*CATEGORICAL_COLUMNS, "placement_status"]
    )


def unlabelled_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, students and campuses for each placement status that does not map to a label."""
    return aggregate(
        read_table(spark, data_dir, "students").filter(IS_UNLABELLED),
        ["placement_status"],
        row_count="count(*)",
        students="count(DISTINCT student_id)",
        campuses="count(DISTINCT campus_id)",
    )


def placement_rate_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the outcome against each categorical and count field, as row percentages."""
    students = read_table(spark, data_dir, "students")
    fields = [*CATEGORICAL_COLUMNS, *COUNT_FIELDS]
    return profiling.count_matches_by_value(
        students, fields, IS_PLACED_NORMALIZED, "string"
    ).selectExpr(
        "field_name",
        "value AS field_value",
        "n",
        "hits AS placed",
        "100D * hits / n AS placed_pct",
        "100D * (n - hits) / n AS not_placed_pct",
    )


def placement_rate_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement rate for each exact quintile of each continuous score."""
    students = read_table(spark, data_dir, "students")
    bins = profiling.count_matches_by_quantile(
        students, SCORE_FIELDS, IS_PLACED_NORMALIZED, parts=5
    )
    return bins.selectExpr("*", "hits AS placed", "100D * hits / n AS placed_pct").drop(
        "hits"
    )


def field_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median of every numeric field by placement status."""
    students = read_table(spark, data_dir, "students").filter(
        "placement_status IS NOT NULL"
    )
    value_counts = profiling.count_values(
        students, NUMERIC_COLUMNS, "double", ["placement_status"]
    )
    keys = ["field_name", "placement_status"]
    summary = profiling.describe_value_counts(value_counts, keys, parts=2)
    return summary.selectExpr(*keys, "n", "mean", "edges[1] AS median")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric fields, and rank them by their correlation with placement."""
    students = read_table(spark, data_dir, "students")
    variables = students.selectExpr(
        *NUMERIC_COLUMNS, f"int({IS_PLACED_NORMALIZED}) AS placed"
    )
    is_ranked = "field_b = 'placed' AND field_a != 'placed' AND correlation IS NOT NULL"
    rank_expr = f"row_number() OVER (PARTITION BY {is_ranked} ORDER BY correlation DESC, field_a)"
    return profiling.compute_correlations(variables, variables.columns).selectExpr(
        "*", f"CASE WHEN {is_ranked} THEN {rank_expr} END AS outcome_rank"
    )


def approximate_log_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of each model's logged inputs and probabilities in one sort-free pass."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return profiling.sketch_quartiles(
        prediction_log, ["model_used"], [*NUMERIC_COLUMNS, "probability_placed"]
    )
