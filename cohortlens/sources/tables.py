"""Schemas and readers for the input tables, plus derived views shared across jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from cohortlens.fields import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    NUMERIC_FIELDS,
    PROFILE_COLUMNS,
)
from cohortlens.functions.labels import IS_LABELLED, LABEL_EXPR
from cohortlens.sources.storage import Location

MAX_LOOKUP_TABLE_BYTES = 64 << 20

# The fields that a policy scenario can adjust, each through a column named delta_<field>.
INTERVENTION_FIELDS = (
    "technical_skill_score",
    "aptitude_test_score",
    "attendance_percentage",
    "cgpa",
    "soft_skills_rating",
    "projects",
    "certifications",
    "internships",
)

_CATEGORY_COLUMNS = ", ".join(f"{name} string" for name in CATEGORICAL_COLUMNS)
_NUMERIC_COLUMNS = ", ".join(
    f"{field.name} {'bigint' if field.is_count else 'double'}"
    for field in NUMERIC_FIELDS
)
_STUDENT_COLUMNS = (
    f"student_id bigint, campus_id bigint, {_NUMERIC_COLUMNS}, {_CATEGORY_COLUMNS}, "
    "placement_status string"
)

SCHEMAS = {
    "students": _STUDENT_COLUMNS,
    "outcome_reports": f"report_id bigint, reported_at timestamp, {_STUDENT_COLUMNS}",
    "cohort_uploads": (
        "upload_id bigint, campus_id bigint, uploaded_at timestamp, file_name string, "
        "csv_text string"
    ),
    "prediction_requests": (
        "request_id bigint, campus_id bigint, received_at timestamp, payload string"
    ),
    "prediction_log": (
        "log_id bigint, logged_at timestamp, campus_id bigint, model_used string, "
        f"{', '.join(f'{name} double' for name in NUMERIC_COLUMNS)}, {_CATEGORY_COLUMNS}, "
        "probability_placed double, placement_status int"
    ),
    "legacy_log": (
        "log_id bigint, logged_at string, model_used string, cgpa double, ssc_marks double, "
        "hsc_marks double, aptitude_test_score double, soft_skills_rating double, "
        "internships double, projects double, workshops_certifications double, "
        "extracurricular_activities string, placement_training string, "
        "probability_placed double, placement_status int"
    ),
    "run_scores": (
        "example_id bigint, model_name string, split_name string, true_label int, "
        "probability double"
    ),
    "model_bundles": (
        "model_name string, model_family string, model_version string, created_at timestamp, "
        "intercept double, decision_threshold double, internships_max double, "
        "projects_max double, certifications_max double, work_experience_months_max double, "
        "baseline_f1 double, baseline_mean double, baseline_std double, "
        "baseline_histogram array<bigint>"
    ),
    "model_inputs": (
        "input_name string, input_no int, source_field string, category string, "
        "fill_value double, center double, spread double, coefficient double"
    ),
    "model_trees": (
        "tree_id bigint, model_name string, nodes array<struct<input_name: string, "
        "threshold: double, left_child: int, right_child: int, leaf_value: double, "
        "cover: double, gain: double>>"
    ),
    "policy_scenarios": (
        "scenario_name string, target_segment string, "
        + ", ".join(f"delta_{name} double" for name in INTERVENTION_FIELDS)
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _resolve_table_location(spark, data_dir, name).path
    )


def read_lookup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a lookup table, adding a broadcast hint if it is small enough on disk."""
    location = _resolve_table_location(spark, data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(location.path)
    return broadcast(df) if location.size() <= MAX_LOOKUP_TABLE_BYTES else df


def read_model_table(spark: SparkSession, data_dir: str, name: str) -> list[dict]:
    """Collect model parameters to the driver, raising if they are too large to send to every task."""
    location = _resolve_table_location(spark, data_dir, name)
    if location.size() > MAX_LOOKUP_TABLE_BYTES:
        raise ValueError(
            f"{location.path} exceeds the {MAX_LOOKUP_TABLE_BYTES} bytes a model may take."
        )
    return spark.read.schema(SCHEMAS[name]).parquet(location.path).toArrow().to_pylist()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, with its declared schema."""
    escaped_path = re.sub(
        r"([\\*?\[\]{}])", r"\\\1", _resolve_table_location(spark, data_dir, name).path
    )
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only as a glob; this one matches the exact path.
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def read_distinct_students(
    spark: SparkSession, data_dir: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read deduplicated students with their id, profile columns and any extra ``columns``."""
    students_df = read_table(spark, data_dir, "students").filter(where)
    return students_df.selectExpr("student_id", *columns, *PROFILE_COLUMNS).distinct()


def read_labelled_students(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated students that have a confirmed outcome, exposed as ``label``."""
    return read_distinct_students(
        spark, data_dir, *columns, f"{LABEL_EXPR} AS label", where=IS_LABELLED
    )


def read_candidate_scores(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    """Read distinct ``run_scores`` rows with a valid label and probability, in ``splits`` if given."""
    scores_df = read_table(spark, data_dir, "run_scores")
    if splits:
        scores_df = scores_df.filter(col("split_name").isin(*splits))
    valid_df = scores_df.filter(
        "true_label IN (0, 1) AND probability >= 0 AND probability <= 1"
    )
    return valid_df.withColumnRenamed("true_label", "label").distinct()


def _resolve_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    location = Location(spark, data_dir) / f"{name}.parquet"
    if not location.exists():
        raise FileNotFoundError(
            f"The input table {name} is missing: no {location.path}."
        )
    return location
