"""Ingestion and validation of cohort files and scoring requests, with invalid input quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.frames import aggregate, checkpoint_dataframe
from cohortlens.session import run_concurrently
from cohortlens.sources.payloads import validate_requests, rejections
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_table
from cohortlens.sources.uploads import (
    USABLE,
    validate_uploads,
    parse_uploads,
    extract_upload_records,
)


def upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file against the schema and report whether its labels are usable."""
    return validate_uploads(
        parse_uploads(read_table(spark, data_dir, "cohort_uploads"))
    )


def ingest_cohort_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read uploaded CSV files with differing headers into one table of student records.

    Appends new uploads to ``cohort_records`` and lists invalid files, with the rejection reason,
    in ``quarantined_files``.
    """
    uploads = checkpoint_dataframe(
        parse_uploads(read_table(spark, data_dir, "cohort_uploads"))
    )
    workspace = Workspace(spark, output_dir)
    records_table = workspace.table("cohort_records")
    invalid_uploads = validate_uploads(uploads).filter(f"verdict != '{USABLE}'")
    quarantined = invalid_uploads.selectExpr(
        "upload_id", "verdict AS reason", "missing_fields"
    )
    run_concurrently(
        spark,
        lambda: records_table.append(
            extract_upload_records(records_table.missing(uploads, ["upload_id"]))
        ),
        lambda: workspace.save("quarantined_files", quarantined),
    )
    return records_table.read()


def request_violation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rejected scoring requests by payload key and violation type.

    Writes ``valid_requests`` and ``quarantined_requests``.
    """
    requests = read_table(spark, data_dir, "prediction_requests").distinct()
    validated = checkpoint_dataframe(validate_requests(requests))
    _, quarantined = Workspace(spark, output_dir).save_all(
        valid_requests=validated.filter("accepted").drop(
            "payload", "violations", "accepted"
        ),
        quarantined_requests=rejections(validated),
    )
    return aggregate(
        quarantined.selectExpr("campus_id", "inline(violations)"),
        ["key_name", "violation"],
        requests="count(*)",
        campuses="count(DISTINCT campus_id)",
    )
