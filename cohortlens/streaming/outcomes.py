"""Streaming ingestion of outcome reports, which may be late, duplicated or corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.labels import IS_LABELLED, IS_UNLABELLED, LABEL_EXPR
from cohortlens.operators.frames import aggregate
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import KeyedTable, Workspace
from cohortlens.sources.tables import read_table_stream
from cohortlens.streaming.runner import run_stream, unchanged, with_rocksdb_state_store


def stream_merge_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each student's latest confirmed outcome into ``outcomes``.

    Reports without a valid label are appended to ``quarantined_reports``.
    """
    reports = read_table_stream(
        with_rocksdb_state_store(spark), data_dir, "outcome_reports", files_per_batch
    )
    report_columns = ("reported_at", "report_id", "campus_id")
    labelled = reports.filter(IS_LABELLED).selectExpr(
        "student_id", *report_columns, f"{LABEL_EXPR} AS label"
    )
    per_student = aggregate(
        labelled.dropDuplicates(["report_id"]),
        ["student_id"],
        newest=f"max(struct({', '.join(report_columns)}, label))",
        report_count="count(*)",
        conflicting="min(label) < max(label)",
    )
    latest_columns = (
        f"newest.{name}" for name in ("report_id", "reported_at", "campus_id", "label")
    )
    updates = per_student.select(
        "student_id", *latest_columns, "report_count", "conflicting"
    )
    unlabelled = reports.filter(IS_UNLABELLED).dropDuplicates(["report_id"])

    workspace = Workspace(spark, output_dir)
    outcomes = KeyedTable(workspace / "outcomes", ["student_id"], updates.schema)
    quarantine = workspace.table("quarantined_reports")
    checkpoint_root = workspace / "progress"
    run_concurrently(
        spark,
        lambda: run_stream(
            updates, {outcomes: unchanged}, checkpoint_root / "outcomes", "update"
        ),
        lambda: run_stream(
            unlabelled, {quarantine: unchanged}, checkpoint_root / "quarantine"
        ),
    )
    return outcomes.read()
