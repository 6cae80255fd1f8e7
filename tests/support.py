"""Helpers for building small input tables and for comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.plans.sql import load_job_sql
from cohortlens.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

# Synthetic student profile; tests override individual fields.
DEFAULT_PROFILE = {
    "cgpa": 7.4,
    "ssc_percentage": 66.0,
    "hsc_percentage": 78.0,
    "degree_percentage": 70.0,
    "aptitude_test_score": 82.0,
    "technical_skill_score": 61.0,
    "soft_skills_rating": 3.5,
    "attendance_percentage": 72.0,
    "backlogs": 2,
    "internships": 1,
    "projects": 3,
    "certifications": 2,
    "work_experience_months": 9,
    "gender": "Female",
    "placement_training": "Yes",
    "extracurricular_activities": "No",
    "department": "IT",
}
NULL_PROFILE = dict.fromkeys(DEFAULT_PROFILE)


def make_student(student_id: int, status: str | None = "Placed", **overrides) -> dict:
    return {
        "student_id": student_id,
        "campus_id": 1,
        **DEFAULT_PROFILE,
        "placement_status": status,
    } | overrides


def make_report(
    report_id: int,
    student_id: int,
    day: float,
    status: str | None = "Placed",
    **overrides,
):
    metadata = {"report_id": report_id, "reported_at": START_TIME + timedelta(days=day)}
    return metadata | make_student(student_id, status, **overrides)


def make_prediction(
    log_id: int, probability: float | None, day: float = 0, **overrides
) -> dict:
    entry = {
        "log_id": log_id,
        "logged_at": START_TIME + timedelta(days=day),
        "campus_id": 1,
    }
    return (
        entry | {"model_used": "xgboost", "probability_placed": probability} | overrides
    )


def make_request(request_id: int, payload: str | None) -> dict:
    return {
        "request_id": request_id,
        "campus_id": 1,
        "received_at": START_TIME,
        "payload": payload,
    }


def upload(upload_id: int, csv_text: str | None) -> dict:
    return {
        "upload_id": upload_id,
        "campus_id": 1,
        "uploaded_at": START_TIME,
        "csv_text": csv_text,
    }


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Sequence[Mapping]
) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)


def update_model_bundles(data_dir: str, family: str, **overrides) -> None:
    path = Path(data_dir) / "model_bundles.parquet"
    for file in path.glob("*.parquet") if path.is_dir() else [path]:
        table = pq.read_table(file)
        rows = [
            row | overrides if row["model_family"] == family else row
            for row in table.to_pylist()
        ]
        pq.write_table(pa.Table.from_pylist(rows, table.schema), file)


def read_table_rows(data_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, job: str, data_dir: Path | str) -> None:
    assert_same_rows(df.toArrow(), run_sql(data_dir, load_job_sql(job)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, in any order. Trailing columns may be omitted."""
    unmatched = [list(row) for row in df.collect()]
    for expected_row in expected:
        matches = [
            row
            for row in unmatched
            if _is_close(row[: len(expected_row)], list(expected_row))
        ]
        assert matches, f"{expected_row} is not among {unmatched}"
        unmatched.remove(matches[0])
    assert not unmatched


def find_shuffle_exchanges(df: DataFrame) -> list[str]:
    """Return the shuffle Exchange lines of the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return re.findall(r"\bExchange .*", plan.getvalue())


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute exact ROC-AUC by comparing every positive-negative pair."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1).mean() / 2
    )


def reference_f1(labels: np.ndarray, predicted: np.ndarray) -> float:
    return float(
        2
        * np.sum(predicted & (labels == 1))
        / max(np.sum(predicted) + np.sum(labels), 1)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
