"""Tests that incrementally built tables match the result of a single batch run."""

import random

import pytest

from cohortlens.cli import discover_jobs
from cohortlens.plans import scoring
from cohortlens.sources.storage import Table, Workspace
from cohortlens.streaming import requests, runner
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
)

JOBS = discover_jobs()


def make_shuffled_batches(
    data_dir: str, table: str, num_batches: int
) -> list[list[dict]]:
    rows = read_table_rows(data_dir, table)
    random.Random(0).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


@pytest.fixture
def run_with_a_crash(spark, small_data, data_dir, output_dir, monkeypatch):
    """Stream a table as three files, crashing once between a micro-batch's write and its commit."""
    write_batch = runner.write_batch

    def write_then_crash(sinks, batch, batch_id):
        write_batch(sinks, batch, batch_id)
        if batch_id == 1:
            raise InterruptedError("made-up crash")

    def run(job, table: str, with_duplicates: bool):
        first, second, third = make_shuffled_batches(small_data, table, 3)
        append_parquet_file(data_dir, table, first)
        append_parquet_file(data_dir, table, second)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(runner, "write_batch", write_then_crash)
            job(spark, data_dir, output_dir, files_per_batch=1)
        append_parquet_file(
            data_dir, table, third + (first + second if with_duplicates else [])
        )
        return job(spark, data_dir, output_dir, files_per_batch=1)

    return run


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_daily_histogram", "prediction_log"),
        ("stream_sliding_drift", "prediction_log"),
        ("stream_campus_drift", "prediction_log"),
        ("stream_merge_outcomes", "outcome_reports"),
    ],
)
def test_incremental_tables_handle_out_of_order_data_and_crash(
    run_with_a_crash, small_data, job, table
):
    result_df = run_with_a_crash(
        JOBS[job], table, with_duplicates=table == "outcome_reports"
    )
    assert_matches_sql(result_df, job, small_data)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (requests.stream_score_and_log, "predictions"),
        (requests.stream_quarantine_requests, "rejected_requests"),
    ],
)
def test_streamed_requests_are_written_exactly_once(
    spark, run_with_a_crash, small_data, tmp_path, job, table
):
    streamed_df = run_with_a_crash(job, "prediction_requests", with_duplicates=True)
    batch_output_dir = str(tmp_path / "at_once")
    scoring.score_prediction_requests(spark, small_data, batch_output_dir)
    expected_df = (
        Workspace(spark, batch_output_dir).load(table).select(streamed_df.columns)
    )
    assert_same_rows(streamed_df.toArrow(), expected_df.toArrow())
