"""Streaming jobs that score and validate prediction requests.

A request can be redelivered at any time, so there is no watermark and every request id is
persisted on disk for deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.models.bundles import load_served_bundles
from cohortlens.operators.answers import score_requests, build_prediction_log
from cohortlens.operators.frames import checkpoint_dataframe
from cohortlens.sources.payloads import validate_requests, rejections
from cohortlens.sources.prediction_log import open_log
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_table_stream
from cohortlens.streaming.runner import run_stream, with_rocksdb_state_store


def stream_score_and_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score a stream of requests and append each valid one to ``predictions`` exactly once.

    Requests are deduplicated against the prediction log itself, so the stream is stateless.
    """
    bundles = load_served_bundles(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    requests = read_table_stream(
        spark, data_dir, "prediction_requests", files_per_batch
    )
    log_entries = build_prediction_log(
        score_requests(validate_requests(requests), bundles)
    )
    prediction_log = open_log(workspace)

    def get_new_entries(batch: DataFrame) -> DataFrame:
        return prediction_log.numbered(checkpoint_dataframe(batch.distinct()))

    run_stream(log_entries, {prediction_log: get_new_entries}, workspace / "progress")
    return (
        prediction_log.read()
        .filter("request_id IS NOT NULL")
        .select(log_entries.columns)
    )


def stream_quarantine_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route a stream of requests into ``accepted_requests`` and ``quarantined_requests``."""
    workspace = Workspace(spark, output_dir)
    session = with_rocksdb_state_store(spark)
    requests = read_table_stream(
        session, data_dir, "prediction_requests", files_per_batch
    )
    validated = validate_requests(requests.dropDuplicates(["request_id"]))
    quarantine = workspace.table("quarantined_requests", rejections(validated).schema)
    sinks = {
        workspace.table("accepted_requests"): _filter_accepted,
        quarantine: rejections,
    }
    run_stream(validated, sinks, workspace / "progress")
    return quarantine.read().drop("violations")


def _filter_accepted(checked: DataFrame) -> DataFrame:
    return checked.filter("accepted").drop("violations", "accepted")
