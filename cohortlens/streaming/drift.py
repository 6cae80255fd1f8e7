"""Streaming jobs that incrementally update drift tables from the prediction log.

Late data is always included, so there is no watermark. State still stays small: one histogram per
model and day or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.sql import utc_date
from cohortlens.models.bundles import describe_served_models
from cohortlens.operators import drift
from cohortlens.operators.drift import DEFAULT_WINDOW, DRIFT_COLUMNS
from cohortlens.sources.storage import KeyedTable, Workspace
from cohortlens.sources.tables import read_lookup, read_table_stream
from cohortlens.streaming.runner import run_stream, unchanged

_CAMPUS_STATUS_SCHEMA = (
    "campus_id bigint, model_name string, latest_log_id bigint, n_predictions bigint, "
    "current_mean double, mean_shift double, psi double, drift_status string, "
    "recent array<struct<log_id: bigint, probability: double>>"
)


def stream_daily_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each model's daily histogram and mean probability into ``daily_histogram``."""
    keys = ["model_used", "log_date", "bin_no"]
    daily_df = drift.compute_score_distributions(
        _scores(spark, data_dir, files_per_batch), ["model_name", "log_date"]
    )
    bins_df = daily_df.selectExpr(
        "model_name AS model_used",
        "log_date",
        "posexplode(histogram) AS (bin_no, n)",
        "n_predictions AS day_count",
        "current_mean AS day_mean",
    )
    return _upsert_stream(
        bins_df.filter("n > 0"), Workspace(spark, output_dir), "daily_histogram", keys
    )


def stream_sliding_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    days: int = 7,
) -> DataFrame:
    """Upsert each served model's drift over windows that slide daily into ``sliding_drift``."""
    window = F.window("logged_at", f"{days} days", "1 day")
    windowed_df = drift.compute_score_distributions(
        _scores(spark, data_dir, files_per_batch), ["model_name", window]
    )
    drift_df = drift.assess_drift(
        windowed_df, describe_served_models(spark, data_dir, read_lookup)
    ).selectExpr(
        "model_name", f"{utc_date('window.start')} AS window_start", *DRIFT_COLUMNS
    )
    keys = ["model_name", "window_start"]
    return _upsert_stream(drift_df, Workspace(spark, output_dir), "sliding_drift", keys)


def stream_campus_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert the drift status of each campus and model into ``campus_drift``.

    Each status row stores the predictions it was computed from. A micro-batch is reduced to its
    latest predictions before being shuffled together with the stored ones, so even a skewed campus
    sends at most a few windows of rows to any task.
    """
    drift.validate_window_size(window)
    keys = ["campus_id", "model_name"]
    baselines_df = describe_served_models(spark, data_dir, read_lookup)
    workspace = Workspace(spark, output_dir)
    status_table = KeyedTable(workspace / "campus_drift", keys, _CAMPUS_STATUS_SCHEMA)

    def recompute_drift(batch_df: DataFrame) -> DataFrame:
        affected_df = status_table.read().join(
            batch_df.select(*keys).distinct(), keys, "left_semi"
        )
        candidates_df = batch_df.unionByName(
            affected_df.selectExpr(*keys, "inline(recent)")
        )
        distributions_df = drift.compute_score_distributions(
            drift.get_latest_scores(candidates_df, keys, window),
            keys,
            latest_log_id="max(log_id)",
            recent="collect_list(struct(log_id, probability))",
        )
        return drift.assess_drift(distributions_df, baselines_df).select(
            *keys, "latest_log_id", *DRIFT_COLUMNS, "recent"
        )

    scores_df = _scores(spark, data_dir, files_per_batch).select(
        *keys, "log_id", "probability"
    )
    run_stream(scores_df, {status_table: recompute_drift}, workspace / "progress")
    return status_table.read().drop("recent")


def _scores(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return drift.select_logged_scores(
        read_table_stream(spark, data_dir, "prediction_log", files_per_batch)
    )


def _upsert_stream(
    updates_df: DataFrame, workspace: Workspace, name: str, keys: list[str]
) -> DataFrame:
    table = KeyedTable(workspace / name, keys, updates_df.schema)
    run_stream(updates_df, {table: unchanged}, workspace / "progress", "update")
    return table.read()
