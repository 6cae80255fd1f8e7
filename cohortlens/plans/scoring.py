"""Batch scoring of students, uploaded files and requests with the served models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from cohortlens.fields import PROFILE_COLUMNS
from cohortlens.functions.grades import risk_grade
from cohortlens.functions.labels import LABEL_EXPR
from cohortlens.functions.sql import array, text
from cohortlens.models.bundles import load_served_bundle, load_served_bundles
from cohortlens.models.classifiers import BOOSTED, FOREST, LOGISTIC
from cohortlens.models.preprocessor import FillStrategy
from cohortlens.models.scoring import score, score_all_bundles
from cohortlens.operators import metrics
from cohortlens.operators.answers import score_requests, build_prediction_log
from cohortlens.operators.cohorts import with_readiness_columns
from cohortlens.operators.frames import checkpoint_dataframe
from cohortlens.session import run_concurrently
from cohortlens.sources.payloads import validate_requests, rejections
from cohortlens.sources.prediction_log import open_log
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import (
    read_distinct_students,
    read_labelled_students,
    read_table,
)
from cohortlens.sources.uploads import (
    USABLE,
    validate_uploads,
    parse_uploads,
    extract_upload_records,
    load_usable_uploads,
)

# Tie-break order for models with the same ROC AUC on a cohort; earlier families are preferred.
PREFERRED_FAMILIES = (FOREST, LOGISTIC, BOOSTED)

_logger = logging.getLogger(__name__)


def score_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every student with every served model and assign a risk grade."""
    bundles = load_served_bundles(spark, data_dir)
    return score_all_bundles(
        read_distinct_students(spark, data_dir), bundles, FillStrategy.ZERO
    ).selectExpr(
        "student_id",
        "model_name",
        "probability",
        "int(probability >= 0.5D) AS predicted",
        f"{risk_grade('probability')} AS risk_grade",
    )


def score_uploaded_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
) -> DataFrame:
    """Predict the placement likelihood, status and risk tier of every record in valid uploads.

    Writes ``scored_records``, and lists the invalid files in ``unscored_files``.
    """
    bundle = load_served_bundle(spark, data_dir, model)
    workspace = Workspace(spark, output_dir)
    records = extract_upload_records(load_usable_uploads(data_dir, workspace))
    scored = with_readiness_columns(score(records, bundle, FillStrategy.ZERO))
    id_columns = ("upload_id", "row_no", "campus_id", "student_id")
    return workspace.save(
        "scored_records",
        scored.select(*id_columns, "placement_prob", "predicted_status", "risk_tier"),
    )


def benchmark_uploaded_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Benchmark the served models on each uploaded cohort and flag the best by ROC AUC.

    Files without usable labels fall back to the default cohort's metrics, which are computed once.
    Writes ``benchmarks``, which also includes the confusion matrix counts.
    """
    parsed = parse_uploads(read_table(spark, data_dir, "cohort_uploads"))
    bundles, uploads = run_concurrently(
        spark,
        lambda: load_served_bundles(spark, data_dir),
        lambda: checkpoint_dataframe(parsed),
    )
    valid_uploads = (
        validate_uploads(uploads)
        .filter(f"verdict = '{USABLE}'")
        .select("upload_id", "has_labels")
    )
    records = extract_upload_records(uploads, labelled_only=True).selectExpr(
        "'upload' AS label_source",
        "upload_id",
        f"{LABEL_EXPR} AS label",
        *PROFILE_COLUMNS,
    )
    default_cohort = read_labelled_students(spark, data_dir).selectExpr(
        "'students' AS label_source", "0L AS upload_id", "label", *PROFILE_COLUMNS
    )
    scored = score_all_bundles(
        records.unionByName(default_cohort), bundles, FillStrategy.ZERO
    )
    keys = ["upload_id", "model_name", "label_source"]
    confusion_columns = ["tp", "fp", "fn", "tn"]
    metric_columns = ["n", "roc_auc", "precision", "recall", "f1"]
    summary = checkpoint_dataframe(
        metrics.evaluate_scores(scored, keys).select(
            *keys, *metric_columns, *confusion_columns
        )
    )

    sorted_bundles = sorted(
        bundles, key=lambda bundle: PREFERRED_FAMILIES.index(bundle.model.family)
    )
    model_names_expr = array(text(bundle.name) for bundle in sorted_bundles)
    # Safe to broadcast: there is only one row per served model.
    default_metrics = broadcast(
        summary.filter("label_source = 'students'").drop("upload_id")
    )
    fallback_metrics = (
        valid_uploads.filter("NOT has_labels")
        .selectExpr(
            "upload_id",
            f"explode({model_names_expr}) AS model_name",
            "'students' AS label_source",
        )
        .join(default_metrics, ["model_name", "label_source"], "left")
        .fillna(0, ["n", "precision", "recall", "f1", *confusion_columns])
    )
    order_by = f"round(roc_auc, 6) DESC NULLS LAST, array_position({model_names_expr}, model_name)"
    benchmarks = (
        summary.filter("label_source = 'upload'")
        .unionByName(fallback_metrics)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY upload_id ORDER BY {order_by}) = 1 AS is_best",
        )
    )
    return (
        Workspace(spark, output_dir)
        .save("benchmarks", benchmarks)
        .drop(*confusion_columns)
    )


def score_prediction_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a batch of JSON prediction requests, each with its requested model.

    Writes ``answers`` and ``rejected_requests``, then appends to the ``predictions`` log. The
    responses are returned even if the log write fails.
    """
    requests = read_table(spark, data_dir, "prediction_requests").distinct()
    bundles, validated = run_concurrently(
        spark,
        lambda: load_served_bundles(spark, data_dir),
        lambda: checkpoint_dataframe(validate_requests(requests)),
    )
    workspace = Workspace(spark, output_dir)
    responses, rejected = workspace.save_all(
        answers=score_requests(validated, bundles).drop("payload", "violations"),
        rejected_requests=rejections(validated),
    )
    try:
        prediction_log = open_log(workspace)
        prediction_log.append(prediction_log.numbered(build_prediction_log(responses)))
    except Exception:
        _logger.exception("The answers are saved, but could not be logged.")
    accepted_responses = responses.select(
        "request_id",
        "accepted",
        "model_used",
        "placement_status",
        "placement_label",
        "probability_placed",
        "probability_not_placed",
        "risk_level",
    )
    rejected_responses = rejected.selectExpr("request_id", "false AS accepted")
    return accepted_responses.unionByName(rejected_responses, allowMissingColumns=True)
