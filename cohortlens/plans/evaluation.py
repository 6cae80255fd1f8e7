"""Performance, fairness and robustness evaluation of the served models on labelled students."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.fields import CATEGORICAL_COLUMNS, CATEGORY_FIELDS
from cohortlens.functions.labels import IS_PLACED
from cohortlens.functions.sql import double, is_in, text
from cohortlens.models.bundles import ModelBundle, BundleError, load_served_bundles
from cohortlens.models.preprocessor import FillStrategy
from cohortlens.models.scoring import (
    score_perturbations,
    score_all_bundles,
    get_shared_preprocessor,
    with_probabilities,
)
from cohortlens.operators import fairness, metrics
from cohortlens.operators.frames import (
    aggregate,
    checkpoint_dataframe,
    create_small_dataframe,
)
from cohortlens.operators.profiling import aggregate_by_array_position
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_distinct_students, read_labelled_students

COMPARED_METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "average_precision",
    "brier",
)

_MODEL_KEYS = ["model_name"]
_PROBE_RESULT_SCHEMA = (
    "model_name string, probe string, first_input string, second_input string, n bigint, "
    "valid_count bigint, mean_probability double, flipped bigint"
)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the served models at their tuned thresholds and identify the best model per metric.

    Writes ``comparison``.
    """
    bundles = load_served_bundles(spark, data_dir)
    summary = metrics.evaluate_scores(
        _score_labelled_students(spark, data_dir, bundles),
        _MODEL_KEYS,
        _model_threshold_sql(bundles),
    )
    ranked = metrics.rank_models(summary, "model_name", COMPARED_METRICS)
    return Workspace(spark, output_dir).save("comparison", ranked)


def served_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served models' errors at their tuned thresholds using McNemar's test."""
    bundles = load_served_bundles(spark, data_dir)
    prediction_expr = (
        f"int(probability >= {_model_threshold_sql(bundles)}) AS predicted"
    )
    predictions = _score_labelled_students(spark, data_dir, bundles).selectExpr(
        "*", prediction_expr
    )
    return metrics.run_mcnemar_test(predictions, "student_id", "model_name")


def evaluate_at_risk_detection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate how well each served model detects at-risk (not placed) students.

    Writes ``comparison`` and ``roc_points``.
    """
    curve = metrics.compute_score_curve(
        _score_labelled_students(spark, data_dir, load_served_bundles(spark, data_dir)),
        _MODEL_KEYS,
    )
    comparison = metrics.summarise_curve(curve, _MODEL_KEYS).selectExpr(
        "model_name",
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision AS precision_placed",
        "recall AS recall_placed",
        "precision_at_risk",
        "recall_at_risk",
        "f1_weighted",
        "roc_auc",
    )
    workspace = Workspace(spark, output_dir)
    return workspace.save_all(
        comparison=comparison, roc_points=metrics.compute_roc_curve(curve, _MODEL_KEYS)
    )[0]


def audit_fairness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each served model's false-negative rates across student groups.

    Writes ``group_metrics``, and ``false_negative_rates`` with one column per model.
    """
    bundles = load_served_bundles(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    group_metrics = fairness.compute_group_metrics(
        _score_labelled_students(spark, data_dir, bundles),
        _MODEL_KEYS,
        CATEGORICAL_COLUMNS,
    )
    saved_metrics = workspace.save("group_metrics", group_metrics)
    workspace.save(
        "false_negative_rates", _pivot_rates_by_model(saved_metrics, bundles)
    )
    return saved_metrics


def false_negative_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false-negative rates with one row per group and one column per served model."""
    bundles = load_served_bundles(spark, data_dir)
    group_metrics = fairness.compute_group_metrics(
        _score_labelled_students(spark, data_dir, bundles),
        _MODEL_KEYS,
        CATEGORICAL_COLUMNS,
    )
    return _pivot_rates_by_model(group_metrics, bundles)


def equalize_group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-group thresholds matching the model's false-negative rate, and report their cost."""
    scored = _score_labelled_students(
        spark, data_dir, load_served_bundles(spark, data_dir)
    )
    checkpointed = checkpoint_dataframe(
        scored.select(*_MODEL_KEYS, "label", "probability", *CATEGORICAL_COLUMNS)
    )
    return fairness.find_equalising_thresholds(
        checkpointed, _MODEL_KEYS, CATEGORICAL_COLUMNS
    )


def fairness_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups with the highest and lowest false-negative rates per campus and model.

    Only the category values declared in ``CATEGORY_FIELDS`` are compared.
    """
    placed = read_distinct_students(spark, data_dir, "campus_id", where=IS_PLACED)
    scored = score_all_bundles(
        placed, load_served_bundles(spark, data_dir), FillStrategy.STORED
    )
    keys = ["campus_id", "model_name"]
    known_category_exprs = (
        f"if({is_in(f.name, f.values)}, {f.name}, NULL) AS {f.name}"
        for f in CATEGORY_FIELDS
    )
    categorised = scored.selectExpr(
        *keys, "1 AS label", "probability", *known_category_exprs
    )
    return fairness.compute_disparity(
        fairness.compute_group_metrics(categorised, keys, CATEGORICAL_COLUMNS), keys
    )


def robustness_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each served model returns valid probabilities for zeroed and outlier inputs.

    One probe zeroes the two highest-variance inputs; another sets the first of them to three
    times its maximum.
    """
    bundles = load_served_bundles(spark, data_dir)
    preprocessor = get_shared_preprocessor(bundles)
    models = [bundle.model for bundle in bundles]
    features = preprocessor.transform(
        checkpoint_dataframe(read_labelled_students(spark, data_dir))
    )
    single_row_check = with_probabilities(
        features.limit(1), models, "inputs", "scores"
    ).selectExpr("forall(scores, each -> each BETWEEN 0 AND 1) AS is_valid")
    input_stats, single_row_result = run_concurrently(
        spark,
        lambda: aggregate_by_array_position(
            features, "inputs", variance="var_samp(value)", top="max(value)"
        ),
        single_row_check.first,
    )
    if single_row_result and not single_row_result.is_valid:
        raise BundleError("A student who is scored alone gets no valid probability.")
    if not input_stats or input_stats[0].variance is None:
        return create_small_dataframe(spark, [], _PROBE_RESULT_SCHEMA)
    first, second = sorted(input_stats, key=lambda row: -round(row.variance, 4))[:2]
    probes = {
        "unchanged": {},
        "zeroed": {first.input_no: 0.0, second.input_no: 0.0},
        "outlier": {first.input_no: 3 * first.top},
    }
    input_names = (preprocessor.names[row.input_no] for row in (first, second))
    return aggregate(
        score_perturbations(features, bundles, probes),
        ["model_name", "probe"],
        first_input=text(next(input_names)),
        second_input=text(next(input_names)),
        n="count(*)",
        valid_count="count_if(probability >= 0 AND probability <= 1)",
        mean_probability="avg(probability)",
        flipped="count_if((probability >= 0.5D) != (original >= 0.5D))",
    )


def _score_labelled_students(
    spark: SparkSession, data_dir: str, bundles: Sequence[ModelBundle]
) -> DataFrame:
    return score_all_bundles(
        read_labelled_students(spark, data_dir), bundles, FillStrategy.STORED
    )


def _model_threshold_sql(bundles: Sequence[ModelBundle]) -> str:
    when_clauses = " ".join(
        f"WHEN {text(bundle.name)} THEN {double(bundle.threshold)}"
        for bundle in bundles
    )
    return f"CASE model_name {when_clauses} END"


def _pivot_rates_by_model(
    group_metrics: DataFrame, bundles: Sequence[ModelBundle]
) -> DataFrame:
    grouped = group_metrics.groupBy("attribute", "group_value")
    return grouped.pivot("model_name", [bundle.name for bundle in bundles]).max(
        "false_negative_rate"
    )
