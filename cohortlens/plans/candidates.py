"""Jobs that evaluate candidate models using the scores recorded during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortlens.fields import NOT_PLACED, PLACED
from cohortlens.operators import calibration, metrics, thresholds
from cohortlens.operators.frames import aggregate, broadcast_if_small
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_candidate_scores

# A train/test ROC-AUC gap of at least this size is flagged for investigation.
MAX_TRAIN_TEST_AUC_GAP = 0.01
# Manual review of a cohort by staff is assumed to identify 30% of at-risk students.
MANUAL_RECALL_TENTHS = 3

_MODEL_KEYS = ["model_name"]


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's precision, recall and F1 per class, with macro and weighted means."""
    return metrics.build_classification_report(
        _load_test_scores(spark, data_dir), _MODEL_KEYS, PLACED, NOT_PLACED
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's exact ROC curve, flagging about 30 points for plotting."""
    return metrics.compute_roc_curve(
        metrics.compute_score_curve(_load_test_scores(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's exact precision-recall curve and its average precision."""
    curve_df = metrics.compute_score_curve(
        _load_test_scores(spark, data_dir), _MODEL_KEYS
    )
    return metrics.compute_precision_recall_curve(curve_df, _MODEL_KEYS)


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's predicted probabilities with observed placement rates per bin."""
    return metrics.compute_reliability_curve(
        _load_test_scores(spark, data_dir), _MODEL_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 200 decision thresholds per candidate and flag the one with the best F1."""
    sweep_df = thresholds.mark_best(
        thresholds.sweep(_load_test_scores(spark, data_dir), _MODEL_KEYS), _MODEL_KEYS
    )
    count_cols = ("tp", "fp", "fn", "tn")
    metric_cols = ("precision", "recall", "f1")
    return sweep_df.select(
        "model_name", "cut_no", "threshold", *count_cols, *metric_cols, "is_best"
    )


def threshold_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of missed at-risk students and false alarms at each of 200 thresholds."""
    return thresholds.sweep(_load_test_scores(spark, data_dir), _MODEL_KEYS).selectExpr(
        "model_name",
        "cut_no",
        "threshold",
        "cost",
        "fp AS missed",
        "fn AS false_alarms",
        "fp + tn AS at_risk",
        "tn AS caught",
    )


def cost_threshold_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each candidate's minimum-cost threshold and compare it with manual review.

    ``additional`` counts the at-risk students identified beyond the manual estimate. Writes the
    full ``cost_curve``.
    """
    cost_curve_df = Workspace(spark, output_dir).save(
        "cost_curve", threshold_cost_curve(spark, data_dir)
    )
    manual_estimate = f"{MANUAL_RECALL_TENTHS} * at_risk div 10"
    min_cost_df = thresholds.cheapest_cut(cost_curve_df, _MODEL_KEYS).drop("cut_no")
    return min_cost_df.selectExpr(
        "*",
        f"{manual_estimate} AS manual_estimate",
        f"greatest(caught - {manual_estimate}, 0) AS additional",
    )


def paired_model_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run McNemar's test on every pair of candidates, each at its best-F1 threshold.

    Writes ``paired_tests``.
    """
    scores_df = _load_test_scores(spark, data_dir)
    best_thresholds_df = thresholds.best_f1_cut(
        thresholds.sweep(scores_df, _MODEL_KEYS), _MODEL_KEYS
    )
    with_threshold_df = scores_df.join(
        broadcast_if_small(best_thresholds_df.select("model_name", "threshold")),
        _MODEL_KEYS,
    )
    predictions_df = with_threshold_df.selectExpr(
        "*", "int(probability >= threshold) AS predicted"
    )
    results_df = metrics.run_mcnemar_test(predictions_df, "example_id", "model_name")
    return Workspace(spark, output_dir).save("paired_tests", results_df)


def overfit_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidates whose train/test ROC-AUC gap suggests overfitting or data leakage."""
    scores_df = read_candidate_scores(spark, data_dir, "train", "test")
    train_test_auc_df = aggregate(
        metrics.evaluate_scores(scores_df, ["model_name", "split_name"]),
        _MODEL_KEYS,
        train_rows="sum(if(split_name = 'train', n, 0))",
        test_rows="sum(if(split_name = 'test', n, 0))",
        train_auc="max(roc_auc) FILTER (WHERE split_name = 'train')",
        test_auc="max(roc_auc) FILTER (WHERE split_name = 'test')",
    )
    verdict_expr = f"""CASE WHEN gap IS NULL THEN 'unknown'
        WHEN abs(gap) < {MAX_TRAIN_TEST_AUC_GAP}D THEN 'fine' ELSE 'investigate' END"""
    gaps_df = train_test_auc_df.selectExpr("*", "train_auc - test_auc AS gap")
    return gaps_df.selectExpr("*", f"{verdict_expr} AS verdict")


def approximate_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC per candidate and split, with guaranteed bounds, without sorting scores."""
    scores_df = read_candidate_scores(spark, data_dir)
    return metrics.estimate_roc_auc(scores_df, ["model_name", "split_name"], tolerance)


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each candidate's test probabilities with isotonic regression.

    Fits on the validation split and writes the fitted ``curves``.
    """
    curves = _build_calibration(spark, data_dir).fit_isotonic()
    knots_df = calibration.curve_table(spark, "model_name", curves)
    Workspace(spark, output_dir).save("curves", knots_df)
    test_df = _load_test_scores(spark, data_dir).withColumnRenamed(
        "probability", "score"
    )
    return calibration.apply_isotonic(
        test_df, "model_name", curves, "calibrated"
    ).selectExpr(
        "model_name",
        "example_id",
        "label AS true_label",
        "score AS probability",
        "calibrated",
    )


def compare_calibrators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each candidate's raw, sigmoid-calibrated and isotonic-calibrated Brier scores.

    Writes ``calibration_metrics``.
    """
    calibrator = _build_calibration(spark, data_dir)
    sigmoids, curves = run_concurrently(
        spark, calibrator.fit_sigmoids, calibrator.fit_isotonic
    )
    non_constant_models = [
        name for name, totals in calibrator.totals.items() if totals.scores >= 2
    ]
    test_df = _load_test_scores(spark, data_dir).filter(
        col("model_name").isin(non_constant_models)
    )
    test_df = test_df.selectExpr("*", "probability AS score", "probability AS raw")
    test_df = calibration.apply_sigmoids(test_df, "model_name", sigmoids, "sigmoid")
    test_df = calibration.apply_isotonic(test_df, "model_name", curves, "isotonic")
    brier_exprs = {
        f"brier_{method}": f"avg(pow({method} - label, 2))"
        for method in ("raw", "sigmoid", "isotonic")
    }
    summary_df = aggregate(test_df, _MODEL_KEYS, n_test="count(*)", **brier_exprs)
    return Workspace(spark, output_dir).save("calibration_metrics", summary_df)


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_candidate_scores(spark, data_dir, "test")


def _build_calibration(spark: SparkSession, data_dir: str) -> calibration.Calibration:
    validation_df = read_candidate_scores(spark, data_dir, "validation")
    return calibration.Calibration(
        validation_df.withColumnRenamed("probability", "score"), "model_name"
    )
