"""Exact classification metrics per group.

Scored DataFrames have a 0/1 ``label``, the predicted ``probability`` of label 1, and the grouping
columns ``keys``, such as the model name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.grades import drift_bin, drift_histogram, reliability_bin
from cohortlens.functions.sql import clamp, double, normal_cdf, safe_divide
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
    alias_expressions,
)
from cohortlens.operators.ordering import with_running_totals_by_value

# Metrics derived from tp, fp, fn and tn. The at-risk variants treat label 0 as the positive class.
CLASSIFICATION_METRICS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "precision_at_risk": safe_divide("tn", "tn + fn"),
    "recall_at_risk": safe_divide("tn", "tn + fp"),
    "f1_at_risk": safe_divide("2 * tn", "2 * tn + fp + fn"),
}
CLASSIFICATION_METRICS["f1_weighted"] = safe_divide(
    f"(tp + fn) * {CLASSIFICATION_METRICS['f1']} + (tn + fp) * {CLASSIFICATION_METRICS['f1_at_risk']}",
    "tp + fp + fn + tn",
)

SIGNIFICANCE_LEVEL = 0.05
AUC_BUCKETS = 4096

_LABEL_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
# Aggregates over scores in descending order, where tp and fp are running totals.
_CONCORDANT_PAIRS = "sum(negatives * (tp - positives / 2))"
_AVERAGE_PRECISION = "try_divide(sum(positives * (tp / (tp + fp))), max(tp_total))"


def compute_confusion_metrics(
    scored_df: DataFrame, keys: Sequence[str], threshold: str = "0.5D"
) -> DataFrame:
    """Compute confusion matrix counts and ``CLASSIFICATION_METRICS`` per group.

    ``threshold`` is a SQL expression; probabilities at or above it are predicted as label 1.
    """
    counts_df = aggregate(
        scored_df,
        keys,
        tp=f"count_if(label = 1 AND probability >= {threshold})",
        fp=f"count_if(label = 0 AND probability >= {threshold})",
        fn=f"count_if(label = 1 AND probability < {threshold})",
        tn=f"count_if(label = 0 AND probability < {threshold})",
    )
    return counts_df.selectExpr("*", *alias_expressions(CLASSIFICATION_METRICS))


def compute_score_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` per distinct probability, from highest to lowest.

    Tied scores are aggregated before the shuffle. Curves and ranking metrics are all derived from
    this result.
    """
    counts_df = aggregate(scored_df, [*keys, "probability"], **_LABEL_COUNTS)
    sum_exprs = {
        "point_no": "1L",
        "tp": "positives",
        "fp": "negatives",
        "mass": "(positives + negatives) * probability",
    }
    return with_running_totals_by_value(counts_df, keys, "-probability", sum_exprs)


def summarise_curve(
    curve_df: DataFrame, keys: Sequence[str], threshold: str = "0.5D"
) -> DataFrame:
    """Aggregate ``compute_score_curve`` output into metrics and a score distribution per group."""
    row_count = "(positives + negatives)"
    mean = "mass_total / (tp_total + fp_total)"
    squared_errors = (
        "positives * pow(1 - probability, 2) + negatives * pow(probability, 2)"
    )
    has_both_labels = "max(tp_total) > 0 AND max(fp_total) > 0"
    summary_df = aggregate(
        curve_df.selectExpr(
            "*",
            f"{drift_bin('probability')} AS bin_no",
            f"probability >= {threshold} AS hit",
        ),
        keys,
        n=f"sum({row_count})",
        tp="sum(if(hit, positives, 0))",
        fp="sum(if(hit, negatives, 0))",
        fn="sum(if(hit, 0, positives))",
        tn="sum(if(hit, 0, negatives))",
        roc_auc=f"try_divide({_CONCORDANT_PAIRS}, max(double(tp_total) * fp_total))",
        average_precision=f"CASE WHEN {has_both_labels} THEN {_AVERAGE_PRECISION} END",
        brier=f"sum({squared_errors}) / sum({row_count})",
        mean_probability=f"max({mean})",
        std_probability=f"sqrt(sum({row_count} * pow(probability - {mean}, 2)) / sum({row_count}))",
        histogram=drift_histogram("bin_no", row_count),
    )
    return summary_df.selectExpr("*", *alias_expressions(CLASSIFICATION_METRICS))


def evaluate_scores(
    scored_df: DataFrame, keys: Sequence[str], threshold: str = "0.5D"
) -> DataFrame:
    """Compute all ``summarise_curve`` metrics directly from scored rows."""
    return summarise_curve(compute_score_curve(scored_df, keys), keys, threshold)


def compute_roc_curve(
    curve_df: DataFrame, keys: Sequence[str], num_chart_points: int = 30
) -> DataFrame:
    """Compute ROC points from ``compute_score_curve`` output.

    ``in_chart`` flags an evenly spaced subset for plotting.
    """
    step = f"greatest(1, point_no_total div {num_chart_points})"
    return curve_df.selectExpr(
        *keys,
        "point_no",
        "probability AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        f"point_no % {step} = 0 OR point_no = point_no_total AS in_chart",
    )


def compute_precision_recall_curve(
    curve_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute precision-recall points from ``compute_score_curve`` output.

    Each point also includes its group's prevalence and average precision.
    """
    average_precision_df = aggregate(
        curve_df, keys, average_precision=_AVERAGE_PRECISION
    )
    points_df = curve_df.selectExpr(
        *keys,
        "point_no",
        "probability AS threshold",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, tp_total) AS recall",
        "tp_total / (tp_total + fp_total) AS prevalence",
    )
    return points_df.join(broadcast_if_small(average_precision_df), list(keys), "left")


def estimate_roc_auc(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate ROC-AUC within ``tolerance``, with guaranteed bounds, without sorting the scores.

    Scores are counted in equal-width buckets, so only pairs within a bucket have unknown order.
    Groups whose scores are so concentrated that the bounds are too wide fall back to the exact AUC.
    """
    bucketed_df = scored_df.selectExpr(
        "*", f"floor(probability * {AUC_BUCKETS}) AS bucket"
    )
    bucket_counts_df = aggregate(
        bucketed_df,
        [*keys, "bucket"],
        **_LABEL_COUNTS,
        tied="min(probability) = max(probability)",
    )
    cumulative_positives = (
        f"sum(positives) OVER (PARTITION BY {', '.join(keys)} ORDER BY bucket DESC)"
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    estimates_df = checkpoint_dataframe(
        aggregate(
            bucket_counts_df.selectExpr("*", f"{cumulative_positives} AS tp"),
            keys,
            positives="sum(positives)",
            negatives="sum(negatives)",
            roc_auc=f"try_divide({_CONCORDANT_PAIRS}, {pair_count})",
            margin=f"try_divide(sum(if(tied, 0D, positives / 2 * negatives)), {pair_count})",
        )
    )
    exceeds_tolerance = f"coalesce(margin > {double(tolerance)}, false)"
    if not estimates_df.filter(exceeds_tolerance).isEmpty():
        fallback_df = scored_df.join(
            estimates_df.filter(exceeds_tolerance).select(*keys),
            list(keys),
            "left_semi",
        )
        exact_df = evaluate_scores(fallback_df, keys).selectExpr(
            *keys,
            "tp + fn AS positives",
            "fp + tn AS negatives",
            "roc_auc",
            "0D AS margin",
        )
        estimates_df = estimates_df.filter(f"NOT {exceeds_tolerance}").unionByName(
            exact_df
        )
    return estimates_df.selectExpr(
        *keys,
        "positives",
        "negatives",
        "roc_auc AS auc_estimate",
        f"{clamp('roc_auc - margin', 0, 1)} AS auc_low",
        f"{clamp('roc_auc + margin', 0, 1)} AS auc_high",
    )


def compute_reliability_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean probability and positive rate in ten bins, plus each group's Brier score."""
    bins_df = aggregate(
        scored_df.selectExpr("*", f"{reliability_bin('probability')} AS bin_no"),
        [*keys, "bin_no"],
        n="count(*)",
        mean_probability="avg(probability)",
        placed_share="avg(label)",
        errors="sum(pow(probability - label, 2))",
    )
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    return bins_df.selectExpr(
        "*", f"sum(errors) {over_clause} / sum(n) {over_clause} AS brier"
    ).drop("errors")


def build_classification_report(
    scored_df: DataFrame, keys: Sequence[str], positive_class: str, negative_class: str
) -> DataFrame:
    """Compute precision, recall and F1 per class, plus their macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")
    total_count = "tp + fp + fn + tn"
    report_rows = {
        positive_class: ("tp + fn", "tp + fp", "tp", *metric_names),
        negative_class: (
            "tn + fp",
            "tn + fn",
            "tn",
            *(f"{m}_at_risk" for m in metric_names),
        ),
        "macro": (
            total_count,
            total_count,
            "tp + tn",
            *(f"({m} + {m}_at_risk) / 2" for m in metric_names),
        ),
        "weighted": (
            total_count,
            total_count,
            "tp + tn",
            *(
                f"((tp + fn) * {m} + (tn + fp) * {m}_at_risk) / ({total_count})"
                for m in metric_names
            ),
        ),
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in report_rows.items()
    )
    columns = "report_row, support, predicted, correct, precision, recall, f1"
    return compute_confusion_metrics(scored_df, keys).selectExpr(
        *keys, f"stack({len(report_rows)}, {stack_args}) AS ({columns})"
    )


def rank_models(
    summary_df: DataFrame, model_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per model and metric, flagging the best values as ``is_best``.

    Values are compared at four decimal places, so several models can tie.
    """
    unpivoted_df = summary_df.unpivot(
        model_col, list(metrics), "metric", "metric_value"
    )
    ranking_score = "round(if(metric = 'brier', -metric_value, metric_value), 4)"
    best_score = f"max({ranking_score}) OVER (PARTITION BY metric)"
    return unpivoted_df.selectExpr(
        "*", f"coalesce({ranking_score} = {best_score}, false) AS is_best"
    )


def run_mcnemar_test(
    predictions_df: DataFrame, example_col: str, model_col: str
) -> DataFrame:
    """Run McNemar's test with continuity correction for each model pair on their shared examples.

    ``predictions_df`` has one row per example and model, with ``label`` and a 0/1 ``predicted``.
    Examples are first counted by prediction pattern, so model pairs are generated once per distinct
    pattern rather than once per example.
    """
    prediction_struct = f"named_struct('model', {model_col}, 'predicted', predicted, 'correct', predicted = label)"
    by_example_df = aggregate(
        predictions_df,
        [example_col],
        answers=f"sort_array(collect_list({prediction_struct}))",
    )
    model_pairs_df = (
        aggregate(by_example_df, ["answers"], n="count(*)")
        .selectExpr("n", "answers", "posexplode(answers) AS (position, a)")
        .selectExpr(
            "n", "a", "explode(slice(answers, position + 2, size(answers))) AS b"
        )
        .selectExpr("*", "a.model AS model_a", "b.model AS model_b")
    )
    contingency_df = aggregate(
        model_pairs_df,
        ["model_a", "model_b"],
        n_agree="sum(if(a.predicted = b.predicted, n, 0))",
        n_disagree="sum(if(a.predicted = b.predicted, 0, n))",
        only_a_right="sum(if(a.correct AND NOT b.correct, n, 0))",
        only_b_right="sum(if(b.correct AND NOT a.correct, n, 0))",
    )
    statistic = safe_divide(
        "pow(abs(only_a_right - only_b_right) - 1, 2)", "only_a_right + only_b_right"
    )
    return (
        contingency_df.selectExpr("*", f"{statistic} AS chi_square")
        .selectExpr("*", f"2 * {normal_cdf('-sqrt(chi_square)')} AS upper_tail")
        .selectExpr(
            "*",
            "round(upper_tail, 4) AS p_value",
            f"upper_tail < {SIGNIFICANCE_LEVEL} AS significant",
        )
        .drop("upper_tail")
    )
