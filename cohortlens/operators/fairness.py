"""Fairness metrics: false-negative rates by group and the disparity between groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.operators.frames import aggregate, broadcast_if_small
from cohortlens.operators.profiling import count_values
from cohortlens.operators.thresholds import sweep


def compute_group_metrics(
    scored_df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Compute false-negative rate, recall and accuracy at 0.5 per attribute and non-null value."""
    counts_df = count_values(
        scored_df,
        attributes,
        "string",
        keys,
        n="count(*)",
        positives="count_if(label = 1)",
        false_negatives="count_if(label = 1 AND probability < 0.5D)",
        correct="count_if(label = int(probability >= 0.5D))",
    )
    return counts_df.filter("value IS NOT NULL").selectExpr(
        *keys,
        "field_name AS attribute",
        "value AS group_value",
        "n",
        "positives",
        "false_negatives",
        "try_divide(false_negatives, positives) AS false_negative_rate",
        "try_divide(positives - false_negatives, positives) AS recall",
        "correct / n AS accuracy",
    )


def find_equalising_thresholds(
    scored_df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Find each group's highest threshold with a false-negative rate at most the overall rate at 0.5.

    Also reports false positives before and after. A group without positives keeps 0.5.
    ``scored_df`` is scanned three times, so pass a materialised DataFrame.
    """
    fnr_expr = (
        "try_divide(count_if(label = 1 AND probability < 0.5D), count_if(label = 1))"
    )
    target_rates_df = broadcast_if_small(
        aggregate(scored_df, keys, target_rate=fnr_expr)
    )
    unpivoted_df = scored_df.unpivot(
        [*keys, "label", "probability"], list(attributes), "attribute", "group_value"
    ).filter("group_value IS NOT NULL")
    group_keys = [*keys, "attribute", "group_value"]
    baseline_df = aggregate(
        unpivoted_df,
        group_keys,
        n="count(*)",
        positives="count_if(label = 1)",
        rate_before=fnr_expr,
        false_positives_before="count_if(label = 0 AND probability >= 0.5D)",
    )
    thresholds_df = sweep(unpivoted_df, group_keys).selectExpr(
        "*", "try_divide(fn, fn + tp) AS rate"
    )
    candidates_df = thresholds_df.join(target_rates_df, list(keys)).filter(
        "rate <= target_rate OR cut_no = 0"
    )
    adjusted_df = aggregate(
        candidates_df,
        [*group_keys, "target_rate"],
        best="max(struct(threshold, rate, fp))",
    )
    return baseline_df.join(adjusted_df, group_keys).selectExpr(
        *group_keys,
        "n",
        "positives",
        "target_rate",
        "if(positives > 0, best.threshold, 0.5D) AS threshold",
        "rate_before",
        "best.rate AS rate_after",
        "false_positives_before",
        "if(positives > 0, best.fp, false_positives_before) AS false_positives_after",
    )


def compute_disparity(group_metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each attribute's highest and lowest false-negative rates from ``compute_group_metrics``.

    Attributes are omitted unless at least two of their groups have positives.
    """
    extremes_df = aggregate(
        group_metrics_df.filter("positives > 0"),
        [*keys, "attribute"],
        group_count="int(count(*))",
        worst_group="min_by(group_value, struct(-false_negative_rate, group_value))",
        worst_rate="max(false_negative_rate)",
        best_group="min_by(group_value, struct(false_negative_rate, group_value))",
        best_rate="min(false_negative_rate)",
    )
    return extremes_df.filter("group_count >= 2").selectExpr(
        "*", "try_divide(worst_rate, best_rate) AS disparity_ratio"
    )
