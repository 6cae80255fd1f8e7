"""Detect prediction drift from a baseline using population stability index (PSI) and mean shift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cohortlens.fields import CATEGORY_FIELDS, NUMERIC_FIELDS
from cohortlens.functions.grades import (
    NUM_DRIFT_BINS,
    PROBABILITY_BIN_EDGES,
    bucketize,
    drift_bin,
    drift_histogram,
)
from cohortlens.functions.sql import (
    array,
    double,
    normal_cdf,
    safe_divide,
    text,
    utc_date,
)
from cohortlens.operators.frames import aggregate
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.operators.profiling import count_values

# Monitoring policy: PSI and mean shift thresholds, the floor applied to bin proportions, and the
# window sizes (in predictions) that a drift check may use.
PSI_WARN, PSI_ALERT = 0.1, 0.2
SHIFT_WARN, SHIFT_ALERT = 0.05, 0.1
MIN_BIN_PROPORTION = 1e-6
FEWEST_PREDICTIONS = 20
DEFAULT_WINDOW = 200
LARGEST_WINDOW = 10_000
SUSTAINED_ALERT_DAYS = 3

DRIFT_COLUMNS = ("n_predictions", "current_mean", "mean_shift", "psi", "drift_status")


def select_logged_scores(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select log rows with a valid probability, adding ``model_name`` and the UTC ``log_date``."""
    return log_df.filter(
        "probability_placed >= 0 AND probability_placed <= 1"
    ).selectExpr(
        "model_used AS model_name",
        "campus_id",
        "log_id",
        "logged_at",
        f"{utc_date('logged_at')} AS log_date",
        "probability_placed AS probability",
        *extra_columns,
    )


def validate_window_size(window_size: int) -> None:
    """Raise ``ValueError`` if the window is too small to measure drift or too large to be recent."""
    if not FEWEST_PREDICTIONS <= window_size <= LARGEST_WINDOW:
        raise ValueError(
            f"The window must be {FEWEST_PREDICTIONS} to {LARGEST_WINDOW}, not {window_size}."
        )


def get_latest_scores(
    scores_df: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Return the latest ``window_size`` rows per group, by ``log_id``."""
    validate_window_size(window_size)
    return top_n_per_group(scores_df, keys, [desc("log_id")], window_size, "_age").drop(
        "_age"
    )


def compute_score_distributions(
    scores_df: DataFrame, keys: Sequence[Column | str], **extra_aggs: str
) -> DataFrame:
    """Compute the count, mean and ten-bin ``histogram`` per group, in batch or streaming."""
    return aggregate(
        scores_df.selectExpr("*", f"{drift_bin('probability')} AS bin_no"),
        keys,
        n_predictions="count(*)",
        current_mean="avg(probability)",
        histogram=drift_histogram("bin_no"),
        **extra_aggs,
    )


def compute_field_histograms(profiles_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count ``n`` and ``histogram`` of valid values per group and ``field_name``.

    Numeric fields use ten equal-width bins over their training range, with open-ended outer bins.
    Categorical fields use one bin per allowed value.
    """
    bin_exprs = {}
    for field in NUMERIC_FIELDS:
        low, high = field.trained_range
        # Dividing integers only once gives the double nearest to the exact decimal edge.
        edges = [
            (low * NUM_DRIFT_BINS + (high - low) * i) / NUM_DRIFT_BINS
            for i in range(1, NUM_DRIFT_BINS)
        ]
        bin_exprs[field.name] = bucketize(field.name, edges)
    for field in CATEGORY_FIELDS:
        when_clauses = (
            f"WHEN {text(value)} THEN {i}" for i, value in enumerate(field.values)
        )
        bin_exprs[field.name] = f"CASE {field.name} {' '.join(when_clauses)} END"
    counts_df = count_values(profiles_df, bin_exprs, "int", keys, count="count(value)")
    return aggregate(
        counts_df,
        [*keys, "field_name"],
        n="sum(count)",
        histogram=drift_histogram("value", "count"),
    )


def psi() -> str:
    """Return SQL for the PSI of ``histogram`` against ``baseline_histogram``."""
    actual = _bin_proportions_sql("histogram")
    expected = _bin_proportions_sql("baseline_histogram")
    return _array_sum_sql(
        f"zip_with({actual}, {expected}, (a, e) -> (a - e) * ln(a / e))"
    )


def assess_drift(
    current_df: DataFrame, baselines_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``compute_score_distributions`` output to each model's baseline and add ``DRIFT_COLUMNS``.

    With an outer join, a model without predictions gets the status ``insufficient_data`` and one
    without a baseline gets ``error``. In both cases the metrics are zero.
    """
    baselines_df = baselines_df.select(
        "model_name", "baseline_mean", "baseline_histogram"
    )
    is_measurable = (
        f"n_predictions >= {FEWEST_PREDICTIONS} AND baseline_mean IS NOT NULL"
    )
    metric_exprs = {
        "n_predictions": "if(baseline_mean IS NULL, 0, coalesce(n_predictions, 0))",
        "current_mean": f"if({is_measurable}, current_mean, 0D)",
        "mean_shift": f"if({is_measurable}, abs(current_mean - baseline_mean), 0D)",
        "psi": f"if({is_measurable}, {psi()}, 0D)",
    }
    status_expr = f"""CASE WHEN baseline_mean IS NULL THEN 'error'
        WHEN n_predictions < {FEWEST_PREDICTIONS} THEN 'insufficient_data'
        WHEN psi > {PSI_ALERT}D OR mean_shift > {SHIFT_ALERT}D THEN 'alert'
        WHEN psi > {PSI_WARN}D OR mean_shift > {SHIFT_WARN}D THEN 'warn'
        ELSE 'ok' END"""
    return (
        current_df.join(baselines_df, "model_name", how)
        .withColumns({name: F.expr(expr) for name, expr in metric_exprs.items()})
        .selectExpr("*", f"{status_expr} AS drift_status")
    )


def with_normal_baseline_histogram(baselines_df: DataFrame) -> DataFrame:
    """Rebuild ``baseline_histogram`` from its mean and stddev, as a normal clipped to [0, 1]."""
    cdf_expr = normal_cdf("(edge - baseline_mean) / baseline_std")
    edge_cdfs_expr = (
        f"transform({array(map(double, PROBABILITY_BIN_EDGES))}, edge -> {cdf_expr})"
    )
    return baselines_df.selectExpr(
        "model_name", "baseline_mean", f"{edge_cdfs_expr} AS below"
    ).selectExpr(
        "model_name",
        "baseline_mean",
        """zip_with(concat(below, array(1D)), concat(array(0D), below), (high, low) -> high - low)
            AS baseline_histogram""",
    )


def find_alert_streaks(daily_drift_df: DataFrame) -> DataFrame:
    """Find each model's streaks of consecutive alert days, given one drift row per model and day."""
    with_latest_df = daily_drift_df.selectExpr(
        "*", "max(log_date) OVER (PARTITION BY model_name) AS latest"
    )
    row_number_expr = "row_number() OVER (PARTITION BY model_name ORDER BY log_date)"
    alerts_df = with_latest_df.filter("drift_status = 'alert'").selectExpr(
        "*", f"date_sub(log_date, {row_number_expr}) AS spell"
    )
    streaks_df = aggregate(
        alerts_df,
        ["model_name", "spell"],
        first_date="min(log_date)",
        last_date="max(log_date)",
        alert_days="int(count(*))",
        peak_psi="max(psi)",
        ongoing="max(log_date) = max(latest)",
    )
    return streaks_df.drop("spell")


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


def _bin_proportions_sql(histogram_col: str) -> str:
    proportion_expr = safe_divide("n", _array_sum_sql(histogram_col))
    return f"transform({histogram_col}, n -> greatest({proportion_expr}, {double(MIN_BIN_PROPORTION)}))"
