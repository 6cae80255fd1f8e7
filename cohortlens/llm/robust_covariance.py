"""Minimum covariance determinant (MCD) estimates per group, using only DataFrame functions.

A concentration step (Rousseeuw and Van Driessen 1999) refits an estimate on the rows nearest to it,
which lowers its determinant. Each step is a single pass over all groups: rows are aggregated into
narrow bins of Mahalanobis distance, and the nearest bins form the subset. Rows are partially
aggregated before the shuffle, so skewed group sizes are not a problem.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortlens.functions import sql
from cohortlens.operators.frames import (
    MAX_BROADCAST_ROWS,
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)

_DISTANCE_BINS_PER_DOUBLING = 32
_GRID_STEPS_PER_FLOOR = 8
_ESTIMATES_PER_PARTITION = MAX_BROADCAST_ROWS // 10
_NORMAL_IQR = 1.349


def with_robust_distances(
    df: DataFrame,
    stddev_floors: Mapping[str, float],
    group_cols: Sequence[str],
    condition: str = "true",
    support_fraction: float = 0.75,
    min_rows: int = 100,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance of each eligible row from its group.

    Rows are eligible if they match ``condition``. ``stddev_floors`` maps each numeric column to a
    standard deviation whose square is added to the column's variance, so that a mostly constant
    column cannot make an estimate singular. Each estimate is fitted on ``support_fraction`` of the
    group's eligible rows and refined until its log-determinant decreases by less than
    ``tolerance``. A group with fewer than ``min_rows`` eligible rows is pooled by dropping its last
    key, repeatedly if needed; if even the whole table is too small, distances are null. Null keys
    form their own group. ``df`` is scanned many times, so materialise it first.
    """
    feature_cols = list(stddev_floors)
    scoped_df = df.withColumn("_scopes", expr(_scopes(group_cols)))
    eligible_df = scoped_df.filter(condition)
    group_scopes_df = broadcast_if_small(_choose_scopes(eligible_df, min_rows))
    members_df = eligible_df.selectExpr("explode(_scopes) AS _scope", *feature_cols)
    members_df = members_df.join(
        group_scopes_df.select("_scope"), "_scope", "left_semi"
    )
    estimates_df = _run_concentration_steps(
        members_df,
        stddev_floors,
        support_fraction,
        tolerance,
        2 * group_scopes_df.count(),
    )
    joined_df = scoped_df.withColumn("_group", expr("_scopes[0]")).join(
        group_scopes_df, "_group", "left"
    )
    distances_df = joined_df.join(estimates_df, "_scope", "left").withColumn(
        "distance", expr(f"if({condition}, {_mahalanobis_expr(feature_cols)}, NULL)")
    )
    return distances_df.drop("_scopes", "_scope", "_group", "_center", "_precision")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    if x <= 0:
        return 0.0
    powers = (shape + k for k in range(int(2 * x) + 100))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _scopes(group_cols: Sequence[str]) -> str:
    """Build a SQL array of a row's scope keys: its group, each rollup level, the whole table."""
    keys = [f"string({name})" for name in group_cols]
    rollup_keys = (
        f"to_json({sql.array(keys[:num_keys])})" for num_keys in range(len(keys), 0, -1)
    )
    return sql.array([*rollup_keys, "'[]'"])


def _choose_scopes(eligible_df: DataFrame, min_rows: int) -> DataFrame:
    """Map each group to its narrowest scope with at least ``min_rows`` rows."""
    candidates_df = aggregate(eligible_df, ["_scopes"], n="count(*)").selectExpr(
        "_scopes[0] AS _group", "posexplode(_scopes) AS (width, _scope)", "n"
    )
    large_scopes_df = aggregate(candidates_df, ["_scope"], n="sum(n)").filter(
        f"n >= {min_rows}"
    )
    valid_df = candidates_df.join(large_scopes_df, "_scope", "left_semi")
    return aggregate(valid_df, ["_group"], _scope="min_by(_scope, width)")


def _run_concentration_steps(
    members_df: DataFrame,
    stddev_floors: Mapping[str, float],
    support_fraction: float,
    tolerance: float,
    max_estimates: int,
) -> DataFrame:
    """Refine two initial estimates per scope and keep the one with the smaller determinant.

    ``max_estimates`` is an upper bound on the total number of estimates. The floors bound the
    determinants from below, so every estimate converges.
    """
    num_partitions = 1 + max_estimates // _ESTIMATES_PER_PARTITION

    def materialize(df: DataFrame) -> DataFrame:
        df = checkpoint_dataframe(df.coalesce(num_partitions))
        return broadcast(df) if num_partitions == 1 else df

    estimates_df = materialize(_initial_estimates(members_df, stddev_floors))
    while not (unconverged_df := estimates_df.filter("moving")).isEmpty():
        refitted_df = _concentration_step(
            members_df.join(unconverged_df, "_scope"),
            stddev_floors,
            support_fraction,
            tolerance,
        )
        estimates_df = materialize(
            refitted_df.unionByName(estimates_df.filter("NOT moving"))
        )
    best_df = aggregate(
        estimates_df,
        ["_scope"],
        best="min(struct(log_det, start, _center, _precision))",
    )
    return materialize(best_df.select("_scope", "best._center", "best._precision"))


def _initial_estimates(
    members_df: DataFrame, stddev_floors: Mapping[str, float]
) -> DataFrame:
    """Build two diagonal estimates per scope: one from median and IQR, one from mean and stddev."""
    agg_exprs, robust, classical = {}, [], []
    for index, (name, floor) in enumerate(stddev_floors.items()):
        # Round to a grid so exact quartiles need memory for only a few hundred distinct values.
        step = sql.double(floor / _GRID_STEPS_PER_FLOOR)
        agg_exprs[f"q{index}"] = (
            f"percentile(rint({name} / {step}) * {step}, array(0.25, 0.5, 0.75))"
        )
        agg_exprs[f"mean{index}"], agg_exprs[f"deviation{index}"] = (
            f"avg({name})",
            f"stddev_pop({name})",
        )
        robust.append((f"q{index}[1]", f"(q{index}[2] - q{index}[0]) / {_NORMAL_IQR}D"))
        classical.append((f"mean{index}", f"deviation{index}"))

    def estimate_expr(start_id: int, column_stats: Sequence[tuple[str, str]]) -> str:
        centers, scales = zip(*column_stats)
        diagonal = [
            f"1 / (pow({scale}, 2) + {sql.double(floor**2)})"
            for scale, floor in zip(scales, stddev_floors.values())
        ]
        precision = _matrix_expr(
            len(stddev_floors), lambda i, j: diagonal[i] if i == j else "0D"
        )
        center = sql.array(centers)
        return f"struct({start_id} AS start, {center} AS _center, {precision} AS _precision)"

    return aggregate(members_df, ["_scope"], **agg_exprs).selectExpr(
        "_scope",
        f"inline(array({estimate_expr(0, robust)}, {estimate_expr(1, classical)}))",
        "double('inf') AS log_det",
        "true AS moving",
    )


def _concentration_step(
    df: DataFrame,
    stddev_floors: Mapping[str, float],
    support_fraction: float,
    tolerance: float,
) -> DataFrame:
    """Refit each estimate on its nearest rows, giving the boundary bin a fractional weight."""
    feature_cols = list(stddev_floors)
    variance_floors = [floor**2 for floor in stddev_floors.values()]
    dim = len(feature_cols)
    keys = ["_scope", "start", "log_det"]
    moments = {f"m{i}": name for i, name in enumerate(feature_cols)} | {
        f"m{i}_{j}": f"{feature_cols[i]} * {feature_cols[j]}"
        for i, j in combinations_with_replacement(range(dim), 2)
    }
    bin_expr = f"floor({_DISTANCE_BINS_PER_DOUBLING} * log2(1 + {_mahalanobis_expr(feature_cols)}))"
    bins_df = aggregate(
        df.withColumn("ring", expr(bin_expr)),
        [*keys, "ring"],
        n="count(*)",
        **{moment: f"sum({product})" for moment, product in moments.items()},
    )
    window = "PARTITION BY _scope, start"
    remaining_rows = f"ceil({support_fraction}D * sum(n) OVER ({window})) - sum(n) OVER ({window} ORDER BY ring) + n"
    means_df = aggregate(
        bins_df.withColumn("share", expr(f"least(1D, ({remaining_rows}) / n)")).filter(
            "share > 0"
        ),
        keys,
        **{moment: f"sum(share * {moment}) / sum(share * n)" for moment in moments},
    )
    # A truncated normal sample underestimates the variance; this factor corrects for that.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, dim), dim + 2
    )

    def covariance_expr(i: int, j: int) -> str:
        covariance = f"{sql.double(consistency_factor)} * (m{min(i, j)}_{max(i, j)} - m{i} * m{j})"
        return (
            f"{covariance} + {sql.double(variance_floors[i])}" if i == j else covariance
        )

    swept_df = means_df.withColumn(
        "swept", expr(_sweep(_matrix_expr(dim, covariance_expr), dim))
    )
    return swept_df.selectExpr(
        "_scope",
        "start",
        f"{sql.array(f'm{i}' for i in range(dim))} AS _center",
        "transform(swept.cells, line -> transform(line, cell -> -cell)) AS _precision",
        f"swept.log_det < log_det - {sql.double(tolerance)} AS moving",
        "swept.log_det AS log_det",
    )


def _sweep(matrix: str, dim: int) -> str:
    """Build SQL for a covariance matrix's negated inverse and log-determinant (sweep operator)."""
    cell_expr = """CASE WHEN i = k AND j = k THEN -1 / cell
                   WHEN i = k OR j = k THEN cell / s.cells[k][k]
                   ELSE cell - line[k] * s.cells[k][j] / s.cells[k][k] END"""
    return f"""aggregate(sequence(0, {dim - 1}), struct({matrix} AS cells, 0D AS log_det),
        (s, k) -> struct(
            transform(s.cells, (line, i) -> transform(line, (cell, j) -> {cell_expr})) AS cells,
            s.log_det + ln(s.cells[k][k]) AS log_det))"""


def _mahalanobis_expr(feature_cols: Sequence[str]) -> str:
    deviations = [f"({name} - _center[{i}])" for i, name in enumerate(feature_cols)]
    return " + ".join(
        f"{1 if i == j else 2} * _precision[{i}][{j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(len(feature_cols)), 2)
    )


def _matrix_expr(dim: int, cell_expr: Callable[[int, int], str]) -> str:
    return sql.array(sql.array(cell_expr(i, j) for j in range(dim)) for i in range(dim))
