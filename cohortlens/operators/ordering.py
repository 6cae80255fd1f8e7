"""Exact running totals, ranks and top-N rows for large or skewed groups.

A plain window function sorts each group in one task, which fails under data skew, such as a campus
or a model holding a third of the table. These operators split each group into slices (contiguous
ranges of its sort order), process the slices in parallel, and combine only one summary row per
slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortlens.functions.sql import array, evaluate_once, double
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)

_MAX_TOP_N_CANDIDATES = 2_000_000
_MAX_SLICE_BITS = 16


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    slice_expr: str | None = None,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each of ``sum_exprs``.

    ``keys`` must not be null and ``order_by`` must be unique within a group. If ``slice_expr`` is
    given, it must be evenly distributed and non-decreasing in the sort order, and the rows are
    shuffled once. Otherwise, an extra shuffle balances the slices by range partitioning.
    """
    if slice_expr is None:
        sliced_df = _range_partition_and_sort(df, keys, order_by).drop("_at")
    else:
        sliced_df = df.selectExpr("*", f"{slice_expr} AS _slice")
    slice_keys = [*keys, "_slice"]
    partition_clause = _partition_by_clause(keys)
    preceding_window = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_sums = {f"_{name}": f"sum({expr})" for name, expr in sum_exprs.items()}
    offsets_df = aggregate(sliced_df, slice_keys, **slice_sums).selectExpr(
        *slice_keys,
        *(
            f"coalesce(sum(_{name}) OVER ({preceding_window}), 0) AS _before_{name}"
            for name in sum_exprs
        ),
        *(
            f"sum(_{name}) OVER ({partition_clause}) AS {name}_total"
            for name in sum_exprs
        ),
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(f"_before_{name}") + F.expr(f"sum({expr})").over(running_window)
        for name, expr in sum_exprs.items()
    }
    joined_df = sliced_df.join(offsets_df, slice_keys, "left")
    return joined_df.withColumns(running_totals).drop(
        "_slice", *(f"_before_{name}" for name in sum_exprs)
    )


def with_running_totals_by_value(
    df: DataFrame, keys: Sequence[str], order_expr: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Apply ``with_running_totals`` ordered by a numeric expression, nulls first, in one shuffle.

    Slice boundaries are approximate quantiles, whose accuracy affects only how evenly the slices
    are sized.
    """
    df = checkpoint_dataframe(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = min((2 * num_partitions).bit_length(), _MAX_SLICE_BITS)
    quantile_levels = array(
        double(step / 2**slice_bits) for step in range(1, 2**slice_bits)
    )
    (boundaries,) = df.selectExpr(
        f"percentile_approx({order_expr}, {quantile_levels}, {8 << slice_bits})"
    ).first()
    is_above = (
        f"{order_expr} > get({array(map(double, boundaries or [0]))}, found + step - 1)"
    )
    steps = array(str(2**bit) for bit in reversed(range(slice_bits)))
    binary_search = (
        f"aggregate({steps}, 0, (found, step) -> if({is_above}, found + step, found))"
    )
    return with_running_totals(
        df, keys, [F.expr(order_expr)], sum_exprs, evaluate_once(binary_search)
    )


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    slice_expr: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per group, and the group size as ``<output_col>_total``."""
    if slice_expr is not None:
        return with_running_totals(df, keys, order_by, {output_col: "1L"}, slice_expr)
    return _positions_to_ranks(
        _range_partition_and_sort(df, keys, order_by), keys, output_col
    )


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Prepend a column of consecutive 1-based row numbers, following the existing row order."""
    numbered_df = _positions_to_ranks(_with_partition_positions(df), [], output_col)
    return numbered_df.select(
        output_col, *(f"`{column.replace('`', '``')}`" for column in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank as ``output_col``.

    A first pass takes the top rows of each salted subgroup, which bounds the number of rows in a
    group's final sort.
    """

    def take_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(output_col, row_number).filter(
            f"{output_col} <= {n}"
        )

    num_salt_buckets = max(1, _MAX_TOP_N_CANDIDATES // n)
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {num_salt_buckets} AS _heat"
    )
    return take_top_n(
        take_top_n(salted_df, *keys, "_heat").drop("_heat", output_col), *keys
    )


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return _with_partition_positions(
        partitioned_df.sortWithinPartitions(*keys, *order_by)
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    """Add each row's partition ID and position.

    Partitioning can change on recomputation, so the result is checkpointed before it is reused.
    """
    position_exprs = (
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _at",
    )
    return checkpoint_dataframe(df.selectExpr("*", *position_exprs))


def _positions_to_ranks(
    positions_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Convert row positions to ranks within each group.

    A group's rows are consecutive within a slice, so one offset per group and slice is enough.
    """
    slice_keys = [*keys, "_slice"]
    partition_clause = _partition_by_clause(keys)
    offsets_df = aggregate(
        positions_df, slice_keys, _count="count(*)", _last="max(_at)"
    ).selectExpr(
        *slice_keys,
        f"sum(_count) OVER ({partition_clause} ORDER BY _slice) - _last AS _shift",
        f"sum(_count) OVER ({partition_clause}) AS {output_col}_total",
    )
    joined_df = positions_df.join(broadcast_if_small(offsets_df), slice_keys, "left")
    return joined_df.withColumn(output_col, F.expr("_at + _shift")).drop(
        "_slice", "_at", "_shift"
    )


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
