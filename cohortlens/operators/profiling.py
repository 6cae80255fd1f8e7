"""Multi-column data profiling: exact quantiles, value counts, rates and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row

from cohortlens.functions.sql import array, clamp, double, text
from cohortlens.operators.frames import aggregate, collect_summary, checkpoint_dataframe
from cohortlens.operators.ordering import (
    with_running_totals,
    with_running_totals_by_value,
)

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
SKETCH_SIZE = 8000
_SKETCH_MERGE_BUCKETS = 256


def count_values(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    data_type: str,
    keys: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Count rows per ``field_name`` and ``value``, including nulls, in one pass for all columns.

    ``columns`` are column names or named expressions, whose values are cast to ``data_type``.
    ``agg_exprs`` are the aggregates to compute; the default is the row count, as ``n``.
    """
    value_exprs = columns.values() if isinstance(columns, Mapping) else columns
    values_array = array(f"cast({expr} AS {data_type})" for expr in value_exprs)
    exploded_df = df.selectExpr(
        "*", f"posexplode({values_array}) AS (_field_no, value)"
    )
    agg_exprs = agg_exprs or {"n": "count(*)"}
    return aggregate(
        exploded_df, [*keys, "_field_no", "value"], **agg_exprs
    ).selectExpr(
        *keys,
        f"{array(map(text, columns))}[_field_no] AS field_name",
        "value",
        *agg_exprs,
    )


def describe_value_counts(
    counts_df: DataFrame, keys: Sequence[str], parts: int
) -> DataFrame:
    """Compute summary statistics per group from each distinct ``value`` and its count ``n``.

    Returns ``n`` and ``null_count``, the ``mean``, the sum of squared deviations ``squares``, and
    ``edges``: the ``parts + 1`` exact, linearly interpolated quantiles from minimum to maximum.
    Avoids Spark's ``percentile``, which would hold all of a group's distinct values in one task.
    """
    weighted_df = counts_df.selectExpr(
        *keys,
        "value",
        "if(value IS NULL, 0, n) AS present",
        "if(value IS NULL, n, 0) AS absent",
    )
    sum_exprs = {"upto": "present", "mass": "present * value"}
    cumulative_df = with_running_totals_by_value(weighted_df, keys, "value", sum_exprs)

    def value_at(position: str) -> str:
        return f"max(CASE WHEN {position} >= upto - present AND {position} < upto THEN value END)"

    edge_indices = range(parts + 1)
    summary_df = aggregate(
        cumulative_df,
        keys,
        n="sum(present)",
        null_count="sum(absent)",
        mean="max(try_divide(mass_total, upto_total))",
        squares="sum(present * pow(value - try_divide(mass_total, upto_total), 2))",
        below=array(
            value_at(f"({k} * (upto_total - 1)) div {parts}") for k in edge_indices
        ),
        above=array(
            value_at(f"({k} * (upto_total - 1) + {parts - 1}) div {parts}")
            for k in edge_indices
        ),
    )
    fraction = f"(k * (n - 1) % {parts} / {parts})"
    edges = f"transform(below, (low, k) -> low + (above[k] - low) * {fraction})"
    is_constant = f"below[0] = below[{parts}]"
    return summary_df.selectExpr(
        *keys,
        "n",
        "null_count",
        f"if({is_constant}, below[0], mean) AS mean",
        f"if({is_constant}, 0D, squares) AS squares",
        f"{edges} AS edges",
    )


def aggregate_by_array_position(
    df: DataFrame, array_col: str, **agg_exprs: str
) -> list[Row]:
    """Aggregate an array column by position; ``agg_exprs`` refer to each element as ``value``."""
    exploded_df = df.selectExpr(f"posexplode_outer({array_col}) AS (input_no, value)")
    return sorted(
        collect_summary(aggregate(exploded_df, ["input_no"], **agg_exprs), "inputs")
    )


def sketch_quartiles(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact count, mean and range plus approximate quartiles, shuffling only the sketches.

    Sketches are merged in two stages so that no task receives one from every partition.
    """
    summaries = array(
        f"""struct('{name}' AS field_name, count({name}) AS n, sum({name}) AS total,
            min({name}) AS low, max({name}) AS high,
            kll_sketch_agg_double({name}, {SKETCH_SIZE}) AS sketch)"""
        for name in columns
    )
    salted_df = df.selectExpr(
        "*", f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS} AS _branch"
    )
    partials_df = aggregate(salted_df, [*keys, "_branch"], summaries=summaries)
    merged_df = aggregate(
        partials_df.selectExpr(*keys, "inline_outer(summaries)"),
        [*keys, "field_name"],
        n="sum(n)",
        mean="try_divide(sum(total), sum(n))",
        min_value="min(low)",
        max_value="max(high)",
        sketch="kll_merge_agg_double(sketch)",
    )
    quartiles = (
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, {quantile}D), NULL) AS {name}"
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    )
    return merged_df.selectExpr(
        *keys, "field_name", "n", "mean", "min_value", *quartiles, "max_value"
    )


def count_nulls_and_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``null_count`` along with the table's row and duplicate counts."""
    distinct_rows_df = aggregate(df, df.columns, _copies="count(*)")
    null_counts = array(
        f"""named_struct('column_name', '{name}',
            'null_count', coalesce(sum(if({name} IS NULL, _copies, 0)), 0))"""
        for name in columns
    )
    totals_df = aggregate(
        distinct_rows_df,
        [],
        nulls=null_counts,
        row_count="coalesce(sum(_copies), 0)",
        distinct_rows="count(*)",
    )
    return totals_df.selectExpr(
        "inline(nulls)", "row_count", "row_count - distinct_rows AS duplicate_rows"
    )


def compute_value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null values with their count, percentage and frequency rank."""
    counts_df = count_values(df, columns, "string").filter("value IS NOT NULL")
    order_by = [counts_df["n"].desc(), "value"]
    ranked_df = with_running_totals(
        counts_df, ["field_name"], order_by, {"place": "1L", "upto": "n"}
    )
    return ranked_df.selectExpr(
        "field_name",
        "value AS field_value",
        "n",
        "100D * n / upto_total AS pct",
        "int(place) AS value_rank",
    )


def count_matches_by_value(
    df: DataFrame, columns: Sequence[str], condition: str, data_type: str
) -> DataFrame:
    """Count rows (``n``) and ``condition`` matches (``hits``) per column and non-null value."""
    counts_df = count_values(
        df, columns, data_type, n="count(*)", hits=f"count_if({condition})"
    )
    return counts_df.filter("value IS NOT NULL")


def count_matches_by_quantile(
    df: DataFrame, columns: Sequence[str], condition: str, parts: int
) -> DataFrame:
    """Count rows and ``condition`` matches in each column's exact quantile bins.

    Duplicate edges are dropped. Bins include their upper edge; the first also includes its lower
    edge.
    """
    counts_df = checkpoint_dataframe(
        count_matches_by_value(df, columns, condition, "double")
    )
    edges_df = describe_value_counts(counts_df, ["field_name"], parts).select(
        "field_name", "edges"
    )
    edges_by_column = dict.fromkeys(columns, [0.0]) | dict(
        collect_summary(edges_df, "columns")
    )
    map_entries = ", ".join(
        f"{text(name)}, {array(map(double, sorted(set(edges))))}"
        for name, edges in edges_by_column.items()
    )
    binned_df = (
        counts_df.selectExpr("*", f"map({map_entries})[field_name] AS edges")
        .selectExpr(
            "*", "greatest(1, size(filter(edges, edge -> edge < value))) AS bin_no"
        )
        .selectExpr(
            "*",
            "edges[bin_no - 1] AS lower_edge",
            "coalesce(get(edges, bin_no), edges[0]) AS upper_edge",
        )
    )
    bin_keys = ["field_name", "bin_no", "lower_edge", "upper_edge"]
    return aggregate(binned_df, bin_keys, n="sum(n)", hits="sum(hits)")


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null."""
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    left_indices, right_indices = (
        array(map(str, indices)) for indices in zip(*index_pairs)
    )
    value_pairs_df = (
        df.selectExpr(f"{array(f'double({name})' for name in columns)} AS cells")
        .selectExpr("cells", f"explode(sequence(0, {len(index_pairs) - 1})) AS couple")
        .selectExpr(
            "couple",
            f"cells[{left_indices}[couple]] AS a",
            f"cells[{right_indices}[couple]] AS b",
        )
        .selectExpr(
            "couple", "if(b IS NULL, NULL, a) AS a", "if(a IS NULL, NULL, b) AS b"
        )
    )
    correlations_df = aggregate(
        value_pairs_df,
        ["couple"],
        n="count(a)",
        correlation="""CASE WHEN min(a) < max(a) AND min(b) < max(b)
            THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END""",
    )
    column_names = array(map(text, columns))
    left_name = f"{column_names}[{left_indices}[couple]]"
    right_name = f"{column_names}[{right_indices}[couple]]"
    symmetric_pairs = f"""array_distinct(array(named_struct('field_a', {left_name}, 'field_b', {right_name}),
        named_struct('field_a', {right_name}, 'field_b', {left_name})))"""
    return correlations_df.selectExpr(
        f"inline({symmetric_pairs})",
        "n",
        f"{clamp('correlation', -1, 1)} AS correlation",
    )
