"""Salted joins for skewed keys and connected components, for tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)

ROWS_PER_SALT = 100_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    count_col: str,
    salt_by: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to a materialised lookup table, salting hot keys to avoid skew.

    ``lookup_df`` has one row per key, and its ``count_col`` holds that key's row count in ``df``.
    Rows with a hot key are spread across tasks by a hash of their ``salt_by`` column, and the
    matching lookup row is replicated for each salt.
    """
    with_salt_counts = lookup_df.withColumn(
        "_salts", expr(f"int(ceil({count_col} / {rows_per_salt}))")
    )
    hot_keys = broadcast_if_small(
        with_salt_counts.filter("_salts > 1").select(join_key, "_salts")
    )
    salt = expr(f"pmod(hash({salt_by}), coalesce(_salts, 1))")
    salted = (
        df.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated = with_salt_counts.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``root``, the minimum of its component.

    Roots themselves have no row. Large-star and small-star steps (Kiveris et al. 2014) alternate
    until the graph is a star forest, which takes a logarithmic number of iterations. No step
    collects a node's adjacency list, and adaptive query execution can split every skewed join.
    """
    edges = checkpoint_dataframe(_orient_edges(edges))
    while not _is_star_forest(edges):
        root_parents = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = edges.join(root_parents, "root", "left").selectExpr(
            "node a", "coalesce(lowest, root) b"
        )
        edges = checkpoint_dataframe(_orient_edges(large_star))
        small_star = edges.join(_min_neighbours(edges), "node")
        edges = checkpoint_dataframe(
            _orient_edges(
                small_star.selectExpr("explode(array(node, root)) a", "lowest b")
            )
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return oriented.distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node"], lowest="min(root)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "posexplode(array(root, node)) AS (is_upper, end_node)"
    )
    degrees = aggregate(
        endpoints, ["end_node"], has_lower="max(is_upper)", degree="count(*)"
    )
    return degrees.filter("has_lower = 1 AND degree > 1").count() == 0
