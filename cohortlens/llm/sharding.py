"""Assign rows to shards through a weighted tree of regions and racks (CRUSH, Weil et al. 2006).

Each level uses weighted rendezvous hashing (straw2): every child scores ln(u) / weight, where u is
a hash of the row's key and the child's name, and the highest score wins. A child is therefore
chosen in proportion to its weight, and its score changes only if its subtree's weight does, so rows
never move between siblings whose weights are both unchanged.
Uses only built-in DataFrame functions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from cohortlens.llm.corpus import with_row_ids
from cohortlens.operators.ordering import rank_within_groups

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"


class Shard(NamedTuple):
    """A leaf of the placement tree. Set its weight to 0 to drain it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    also moves some rows from other regions to its neighbours, as their common ancestors gain weight.
    """
    rack_ids = (shard_id // shards_per_rack for shard_id in range(num_shards))
    return [
        Shard(
            f"region-{rack_id // racks_per_region}",
            f"rack-{rack_id % racks_per_region}",
            shard_id,
        )
        for shard_id, rack_id in enumerate(rack_ids)
    ]


def shard_for_key(key: Column | str, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key of any type, including null. Requires no shuffle."""

    def score_child(child: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(child["name"], key), 11) + 1) / 2.0**53
        return struct(log(uniform) / child["weight"], child["number"].alias("number"))

    node_id = lit(0)
    for level in _build_tree_levels(tree):
        children = get(from_json(lit(json.dumps(level)), _LEVEL_SCHEMA), node_id)
        node_id = array_max(transform(children, score_child))["number"]
    return node_id


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive zero-based position within its shard.

    Slots are ordered by a hash of the key, which makes the order pseudo-random, and then by
    ``tie_breakers``. Rows with the same key, including null, share a shard, and duplicate rows each
    get their own slot. No task holds a whole shard. Existing columns with these names are
    overwritten, and empty input returns no rows.
    """
    sharded_df = df.drop("shard", "slot").select(
        struct("*").alias("row"),
        shard_for_key(key, tree).alias("shard"),
        xxhash64(key).alias("mix"),
    )
    order_by = ["mix", *(col("row")[name] for name in (key, *tie_breakers)), "row_no"]
    ranked_df = rank_within_groups(
        with_row_ids(sharded_df), ["shard"], order_by, "place"
    )
    return ranked_df.selectExpr("row.*", "shard", "place - 1 AS slot")


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new Parquet directory, with one ``shard=N`` partition per shard."""
    sharded_df = df.withColumn("shard", shard_for_key(key, tree))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes of each level (regions, racks, shards), grouped by parent node."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Every shard needs a number of its own.")
    if any(shard.weight < 0 for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    levels, parent_ids = [], {(): 0}
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = {}
        for shard in sorted(shard for shard in tree if shard.weight):
            weights[shard[:depth]] = weights.get(shard[:depth], 0.0) + shard.weight
        node_ids = {
            path: path[-1] if depth == 3 else i for i, path in enumerate(weights)
        }
        children: list[list[dict]] = [[] for _ in parent_ids]
        for path, weight in weights.items():
            child = {
                "name": json.dumps(path),
                "weight": weight,
                "number": node_ids[path],
            }
            children[parent_ids[path[:-1]]].append(child)
        levels.append(children)
        parent_ids = node_ids
    return levels
