"""Co-locate shingle sets that share an LSH forest subtrie, in blocks of bounded size.

Overlapping subtries are merged into one candidate group (the ``host`` column), so a text is shuffled
to a few groups instead of once per tree. Large groups are split into blocks. Comparing all pairs of
blocks would take quadratic time, so the two usual causes of skew are handled first:

- Large clusters of near duplicates lie close to the group's consensus set. The triangle inequality
  links the members of such a ``core`` without pairwise comparisons.
- Texts that only share a common passage (``is_remote``) can reach the similarity threshold only
  with a text that also shares their rare shingles. MinHashes of those shingles route them to small
  secondary groups (the ``annex`` column), or prune them if nothing matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlens.llm.corpus import with_row_ids
from cohortlens.llm.graphs import salted_join
from cohortlens.llm.lsh_forest import (
    EMPTY_MINHASH,
    LSHForest,
    frequent_shingles,
    shingle_sets,
)
from cohortlens.llm.words import offsets
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)
from cohortlens.operators.tasks import from_matrix

MAX_SETS_PER_BLOCK = 384
MAX_SHINGLES_PER_BLOCK = 300_000

# A shingle is common in a group if it occurs in more than this fraction of the first block's sets.
_COMMON_SHINGLE_FRACTION = 0.02
_METRICS_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "set_no": pa.int64(),
        "copies": pa.int64(),
        "distance": pa.float64(),
        "is_remote": pa.bool_(),
        "minima": pa.list_(pa.int64()),
    }
)


def assign_candidate_groups(sets: DataFrame, forest: LSHForest) -> DataFrame:
    """Return set_no, host and ``hosted``, a bitmask of the trees whose subtrie is in that group."""
    subtrie_key = f"xxhash64(tree, shiftrightunsigned(label, {forest.bits_below(forest.root_depth)}))"
    leaves = sets.selectExpr("set_no AS member", "posexplode(labels) AS (tree, label)")
    members = _group_subtries(
        leaves.selectExpr("member", "tree", f"{subtrie_key} AS subtrie")
    )
    return members.withColumnRenamed("member", "set_no")


def assign_blocks(
    members: DataFrame,
    texts: DataFrame,
    forest: LSHForest,
    sets_per_block: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return block assignments for primary and secondary groups, and (set_no, copies, core) rows.

    With ``count_links``, every pair of members of a core is linked. Otherwise each member is linked
    to the set closest to the group's consensus, which allows up to twice the core radius.
    """
    large_groups = _split_into_blocks(members, sets_per_block).where("blocks > 1")
    metrics = with_row_ids(
        _measure_large_groups(large_groups.join(texts, "set_no"), forest)
    )
    group_stats = aggregate(
        metrics, ["host"], nearest="min(distance)", has_remote="max(is_remote)"
    )
    metrics = metrics.join(broadcast_if_small(group_stats), "host")
    distance_bound = f"distance + {'distance' if count_links else 'nearest'}"
    core_members = metrics.where(f"{distance_bound} <= {1 - forest.threshold}D - 1e-9")
    cores = checkpoint_dataframe(
        aggregate(core_members, ["set_no", "copies"], core="min(host)")
    )

    members = members.join(broadcast_if_small(cores.drop("copies")), "set_no", "left")
    main_cores = aggregate(
        members.where("core IS NOT NULL"), ["host"], main="mode(core, true)"
    )
    remote_members = broadcast_if_small(
        metrics.where("is_remote").select("host", "set_no")
    )
    passthrough_cols = [name for name in members.columns if name != "host"]
    primary_members = (
        members.join(remote_members, ["host", "set_no"], "left_anti")
        .join(broadcast_if_small(main_cores), "host", "left")
        .selectExpr(
            *(*passthrough_cols, "host", "coalesce(core = main, false) AS is_passive"),
            *("array(0L) AS minima", "1L AS annexed"),
        )
    )
    secondary_members = members.join(
        _find_secondary_groups(metrics), ["host", "set_no"]
    ).selectExpr(
        *passthrough_cols,
        "annex AS host",
        "NOT is_remote AS is_passive",
        "minima",
        "annexed",
    )
    return (
        _split_into_blocks(
            primary_members.unionByName(secondary_members), sets_per_block, "is_passive"
        ),
        cores,
    )


def _group_subtries(leaves: DataFrame, seeks: str = "true") -> DataFrame:
    """Group overlapping subtries and return (member, host, hosted) rows.

    Only subtries with multiple members, at least one matching the predicate ``seeks``, are included.
    """
    subtries = aggregate(
        leaves,
        ["subtrie"],
        members="count(*)",
        head="min(member)",
        is_sought=f"max({seeks})",
    )
    candidate_subtries = checkpoint_dataframe(
        subtries.where("members > 1 AND is_sought").drop("is_sought")
    )
    candidate_leaves = salted_join(
        leaves, candidate_subtries, "subtrie", "members", "member"
    )
    edges = checkpoint_dataframe(
        aggregate(candidate_leaves, ["member", "head"], trees="bit_or(1L << tree)")
    )
    # A single round of min-label propagation merges a group without chaining unrelated groups.
    endpoints = edges.selectExpr(
        "head AS neighbour", "explode(array(member, head)) AS node"
    )
    min_neighbours = aggregate(
        endpoints, ["node"], host="min(neighbour)", uses="count(*)"
    )
    group_lookup = checkpoint_dataframe(
        min_neighbours.withColumnRenamed("node", "head")
    )
    assignments = salted_join(edges, group_lookup, "head", "uses", "member")
    return aggregate(assignments, ["member", "host"], hosted="bit_or(trees)")


def _find_secondary_groups(metrics: DataFrame) -> DataFrame:
    """Assign members to secondary groups with negative ids; ``annexed`` is their tree bitmask."""
    minhashes = metrics.where("has_remote").selectExpr(
        "*", "posexplode(minima) AS (tree, minimum)"
    )
    leaves = minhashes.where(f"minimum != {EMPTY_MINHASH}").selectExpr(
        "row_no AS member",
        "is_remote",
        "tree",
        "xxhash64(host, tree, minimum) AS subtrie",
    )
    secondary_groups = _group_subtries(leaves, seeks="is_remote").selectExpr(
        "member AS row_no", "-1 - host AS annex", "hosted AS annexed"
    )
    member_attributes = metrics.select(
        "row_no", "host", "set_no", "is_remote", "minima"
    )
    return checkpoint_dataframe(
        member_attributes.join(secondary_groups, "row_no").drop("row_no")
    )


def _split_into_blocks(
    members: DataFrame, sets_per_block: int, is_passive: str = "false"
) -> DataFrame:
    """Add each member's ``block`` index and its group's total number of ``blocks``.

    Passive members need not be compared with each other. They are assigned to the blocks after
    the first ``rim_blocks``.
    """

    def block_count_expr(condition: str) -> str:
        blocks_by_size = f"sum(if({condition}, shingles, 0)) / {MAX_SHINGLES_PER_BLOCK}"
        set_count = f"count_if({condition})"
        return f"int(least(ceil(greatest({set_count} / {sets_per_block}, {blocks_by_size})), {set_count}))"

    agg_exprs = {
        "rim_blocks": block_count_expr(f"NOT {is_passive}"),
        "inner_blocks": block_count_expr(is_passive),
    }
    group_sizes = checkpoint_dataframe(
        aggregate(members, ["host"], guests="count(*)", **agg_exprs)
    )
    block_expr = f"""CASE WHEN {is_passive} THEN rim_blocks + pmod(hash(set_no), inner_blocks)
        ELSE pmod(hash(set_no), rim_blocks) END"""
    with_sizes = salted_join(members, group_sizes, "host", "guests", "set_no")
    return with_sizes.selectExpr(
        "*", f"{block_expr} AS block", "rim_blocks + inner_blocks AS blocks"
    )


def _measure_large_groups(large_groups: DataFrame, forest: LSHForest) -> DataFrame:
    """Compare each member with the consensus set and common shingles of its group's first block.

    The bounds hold for any two reference sets, so this choice affects only how much work is pruned.
    """

    def summarize_group(members: pa.Table) -> pa.Table:
        reference_sets = _consensus_shingles(
            forest, shingle_sets(forest, members["text"].combine_chunks())
        )
        center, common = (
            from_matrix(shingles.view(np.int64)[None]) for shingles in reference_sets
        )
        group_metadata = {"crowd": members["host"][:1], "parts": members["blocks"][:1]}
        return pa.table(group_metadata | {"center": center, "common": common})

    def measure_block(members: pa.Table, summary: pa.Table) -> pa.Table:
        list_arrays = (summary[name].combine_chunks() for name in ("center", "common"))
        center, common = (
            array.flatten().to_numpy().view(np.uint64) for array in list_arrays
        )
        return (
            _measure_members(forest, members, center, common)
            if members
            else _METRICS_SCHEMA.empty_table()
        )

    large_groups = large_groups.select(
        "host", "block", "blocks", "set_no", "copies", "text"
    )
    schema = "crowd bigint, parts int, center array<bigint>, common array<bigint>"
    summaries = (
        large_groups.where("block = 0")
        .groupBy("host")
        .applyInArrow(summarize_group, schema)
    )
    replicated = summaries.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
    cogrouped = large_groups.groupBy("host", "block").cogroup(
        replicated.groupBy("crowd", "part")
    )
    return cogrouped.applyInArrow(measure_block, from_arrow_schema(_METRICS_SCHEMA))


def _consensus_shingles(
    forest: LSHForest, sets: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles found in most non-remote sets, and the common shingles across all sets."""
    common = frequent_shingles(
        sets, min(len(sets) / 2, max(_COMMON_SHINGLE_FRACTION * len(sets), 2))
    )
    is_rare, starts, sizes = _find_unknown_shingles(sets, common)
    is_remote = forest.is_remote(np.add.reduceat(is_rare, starts, dtype=int), sizes)
    consensus_inputs = [
        shingles for shingles, remote in zip(sets, is_remote) if not remote
    ] or sets
    return frequent_shingles(consensus_inputs, len(consensus_inputs) / 2), common


def _measure_members(
    forest: LSHForest, members: pa.Table, center: np.ndarray, common: np.ndarray
) -> pa.Table:
    sets = shingle_sets(forest, members["text"].combine_chunks())
    is_rare, starts, sizes = _find_unknown_shingles(sets, common)
    unmatched_counts = np.add.reduceat(
        _find_unknown_shingles(sets, center)[0], starts, dtype=int
    )
    metrics = [
        1 - (sizes - unmatched_counts) / (len(center) + unmatched_counts),
        forest.is_remote(np.add.reduceat(is_rare, starts, dtype=int), sizes),
        from_matrix(forest.minima(np.concatenate(sets), starts, is_rare)),
    ]
    return pa.table(
        [*members.select(_METRICS_SCHEMA.names[:3]).columns, *metrics],
        schema=_METRICS_SCHEMA,
    )


def _find_unknown_shingles(
    sets: list[np.ndarray], known: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of the concatenated shingles not in ``known``, plus set offsets and sizes."""
    sizes = np.array(list(map(len, sets)))
    shingles = np.concatenate(sets)
    is_unknown = np.searchsorted(known, shingles) == np.searchsorted(
        known, shingles, "right"
    )
    return is_unknown, offsets(sizes)[:-1], sizes
