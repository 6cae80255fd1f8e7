"""Near-duplicate detection: a Jaccard similarity self-join on word shingles using a MinHash LSH Forest.

1. Texts with identical shingles are deduplicated into one set, so exact duplicates add no more work.
2. Spark groups the labels by root prefix. Most of these buckets hold a single set and are dropped.
3. The remaining sets are assigned to candidate groups (see ``hosts``). Large groups are split into
   blocks, and each pair of blocks that must be compared forms a cell.
4. A task searches a cell's tries and verifies the candidates against their shingles. It emits a match
   count and one connecting edge per set instead of every matching pair.
5. The connected components of those edges are the duplicate clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortlens.llm.corpus import (
    TEXT_HASH_EXPR,
    filter_by_verdicts,
    sanitize_text,
    with_row_ids,
)
from cohortlens.llm.graphs import connected_components, salted_join
from cohortlens.llm.hosts import (
    MAX_SETS_PER_BLOCK,
    assign_candidate_groups,
    assign_blocks,
)
from cohortlens.llm.lsh_forest import (
    LSHForest,
    SortedTries,
    shingle_sets,
    jaccard_similarities,
)
from cohortlens.llm.words import mix64, apply_text_udf
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)
from cohortlens.operators.tasks import from_matrix, to_matrix

_SIGNATURE_SCHEMA = (
    "shingles bigint, digest struct<low: bigint, high: bigint>, labels array<bigint>"
)
_MATCHES_SCHEMA = "set_no bigint, joined_to bigint, links bigint"


def find_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = LSHForest(),
    block_sets: int = MAX_SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Return doc_id, class_id, n_links, class_size, kept and text_hash for each input row.

    Two rows match if the Jaccard similarity of their shingle sets is at least the forest's threshold.
    Shingles are built from lowercased words split on ASCII whitespace. A text shorter than one shingle
    is treated as a single shingle; null and blank texts match nothing. ``n_links`` is a row's number
    of matches, including identical texts and duplicate rows.

    A cluster is a connected component of matching rows. Its ``class_id`` is its smallest doc_id
    (nulls last), and only that row is marked ``kept``. Other columns are ignored, and an empty input
    returns no rows.

    ``block_sets`` limits the work per task and does not affect the recall guarantee. If
    ``count_links`` is false, ``n_links`` is omitted and the same clusters take fewer comparisons.
    """
    signature = apply_text_udf(
        docs.sparkSession,
        lambda texts: _compute_signatures(forest, texts),
        _SIGNATURE_SCHEMA,
    )
    signatures_df = docs.select(
        "doc_id", expr(TEXT_HASH_EXPR), signature.alias("signature")
    )
    rows_df = with_row_ids(signatures_df.select("doc_id", "text_hash", "signature.*"))
    sets_df = _deduplicate_sets(rows_df)
    source_row_expr = "struct(first.doc_id, first.text_hash) AS source_row"
    set_metadata_df = sets_df.selectExpr(
        "set_no", "shingles", "copies", "labels", source_row_expr
    )
    candidates_df = checkpoint_dataframe(
        set_metadata_df.join(
            broadcast_if_small(assign_candidate_groups(sets_df, forest)), "set_no"
        )
    )
    texts_df = _get_candidate_texts(candidates_df, docs)
    blocks_df, cores_df = assign_blocks(
        candidates_df, texts_df, forest, block_sets, count_links
    )
    cell_matches_df = _search_cells(blocks_df.join(texts_df, "set_no"), forest)
    matches_df = checkpoint_dataframe(
        cell_matches_df.union(_count_core_links(cores_df))
    )
    clustered_df = salted_join(
        rows_df,
        _build_clusters(sets_df, matches_df),
        "digest",
        "copies",
        "row_no",
        "left",
    )
    return clustered_df.selectExpr(
        "doc_id",
        "if(leader IS NULL, doc_id, leader.doc_id) AS class_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "coalesce(class_size, 1) AS class_size",
        "coalesce(row_no = leader.row_no, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, preserving all columns."""
    return filter_by_verdicts(
        docs, find_near_duplicates(docs, forest, count_links=False)
    )


def _compute_signatures(forest: LSHForest, texts: pa.Array) -> pa.Array:
    shingles, bounds = forest.shingles(texts)
    sizes = np.diff(bounds)
    starts = bounds[:-1][sizes > 0]
    labels = np.zeros((len(texts), forest.trees), np.uint64)
    labels[sizes > 0] = forest.labels(shingles, starts)
    hash_sums = np.zeros((2, len(texts)), np.uint64)
    hash_sums[:, sizes > 0] = [
        np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))
    ]
    digest = pa.StructArray.from_arrays(list(hash_sums.view(np.int64)), ["low", "high"])
    columns = [sizes, digest, from_matrix(labels.view(np.int64))]
    return pa.StructArray.from_arrays(columns, ["shingles", "digest", "labels"])


def _deduplicate_sets(rows_df: DataFrame) -> DataFrame:
    """Collapse rows with identical shingles into one set, represented by its ``first`` row."""
    representative_expr = (
        "struct(doc_id IS NULL AS lacks_id, doc_id, text_hash, row_no)"
    )
    sets_df = aggregate(
        rows_df.filter("shingles > 0"),
        ["digest", "shingles"],
        copies="count(*)",
        first=f"min({representative_expr})",
        labels="any_value(labels)",
    )
    return checkpoint_dataframe(sets_df.withColumn("set_no", col("first.row_no")))


def _get_candidate_texts(guests: DataFrame, docs: DataFrame) -> DataFrame:
    """Return set_no and text for sets in a candidate group. Other texts are no longer needed."""
    source_keys_df = broadcast_if_small(
        guests.select("set_no", "source_row").distinct()
    )
    texts_df = docs.select(
        expr(f"struct(doc_id, {TEXT_HASH_EXPR})").alias("source_row"), "text"
    )
    matched_df = texts_df.join(source_keys_df, "source_row").dropDuplicates(["set_no"])
    return checkpoint_dataframe(
        matched_df.select("set_no", sanitize_text("text").alias("text"))
    )


def _count_core_links(cores_df: DataFrame) -> DataFrame:
    totals_df = checkpoint_dataframe(
        aggregate(cores_df, ["core"], size="sum(copies)", joined_to="min(set_no)")
    )
    members_df = salted_join(cores_df, totals_df, "core", "size", "set_no")
    return members_df.selectExpr("set_no", "joined_to", "size - copies AS links")


def _search_cells(placed: DataFrame, forest: LSHForest) -> DataFrame:
    """Replicate each set to the cells that include its block, then search each cell for matches.

    Block pairs are skipped unless at least one of the two block indices is below ``rim_blocks``.
    """

    def search_cell(cell_key: tuple, members: pa.Table) -> pa.Table:
        return _compare_block_pair(
            forest, members, one_block=cell_key[1] == cell_key[2]
        )

    other_blocks = expr(
        "explode(sequence(0, if(block < rim_blocks, blocks, rim_blocks) - 1))"
    )
    replicated_df = placed.filter("rim_blocks > 0").withColumn("other", other_blocks)
    cells_df = replicated_df.selectExpr(
        *("host", "least(block, other) AS low", "greatest(block, other) AS high"),
        *("set_no", "copies", "block", "labels", "hosted", "minima", "annexed", "text"),
        "coalesce(core, -1 - set_no) AS circle",
    )
    return cells_df.groupBy("host", "low", "high").applyInArrow(
        search_cell, _MATCHES_SCHEMA
    )


def _compare_block_pair(
    forest: LSHForest, members: pa.Table, one_block: bool
) -> pa.Table:
    """Return a match count and a connecting edge for each set with a match in this cell.

    Each pair is counted only once: in its core if both sets share one, otherwise in the candidate
    group that owns their first shared bucket.
    """
    set_ids, copies, block_ids, core_ids = (
        members[name].to_numpy() for name in ("set_no", "copies", "block", "circle")
    )
    label_tries, minima_tries = (
        SortedTries(to_matrix(members[name]).view(np.uint64))
        for name in ("labels", "minima")
    )
    join_side = set_ids if one_block else block_ids
    pair_mask = (join_side[:, None] != join_side) & (core_ids[:, None] != core_ids)
    pair_mask &= _is_first_collision(
        label_tries.share_node(forest.bits_below(forest.root_depth)), members["hosted"]
    )
    pair_mask &= _is_first_collision(minima_tries.share_node(0), members["annexed"])
    candidate_indices = np.flatnonzero(pair_mask.any(axis=1))
    if len(candidate_indices):
        sets = shingle_sets(
            forest, members["text"].take(candidate_indices).combine_chunks()
        )
        sizes = np.ones(len(set_ids))
        sizes[candidate_indices] = list(map(len, sets))
        pair_mask = forest.search(label_tries, sizes, pair_mask)
        if pair_mask.any():
            pair_mask[np.ix_(candidate_indices, candidate_indices)] &= (
                jaccard_similarities(sets) >= forest.threshold
            )
    matches = {
        "set_no": set_ids,
        "joined_to": set_ids[_component_roots(pair_mask)],
        "links": pair_mask @ copies,
    }
    return pa.table(matches).filter(pair_mask.any(axis=1))


def _is_first_collision(collisions: np.ndarray, trees: pa.ChunkedArray) -> np.ndarray:
    """Return, per pair, whether the first tree it collides in is set in the ``trees`` bitmask."""
    is_bit_set = (trees.to_numpy()[:, None] >> collisions.argmax(axis=0)) & 1 == 1
    return is_bit_set & collisions.any(axis=0)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots


def _build_clusters(sets_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return digest, copies, n_links, class_size and leader for sets with exact or near duplicates."""
    components_df = connected_components(
        matches_df.selectExpr("set_no AS a", "joined_to AS b")
    )
    duplicates_df = checkpoint_dataframe(
        sets_df.join(
            aggregate(matches_df, ["set_no"], links="sum(links)"), "set_no", "left"
        )
        .join(components_df.withColumnRenamed("node", "set_no"), "set_no", "left")
        .withColumn("n_links", expr("copies - 1 + coalesce(links, 0)"))
        .filter("n_links > 0")
        .selectExpr(
            "digest", "copies", "first", "n_links", "coalesce(root, set_no) AS root"
        )
    )
    clusters_df = aggregate(
        duplicates_df, ["root"], class_size="sum(copies)", leader="min(first)"
    )
    clustered_df = salted_join(
        duplicates_df, checkpoint_dataframe(clusters_df), "root", "class_size", "digest"
    )
    return checkpoint_dataframe(clustered_df.drop("root", "first"))
