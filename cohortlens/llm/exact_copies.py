"""Exact deduplication using an extendible hash index on shared storage (Fagin et al. 1979).

A text's key is the hash of its ``body``, the text with whitespace removed. The directory maps key
prefixes to buckets, so each bucket is a key range. One task processes each bucket, comparing bodies
byte for byte and resolving hash collisions by chaining. Splitting does not help a bucket skewed by
duplicates, so such a bucket gets overflow pages that are processed separately.
Only built-in DataFrame functions are used, and texts are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cohortlens.llm.corpus import (
    ASCII_WHITESPACE,
    TEXT_HASH_EXPR,
    filter_by_verdicts,
    with_row_ids,
)
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)
from cohortlens.sources.storage import Workspace

KEY_BITS = 62

# The default bucket capacity scales with the corpus to keep the directory small enough to broadcast.
_SMALLEST_CAPACITY, _FULL_BUCKETS = 256, 1 << 16
_EXTRA_PREFIX_BITS = 3


@dataclass(frozen=True)
class HashIndex:
    """A persisted extendible hash index.

    ``directory`` has 2**depth rows of slot, local_depth, bucket and pages; a bucket's id is its
    first slot. ``entries`` has one row per distinct body: bucket, key, link (its position in the
    key's collision chain), text_sha256, group_size, keep_id and keep_length.
    """

    directory: DataFrame
    entries: DataFrame
    depth: int
    key_bits: int


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_capacity: int | None = None,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each input row.

    Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty.
    Exactly one row per group is kept: the one with the most code points, then the smallest id
    (nulls last), with remaining ties broken arbitrarily. Other columns are ignored, and empty input
    produces empty output.

    The index is saved under ``index_dir``, which defaults to the shared workspace. A bucket splits
    when it exceeds ``bucket_capacity`` keys. Lowering ``key_bits`` lengthens collision chains but
    does not affect the result.
    """
    keyed_docs = _with_hash_key(docs, key_bits)
    workspace = Workspace(docs.sparkSession, index_dir)
    probes = with_row_ids(
        keyed_docs.withColumn("text_sha256", _body_sha256()).drop("body")
    )
    index = _build_index(keyed_docs, probes, workspace, bucket_capacity, key_bits)
    keep_condition = "doc_id <=> keep_id AND length = keep_length AND NOT is_repeat"
    return _look_up(index, _flag_tied_rows(probes)).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        f"{keep_condition} AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs, index_dir))


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    text = coalesce("text", lit(""))
    normalized = docs.select(
        "doc_id",
        expr(TEXT_HASH_EXPR),
        length(text).alias("length"),
        regexp_replace(text, f"[{ASCII_WHITESPACE}]+", "").cast("binary").alias("body"),
    )
    return normalized.withColumn(
        "key", shiftrightunsigned(xxhash64("body"), 64 - key_bits)
    )


def _body_sha256() -> Column:
    return sha2("body", 256)


def _build_index(
    keyed_docs: DataFrame,
    probes: DataFrame,
    workspace: Workspace,
    capacity: int | None,
    key_bits: int,
) -> HashIndex:
    keys = checkpoint_dataframe(aggregate(probes, ["key"], row_count="count(*)"))
    key_count = keys.count()
    capacity = capacity or max(_SMALLEST_CAPACITY, math.ceil(key_count / _FULL_BUCKETS))
    directory, depth = _grow_directory(keys, key_count, capacity, key_bits)
    directory = broadcast_if_small(
        workspace.save("directory", directory.hint("rebalance"))
    )
    bucketed_docs = _assign_buckets(keyed_docs, directory, depth, key_bits)
    return HashIndex(
        directory,
        workspace.save("buckets", _build_bucket_entries(bucketed_docs)),
        depth,
        key_bits,
    )


def _grow_directory(
    keys: DataFrame, key_count: int, capacity: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Start with one bucket and double the directory until no bucket needs to split."""
    prefix_bits = (key_count // capacity).bit_length()
    while True:
        prefix_bits = min(prefix_bits + _EXTRA_PREFIX_BITS, key_bits)
        prefix_counts = _count_by_prefix(keys, prefix_bits, key_bits)
        over_capacity = prefix_counts.filter(
            f"key_count > {capacity} AND local_depth < {key_bits}"
        )
        depth = over_capacity.selectExpr("coalesce(max(local_depth) + 1, 0)").first()[0]
        if depth <= prefix_bits:
            break
    directory = keys.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS slot", "0 AS local_depth"
    )
    over_capacity = broadcast_if_small(over_capacity.coalesce(1))
    for level in range(depth):
        buckets_to_split = over_capacity.filter(f"local_depth = {level}")
        split_flags = buckets_to_split.selectExpr("prefix AS slot", "1 AS split")
        directory = directory.join(split_flags, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + coalesce(split, 0) AS local_depth",
        )
    with_prefix = directory.withColumn(
        "prefix", expr(f"shiftright(slot, {depth} - local_depth)")
    )
    with_pages = with_prefix.join(
        prefix_counts, ["local_depth", "prefix"], "left"
    ).selectExpr(
        "slot",
        "local_depth",
        f"shiftleft(prefix, {depth} - local_depth) AS bucket",
        f"int(greatest(ceil(row_count / {2 * capacity}), 1)) AS pages",
    )
    return with_pages, depth


def _count_by_prefix(keys: DataFrame, prefix_bits: int, key_bits: int) -> DataFrame:
    """Count keys and rows for every prefix of up to ``prefix_bits`` bits in a single pass."""
    leaf_counts = aggregate(
        keys.selectExpr(
            f"shiftright(key, {key_bits - prefix_bits}) AS longest", "row_count"
        ),
        ["longest"],
        key_count="count(*)",
        row_count="sum(row_count)",
    )
    prefixes = leaf_counts.withColumn(
        "local_depth", expr(f"explode(sequence(0, {prefix_bits}))")
    ).withColumn("prefix", expr(f"shiftright(longest, {prefix_bits} - local_depth)"))
    agg_exprs = {"key_count": "sum(key_count)", "row_count": "sum(row_count)"}
    return checkpoint_dataframe(
        aggregate(prefixes, ["local_depth", "prefix"], **agg_exprs)
    )


def _assign_buckets(
    df: DataFrame, directory: DataFrame, depth: int, key_bits: int
) -> DataFrame:
    with_slot = df.withColumn("slot", shiftright("key", key_bits - depth))
    return with_slot.join(directory.select("slot", "bucket", "pages"), "slot", "left")


def _build_bucket_entries(bucketed_docs: DataFrame) -> DataFrame:
    """Build all index entries. Only bodies on overflow pages are reshuffled, once per page."""
    with_page = bucketed_docs.withColumn(
        "page", expr("pmod(xxhash64(doc_id, spark_partition_id()), pages)")
    )
    page_aggregates = aggregate(
        with_page.repartition("bucket", "page"),
        ["bucket", "page", "pages", "key", "body"],
        group_size="count(*)",
        keeper="min(struct(-length AS shortness, doc_id IS NULL AS lacks_id, doc_id))",
    )
    partial_entries = page_aggregates.withColumn(
        "text_sha256", _body_sha256()
    ).withColumn("body", expr("if(pages > 1, body, NULL)"))
    entries = aggregate(
        partial_entries.repartition("bucket"),
        ["bucket", "key", "text_sha256", "body"],
        group_size="sum(group_size)",
        keeper="min(keeper)",
    )
    chain_position = (
        row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
        - 1
    )
    return entries.withColumn("link", chain_position).selectExpr(
        "bucket",
        "key",
        "link",
        "text_sha256",
        "group_size",
        "keeper.doc_id AS keep_id",
        "-keeper.shortness AS keep_length",
    )


def _flag_tied_rows(probes: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether an earlier row has the same doc_id, length and text_sha256."""
    with_tie_key = probes.withColumn("tie", struct("doc_id", "length", "text_sha256"))
    tie_groups = aggregate(
        with_tie_key, ["tie"], first_no="min(row_no)", n="count(*)"
    ).filter("n > 1")
    joined = with_tie_key.join(broadcast_if_small(tie_groups.drop("n")), "tie", "left")
    return joined.withColumn("is_repeat", expr("coalesce(row_no > first_no, false)"))


def _look_up(index: HashIndex, probes: DataFrame) -> DataFrame:
    """Join each probe to its index entry, replicating entries to every page of their bucket."""
    layout = (index.directory, index.depth, index.key_bits)
    replicated_entries = _assign_buckets(
        index.entries.drop("bucket"), *layout
    ).withColumn("page", expr("explode(sequence(0, pages - 1))"))
    salted_probes = _assign_buckets(probes, *layout).withColumn(
        "page", expr("pmod(hash(row_no), pages)")
    )
    return salted_probes.join(
        replicated_entries, ["key", "page", "text_sha256"], "left"
    )
