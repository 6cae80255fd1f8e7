"""Sequence packing of tokenised documents using minimum bin slack (Gupta and Ho 1999).

A document is split only if it exceeds the context window. Chunks of equal length are interchangeable,
so packing is planned from a length histogram, which has at most one row per length regardless of
corpus size. Each chunk is then assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cohortlens.llm.corpus import sanitize_text, with_row_ids
from cohortlens.llm.tokens import library_encoder
from cohortlens.llm.words import offsets, configure_text_session, slice_by_bytes
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    collect_summary,
    create_small_dataframe,
)
from cohortlens.operators.ordering import rank_within_groups
from cohortlens.operators.tasks import Batches

CONTEXT_LENGTH = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = (
    "seat_length bigint, first_rank bigint, last_rank bigint, per_window bigint, "
    "first_window bigint, first_offset bigint"
)


class PackingPattern(NamedTuple):
    """A layout shared by ``windows`` sequences, each holding ``lengths[n]`` chunks of length n."""

    lengths: dict[int, int]
    windows: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_definition: str,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into chunks of at most ``window`` tokens.

    Returns doc_id, start, length, doc_tokens and ids, with ids encoded as little-endian uint32. A
    null or empty text produces only ``eos_id``. Each row is treated as a separate document, including
    duplicates and rows with a null id. Other columns are ignored; an empty input returns no chunks.
    """

    def chunk_partition(batches: Batches) -> Batches:
        encoder = library_encoder(tokenizer_definition)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                encoded = encoder.encode(batch["text"][row_slice])
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice], encoded, eos_id, window
                )

    configure_text_session(docs.sparkSession)
    texts_df = docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack_chunks(chunks_df: DataFrame, window: int = CONTEXT_LENGTH) -> DataFrame:
    """Add zero-based, contiguous ``sequence_id`` and ``offset`` to rows of doc_id, start and length.

    Chunks of equal length are assigned to slots in order of a hash of doc_id and start.
    """
    select_exprs = ("struct(*) AS piece", "length", "xxhash64(doc_id, start) AS mix")
    chunks_df = with_row_ids(
        chunks_df.drop("sequence_id", "offset").selectExpr(*select_exprs)
    )
    histogram = collect_summary(
        aggregate(chunks_df, ["length"], n="count(*)"), "lengths", window
    )
    patterns = plan_packing(dict(histogram), window)
    slots_df = broadcast_if_small(
        create_small_dataframe(
            chunks_df.sparkSession, _slot_ranges(patterns), _SLOT_SCHEMA
        )
    )
    ranked_df = rank_within_groups(chunks_df, ["length"], ["mix", "row_no"], "rank")
    join_condition = expr(
        "length = seat_length AND rank BETWEEN first_rank AND last_rank"
    )
    return ranked_df.join(slots_df, join_condition).selectExpr(
        "piece.*",
        "first_window + (rank - first_rank) div per_window AS sequence_id",
        "first_offset + (rank - first_rank) % per_window * length AS offset",
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence with sequence_id, n_tokens, chunk offsets and concatenated ids.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sequences_df = aggregate(
        packed_df,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    byte_length_expr = f"int({_TOKEN_ID_DTYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {window}))"
    pad_literal = f"X'{np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()}'"
    ids_expr = f"rpad({concat_expr}, {byte_length_expr}, {pad_literal}) AS ids"
    return sequences_df.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS offsets", ids_expr
    )


def plan_packing(histogram: Mapping[int, int], window: int) -> list[PackingPattern]:
    """Build packing patterns from a histogram of chunk lengths.

    Each pattern starts with the longest remaining chunk, fills the rest of the window as tightly as
    possible, and is repeated as many times as the remaining chunks allow.
    """
    if not all(0 < length <= window for length in histogram):
        raise ValueError(f"Pieces must have 1 to {window} tokens.")
    remaining = dict(sorted(histogram.items(), reverse=True))
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        lengths = closest_subset_sum(
            remaining | {longest: remaining[longest] - 1}, window - longest
        )
        lengths[longest] += 1
        num_windows = min(
            remaining[length] // count for length, count in lengths.items()
        )
        patterns.append(
            PackingPattern(dict(sorted(lengths.items(), reverse=True)), num_windows)
        )
        for length, count in lengths.items():
            remaining[length] -= num_windows * count
            if not remaining[length]:
                del remaining[length]
    return patterns


def closest_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of ``available`` lengths with the largest sum not exceeding ``capacity``.

    Uses a bitset in which bit s is set if sum s is reachable. Lengths are added in the given order,
    in groups of 1, 2, 4, ... chunks (binary splitting), until the capacity can be filled exactly, so
    earlier lengths are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            num_chunks = min(group_size, count)
            history.append((length, num_chunks, reachable))
            reachable |= (reachable << length * num_chunks) & capacity_mask
            count = count - num_chunks
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, num_chunks, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += num_chunks
            total -= length * num_chunks
    return selected


def _slot_ranges(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks, and their placement, for each length in each pattern."""
    assigned_counts, first_window = Counter(), 0
    for lengths, num_windows in patterns:
        offset = 0
        for length, count in lengths.items():
            last_rank = assigned_counts[length] + count * num_windows
            yield length, assigned_counts[
                length
            ] + 1, last_rank, count, first_window, offset
            assigned_counts[length] = last_rank
            offset += length * count
        first_window += num_windows


def _build_chunk_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    bounds = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), bounds[1:], eos_id).astype(
        _TOKEN_ID_DTYPE
    )
    doc_lengths = np.diff(bounds) + 1
    chunk_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    starts = (np.arange(len(doc_indices)) - offsets(chunk_counts)[doc_indices]) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    byte_offsets = (offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    chunk_bytes = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            chunk_bytes,
        ],
        names=["doc_id", "start", "length", "doc_tokens", "ids"],
    )
