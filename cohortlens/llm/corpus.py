"""Utilities for reading a corpus, identifying its rows and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
)
from cohortlens.operators.ordering import rank_within_groups

# Space, tab, line feed, vertical tab, form feed and carriage return, for a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

# Forms a composite join key with doc_id, which identifies rows even with null or duplicate ids.
TEXT_HASH_EXPR = "xxhash64(text) AS text_hash"

_OVERSAMPLE_MARGIN = 100
_DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table, casting known ones to their expected types."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    column_types = {
        name: dtype for name, dtype in _DOCUMENT_TYPES.items() if name in docs.columns
    }
    return docs.withColumns(
        {name: docs[name].cast(dtype) for name, dtype in column_types.items()}
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one (doc_id, label) row per document labelled 0 or 1. Conflicts resolve to 1."""
    raw_labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "bigint(doc_id) AS doc_id", f"int({column}) AS label"
    )
    valid_labels = raw_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return aggregate(valid_labels, ["doc_id"], label="max(label)")


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def in_fold(fold_index: int, folds: int) -> Column:
    """Test whether the CRC-32 of the doc_id string falls in the given fold. False for a null id."""
    return expr(f"crc32(binary(string(doc_id))) % {folds} <=> {fold_index}")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and checkpoint the result, so the ids survive executor loss."""
    return checkpoint_dataframe(df.withColumn("row_no", monotonically_increasing_id()))


def sample_texts(
    texts: DataFrame, eligible: DataFrame, ids_per_stratum: int
) -> DataFrame:
    """Return distinct (stratum, text) rows for up to ``ids_per_stratum`` ids in each stratum.

    ``eligible`` has doc_id and stratum; ``texts`` has doc_id, text and optionally stratum.
    Ids are sampled by hash, so selecting them shuffles no text and is independent of partitioning.
    """
    id_hash = xxhash64("doc_id")
    id_hashes = eligible.select("stratum", id_hash.alias("ticket"))
    stratum_sizes = broadcast_if_small(
        aggregate(id_hashes, ["stratum"], ids="approx_count_distinct(ticket)")
    )
    # Hashes are uniform, so only about twice the requested sample size needs to be ranked.
    prefilter = f"(ticket / pow(2, 64) + 0.5) * ids < {2 * ids_per_stratum + _OVERSAMPLE_MARGIN}"
    candidates = (
        id_hashes.join(stratum_sizes, "stratum")
        .filter(prefilter)
        .select(id_hashes.columns)
        .distinct()
    )
    ranked = rank_within_groups(candidates, ["stratum"], ["ticket"], "place")
    sampled_ids = ranked.filter(f"place <= {ids_per_stratum}").select(id_hashes.columns)
    keyed_texts = texts.withColumn("ticket", id_hash)
    join_keys = [name for name in sampled_ids.columns if name in keyed_texts.columns]
    sampled_texts = keyed_texts.join(broadcast_if_small(sampled_ids), join_keys)
    deduplicated = aggregate(sampled_texts, ["stratum", "ticket"], text="min(text)")
    return checkpoint_dataframe(
        deduplicated.select("stratum", sanitize_text("text").alias("text")).distinct()
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``verdicts`` marks as kept, deduplicated by id and text.

    ``verdicts`` has one (doc_id, text_hash, kept) row per input row. Only rejected or duplicate
    keys are joined, so texts are not shuffled as long as those keys are few enough to broadcast.
    """
    flagged_keys = broadcast_if_small(
        aggregate(
            verdicts, ["doc_id", "text_hash"], stays="max(kept)", repeats="count(*)"
        )
        .filter("NOT stays OR repeats > 1")
        .selectExpr("doc_id AS disputed_id", "text_hash", "stays")
    )
    join_condition = docs["doc_id"].eqNullSafe(flagged_keys["disputed_id"]) & (
        xxhash64(docs["text"]) == flagged_keys["text_hash"]
    )
    unflagged_docs = docs.join(flagged_keys, join_condition, "left_anti")
    if flagged_keys.filter("stays").isEmpty():
        return unflagged_docs
    duplicate_docs = docs.join(
        flagged_keys, join_condition & flagged_keys["stays"], "left_semi"
    )
    return unflagged_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
