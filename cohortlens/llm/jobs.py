"""Jobs that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortlens.llm import (
    exact_copies,
    language,
    near_copies,
    packing,
    pii,
    quality_model,
    quality_rules,
    sharding,
    tokens,
    toxicity,
)
from cohortlens.llm.corpus import in_fold, read_documents, read_labels
from cohortlens.operators.frames import checkpoint_dataframe

WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 24
ID_BYTES = 8
DEFAULT_TOXIC_PRIOR = 0.1

SURROGATE_KEY_CONF = "spark.cohortlens.surrogates.secret"
# For demos only: anyone who knows the key can verify guesses of the original values.
DEMO_SURROGATE_KEY = "cohortlens-trial"

# DuckDB SQL equivalent of ``exact_copy_groups``.
EXACT_COPY_GROUPS_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW ranked AS (PARTITION BY body ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the surrogates' spans."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = pii.replace_entities(docs, get_surrogate_key(spark))
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(spans) AS n_replaced", "spans"
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the key set in ``SURROGATE_KEY_CONF``, or warn and use ``DEMO_SURROGATE_KEY``."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is unset; using the public key.", SURROGATE_KEY_CONF
        )
    return (key or DEMO_SURROGATE_KEY).encode()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_definition = tokens.read_tokenizer(spark, WORD_TOKENIZER, tokenizer_dir)
    encoded = tokens.encode(
        read_documents(spark, data_dir), tokenizer_definition, and_decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and segments, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(0, folds=5))
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "segments")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds from training."""
    held_out = in_fold(2, folds=4)
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir, "toxic")
    model = train_toxicity_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def train_toxicity_from_labels(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train with label 1 as confirmed positives, using label 0 only to estimate the class prior.

    The prior cannot be estimated without any 0 labels, so it falls back to ``DEFAULT_TOXIC_PRIOR``.
    """
    positive_rate, min_label = labels.selectExpr("avg(label)", "min(label)").first()
    prior = positive_rate if min_label == 0 else DEFAULT_TOXIC_PRIOR
    return toxicity.train_toxicity_model(docs, labels.filter("label = 1"), prior)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and outlier test."""
    return quality_rules.apply_quality_rules(read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after one is added.

    The shard depends only on the id, which the ``law`` column records as ``key``. The 24 shards
    fill two regions, so the added shard starts a third and rows move only to that shard.
    """
    content_expr = "binary(coalesce(text, ''))"
    entries = read_documents(spark, data_dir).selectExpr(
        "doc_id",
        f"bigint(length({content_expr})) + {ID_BYTES} AS size",
        f"crc32({content_expr}) AS text_crc32",
    )
    tree = sharding.build_uniform_tree(NUM_SHARDS)
    expanded_tree = sharding.build_uniform_tree(NUM_SHARDS + 1)
    return sharding.assign_shards(
        entries, tree, tie_breakers=["text_crc32", "size"]
    ).select(
        *entries.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", expanded_tree).alias("grown_shard"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the retained document."""
    return exact_copies.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a 0.8 similarity threshold."""
    return near_copies.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of four folds from training."""
    held_out = in_fold(2, folds=4)
    features = quality_model.with_text_statistics(read_documents(spark, data_dir))
    features = checkpoint_dataframe(features.select("doc_id", "statistics"))
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    model = quality_model.train_quality_model(features, labels)
    scored = quality_model.score_quality(features, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in a packed 2,048-token sequence."""
    return build_packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing manifest for ``docs``, shuffling checksums instead of token ids."""
    tokenizer_definition = tokens.read_tokenizer(
        docs.sparkSession, PACKING_TOKENIZER, tokenizer_dir
    )
    chunks = packing.tokenize_and_chunk(docs, tokenizer_definition, EOS_TOKEN_ID)
    return packing.pack_chunks(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )
