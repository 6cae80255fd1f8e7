"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, whatever their names. Texts are never truncated,
null ids sort last, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortlens.llm import exact_copies, jobs, near_copies, pii, toxicity
from cohortlens.llm.corpus import read_documents, read_labels
from cohortlens.sources.storage import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier from the ``labels`` table and drop the documents it flags.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If no document
    is labelled toxic, all rows are kept.
    """
    model = jobs.train_toxicity_from_labels(docs, read_labels(spark, sf_dir, "toxic"))
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null, empty and blank texts form a single group. Identical rows are also deduplicated.
    """
    return exact_copies.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id of each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Null and blank texts are not clustered. Identical rows are deduplicated.
    """
    return near_copies.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present.

    No rows are dropped, and null or empty texts are unchanged.
    """
    pseudonymized = pii.replace_entities(
        docs, jobs.get_surrogate_key(spark), with_spans=False
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence.

    Each row is treated as a document. A null or empty text yields only the EOS token.
    """
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Output is written under ``output_dir``, which defaults to the session's shared directory.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.save(name, stage(spark, docs, sf_dir))
    return docs
