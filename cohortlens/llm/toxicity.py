"""A toxicity classifier trained with non-negative positive-unlabelled (PU) learning.

Unlabelled text is a mixture with a known toxic fraction, the class prior. The loss on its non-toxic
part is therefore the loss on all of it, minus the prior times the loss on confirmed toxic examples.
A flexible model can drive that difference below zero by overfitting those examples, so the risk
clamps it at zero, and training reverses its gradient whenever it is negative (Kiryo et al. 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, sort_array

from cohortlens.llm.corpus import sample_texts
from cohortlens.llm.words import (
    TokenizedTexts,
    offsets,
    apply_text_udf,
    configure_text_session,
    slice_by_bytes,
)
from cohortlens.models.classifiers import sigmoid
from cohortlens.operators.frames import aggregate
from cohortlens.operators.tasks import Batches

TOXICITY_THRESHOLD = 0.3

# Use prefixes as well as whole words as features, to match word forms not seen in training.
STEM_LENGTHS = range(4, 9)
# A stem is counted once per distinct word that has it in a text, up to this limit.
MAX_FORMS_PER_STEM = 3

_MIN_Z_SCORE = 3.0
_STEPS, _FIRST_RATE = 300, 0.3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: a text's log-odds are ``bias`` plus the weights of its matching ``stems``."""

    stems: list[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_size: int = 10_000,
    vocabulary_size: int = 1000,
    sparsity: float = 1.25,
) -> ToxicityModel:
    """Train with the doc_ids in ``confirmed`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the toxic fraction of ``docs``. Training samples at most ``sample_size`` distinct
    texts from each group. The features are the ``vocabulary_size`` or fewer stems that are most
    significantly overrepresented in the confirmed texts. ``sparsity`` scales the L1 penalty, which
    is higher for less significant stems. With no confirmed texts, or with a prior of 0, the model
    scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share, not {prior}.")
    strata = confirmed.selectExpr("doc_id", "true AS stratum").union(
        docs.selectExpr("doc_id", "false AS stratum")
    )
    sample = sample_texts(docs.select("doc_id", "text"), strata, sample_size)
    n_positive, n_unlabelled = sample.selectExpr(
        "count_if(stratum)", "count_if(NOT stratum)"
    ).first()
    sample = sample.withColumnRenamed("stratum", "is_confirmed")
    if not (n_positive and prior):
        return ToxicityModel([], np.zeros(0), -math.inf)
    vocabulary, z_scores = _select_discriminative_stems(
        sample, n_positive, n_unlabelled, vocabulary_size
    )
    stem_ids = apply_text_udf(
        docs.sparkSession, partial(_lookup_stems, vocabulary), "array<int>"
    )
    features_df = sample.select("is_confirmed", sort_array(stem_ids).alias("stems"))
    pattern_counts = aggregate(features_df, ["is_confirmed", "stems"], n="count(*)")
    weights, bias = minimise_risk(
        pattern_counts.coalesce(1)
        .sortWithinPartitions("is_confirmed", "stems")
        .toArrow(),
        prior,
        sparsity * prior / (math.sqrt(n_positive) * z_scores**2),
    )
    return ToxicityModel(
        vocabulary.filter(weights > 0).to_pylist(), weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add each full text's toxicity ``score``, and ``predicted``, 1 if ``score >= threshold``.

    Words are case-insensitive runs of letters. A null or empty text scores the same as one with no
    matching stems. Rows are scored independently, so duplicates and empty tables need no special
    handling and there is no shuffle. Existing columns with these names are replaced.
    """
    score = apply_text_udf(docs.sparkSession, partial(_score_texts, model), "double")
    scored_df = docs.withColumn("score", score)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, partial(_score_texts, model), "double")
        < threshold
    )


def minimise_risk(
    pattern_counts: pa.Table, prior: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Each row represents ``n`` texts with the same ``stems`` and ``is_confirmed``. The non-toxic term
    uses the sigmoid loss, which is bounded and so limits the noise in its estimate. Confirmed texts
    use half the logistic loss, which has the same slope at zero log-odds but does not saturate on
    misclassified examples. Weights have L1 ``penalties`` and are constrained to be non-negative, so
    benign words cannot offset toxic ones.
    """
    stems = pattern_counts["stems"].combine_chunks()
    n_features = len(penalties)
    rows = stems.value_parent_indices().to_numpy()
    columns = stems.flatten().to_numpy()
    positive_counts = (
        pattern_counts["n"].to_numpy() * pattern_counts["is_confirmed"].to_numpy()
    )
    unlabelled_counts = pattern_counts["n"].to_numpy() - positive_counts
    toxic_weights = prior * positive_counts / positive_counts.sum()
    clean_weights = unlabelled_counts / unlabelled_counts.sum() - toxic_weights
    parameters, moment1, moment2 = np.zeros((3, n_features + 1))
    for step in range(1, _STEPS + 1):
        scores = sigmoid(
            parameters[-1] + np.bincount(rows, parameters[columns], len(stems))
        )
        is_overfitted = clean_weights @ scores < 0
        clean_grads = clean_weights * scores * (1 - scores)
        logit_grads = (
            -clean_grads
            if is_overfitted
            else clean_grads - toxic_weights * (1 - scores) / 2
        )
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], n_features) + penalties,
            logit_grads.sum(),
        )
        moment1 += (1 - _MOMENTUM) * (gradient - moment1)
        moment2 += (1 - _SCALE_MEMORY) * (gradient**2 - moment2)
        rms = np.sqrt(moment2 / (1 - _SCALE_MEMORY**step)) + 1e-12
        parameters -= (
            _FIRST_RATE * (1 - step / _STEPS) * moment1 / (1 - _MOMENTUM**step) / rms
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    return parameters[:-1], float(parameters[-1])


def _select_discriminative_stems(
    sample: DataFrame, n_positive: int, n_unlabelled: int, max_stems: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems most significantly overrepresented in confirmed texts, with z-scores."""
    configure_text_session(sample.sparkSession)
    partial_counts = sample.mapInArrow(
        _count_stems, "stem string, hits bigint, n bigint"
    )
    counts = aggregate(partial_counts, ["stem"], hits="sum(hits)", n="sum(n)")
    pooled_rate = f"n / {n_positive + n_unlabelled}"
    z_score = f"""try_divide(hits / {n_positive} - (n - hits) / {n_unlabelled},
        sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / {n_positive} + 1 / {n_unlabelled})))"""
    significant_df = counts.withColumn("z", expr(z_score)).filter(
        f"hits > 1 AND z >= {_MIN_Z_SCORE}"
    )
    top_rows = significant_df.orderBy(desc("z"), "stem").limit(max_stems).collect()
    return pa.array([row.stem for row in top_rows], pa.string()), np.array(
        [row.z for row in top_rows]
    )


def _extract_stems(words: pa.Array) -> pa.Array:
    """Return all words truncated to each of the ``STEM_LENGTHS``, followed by the whole words.

    A trailing space marks the end of a word.
    """
    terminated = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [*(pc.utf8_slice_codeunits(terminated, 0, n) for n in STEM_LENGTHS), terminated]
    )


def _stems_per_text(
    words: TokenizedTexts, stems: pa.Array, stem_ids: np.ndarray
) -> TokenizedTexts:
    """Replace each word with its distinct stems.

    ``stem_ids`` maps the output of ``_extract_stems`` to indices in ``stems``; -1 skips a stem.
    """
    ids_by_word = np.sort(stem_ids.reshape(len(STEM_LENGTHS) + 1, -1).T)
    keep_mask = np.diff(ids_by_word, prepend=-1) > 0
    return TokenizedTexts(
        stems, *words.expand(ids_by_word[keep_mask], offsets(keep_mask.sum(axis=1)))
    )


def _count_stems(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = TokenizedTexts.of_letters(batch["text"][row_slice]).once_each()
            encoded = pc.dictionary_encode(_extract_stems(words.distinct))
            stems = _stems_per_text(
                words, encoded.dictionary, encoded.indices.to_numpy()
            ).once_each()
            is_confirmed = batch["is_confirmed"][row_slice].to_numpy(
                zero_copy_only=False
            )[stems.owners]
            hits = np.bincount(
                stems.indices[is_confirmed], minlength=len(stems.distinct)
            )
            columns = {
                "stem": stems.distinct,
                "hits": hits,
                "n": np.bincount(stems.indices),
            }
            yield pa.record_batch(columns)


def _lookup_stems(vocabulary: pa.Array, texts: pa.Array) -> pa.ListArray:
    """Return the vocabulary indices of each text's stems, each up to ``MAX_FORMS_PER_STEM`` times."""
    words = TokenizedTexts.of_letters(texts).once_each()
    stem_ids = pc.fill_null(pc.index_in(_extract_stems(words.distinct), vocabulary), -1)
    _, indices, bounds = _stems_per_text(
        words, vocabulary, stem_ids.to_numpy()
    ).at_most(MAX_FORMS_PER_STEM)
    return pa.ListArray.from_arrays(bounds.astype(np.int32), indices.astype(np.int32))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    stem_ids = _lookup_stems(pa.array(model.stems, pa.string()), texts)
    weights = model.weights[stem_ids.flatten().to_numpy()]
    weight_sums = np.bincount(
        stem_ids.value_parent_indices().to_numpy(), weights, len(texts)
    )
    return pa.array(np.exp(-np.logaddexp(0, -model.bias - weight_sums)))
