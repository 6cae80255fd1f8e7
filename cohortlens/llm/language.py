"""Word-level language identification with support for code-switched text.

Labels exist only at the document level, so training data is built by shuffling short runs of words:
adjacent runs often differ in language, which lets the CRF learn language transition weights. Each
partition trains a copy of the CRF for one epoch, and the parameters are then averaged (iterative
parameter mixing, McDonald et al. 2010).
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from cohortlens.functions import sql
from cohortlens.llm.corpus import sample_texts
from cohortlens.llm.crf import LinearChainCRF, CRFTrainer
from cohortlens.llm.words import TokenizedTexts, apply_text_udf, slice_by_bytes
from cohortlens.operators.frames import aggregate, collect_summary, checkpoint_dataframe
from cohortlens.operators.ordering import rank_within_groups
from cohortlens.operators.tasks import Batches, sum_over_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_RUN_WORDS = 24
_NUM_PARTITIONS = 6
_MINIBATCH_BYTES = 8 << 10
_INITIAL_LEARNING_RATE = 0.05
_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<first_word: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """A linear-chain CRF (``field``) whose labels are indices into ``languages``."""

    languages: list[str]
    field: LinearChainCRF


def train_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    lexicon_words: int = 1000,
    feature_bits: int = 18,
    epochs: int = 3,
) -> LanguageModel:
    """Train on the full text of up to ``per_language`` documents for each non-null ``lang``.

    The lexicon contains the ``lexicon_words`` most frequent words per language in that sample. If
    there are no labelled words, the model's language list is empty.
    """
    labelled_df = docs.filter("lang IS NOT NULL").selectExpr(
        "doc_id", "text", "lang AS stratum"
    )
    runs_df = _shuffled_word_runs(sample_texts(labelled_df, labelled_df, per_language))
    language_rows = collect_summary(
        runs_df.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    languages = sorted(row.lang for row in language_rows)
    shape = (1 << feature_bits, len(languages))
    lexicon = _build_lexicon(runs_df, lexicon_words, len(languages))
    crf = LinearChainCRF(
        np.zeros(shape, np.float32), np.zeros((len(languages),) * 2), *lexicon
    )
    for epoch in range(epochs if languages else 0):
        train_fn = partial(
            _train_partition,
            LanguageModel(languages, crf),
            _INITIAL_LEARNING_RATE / (1 + epoch),
        )
        sums = sum_over_partitions(
            runs_df, train_fn, _NUM_PARTITIONS, crf.weights.nbytes
        )
        weights = (sums[1] / sums[0]).astype(np.float32)
        transitions = sums[2] / sums[0]
        crf = replace(crf, weights=weights, transitions=transitions)
    return LanguageModel(languages, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` based on each row's full text, without a shuffle.

    Words are runs of letters. The prediction is the language with the highest expected fraction of
    words, and the score is that fraction. Ties are broken alphabetically. A new segment starts
    wherever the most likely language changes. The result is ``und`` with score 0 if the text is null
    or has no letters, or if the model has no languages. Rows are processed independently, so
    duplicates and empty inputs need no special handling. Existing columns with these names are
    overwritten.
    """
    prediction = apply_text_udf(
        docs.sparkSession, partial(_predict_languages, model), _PREDICTION_SCHEMA
    )
    output_columns = ("lang_pred", "score", "segments")
    predicted_df = docs.withColumn("lang_pred", prediction)
    return predicted_df.withColumns(
        {name: col("lang_pred")[name] for name in output_columns}
    )


def _shuffled_word_runs(sample_df: DataFrame) -> DataFrame:
    """Split the sample into shuffled (lang, text) runs of words. Run length varies by document."""
    words_expr = (
        rf"regexp_extract_all(lower(text), {sql.text(r'\p{L}[\p{L}\p{M}]*')}, 0)"
    )
    tokenized_df = sample_df.selectExpr(
        "stratum AS lang",
        "xxhash64(text) AS seed",
        f"1 + pmod(hash(text), {_MAX_RUN_WORDS}) AS width",
        f"{sql.evaluate_once(words_expr)} AS words",
    )
    runs_expr = "transform(sequence(1, size(words), width), i -> concat_ws(' ', slice(words, i, width)))"
    runs_df = tokenized_df.filter("size(words) > 0").selectExpr(
        "lang", "seed", f"posexplode({runs_expr})"
    )
    keyed_df = runs_df.selectExpr(
        "lang", "col AS text", "xxhash64(seed, pos) AS ticket"
    )
    partitioned_df = keyed_df.repartitionById(
        _NUM_PARTITIONS, expr(f"int(pmod(ticket, {_NUM_PARTITIONS}))")
    )
    return checkpoint_dataframe(
        partitioned_df.sortWithinPartitions("ticket", "lang").select("lang", "text")
    )


def _build_lexicon(
    runs_df: DataFrame, per_language: int, num_languages: int
) -> tuple[pa.Array, np.ndarray]:
    words_df = runs_df.selectExpr("lang", "explode(split(text, ' ')) AS word")
    counts_df = aggregate(words_df, ["lang", "word"], n="count(*)").filter("n > 2")
    ranked_df = rank_within_groups(counts_df, ["lang"], [desc("n"), "word"], "place")
    top_words_df = ranked_df.filter(f"place <= {per_language}")
    lexicon_df = aggregate(
        top_words_df, ["word"], code="xxhash64(sort_array(collect_list(lang)))"
    )
    rows = collect_summary(lexicon_df, "lexicon words", per_language * num_languages)
    codes = np.array([row.code for row in rows], np.int64).view(np.uint64)
    return pa.array([row.word for row in rows], pa.string()), codes


def _train_partition(
    model: LanguageModel, rate: float, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Train on one partition and yield its word count, then the weights and transitions scaled by it."""
    trainer = CRFTrainer(copy.deepcopy(model.field), rate)
    num_words = 0
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        for row_slice in slice_by_bytes(batch["text"], _MINIBATCH_BYTES):
            words = TokenizedTexts.between_blanks(batch["text"][row_slice])
            trainer.step(words, np.repeat(labels[row_slice], words.counts))
            num_words += len(words.indices)
    yield from enumerate(
        (
            num_words,
            num_words * trainer.field.weights,
            num_words * trainer.field.transitions,
        )
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of_letters(
        texts if model.languages else pa.repeat("", len(texts))
    )
    text_indices = words.owners
    label_names = pa.array([UNDETERMINED, *model.languages])
    posteriors = np.pad(model.field.posteriors(words), ((0, 0), (1, 0)))
    expected_counts = np.array(
        [np.bincount(text_indices, column, len(texts)) for column in posteriors.T]
    )
    scores = np.minimum(expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1.0)
    word_labels = posteriors.argmax(axis=1)
    segment_starts = np.flatnonzero(
        np.diff(word_labels, prepend=-1) | np.diff(text_indices, prepend=-1)
    )
    first_words = pa.array(
        segment_starts - words.bounds[text_indices[segment_starts]], pa.int32()
    )
    segments = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(segment_starts, words.bounds), pa.int32()),
        pa.StructArray.from_arrays(
            [first_words, label_names.take(word_labels[segment_starts])],
            ["first_word", "lang"],
        ),
    )
    columns = [label_names.take(expected_counts.argmax(axis=0)), scores, segments]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "segments"])
