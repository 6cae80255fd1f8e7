"""Dictionary-encoded tokenisation of text batches inside Spark tasks.

Most words in a batch are repeated, so operators do their expensive work once per distinct word and
map the results back to the tokens with array indexing.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cohortlens.llm.corpus import sanitize_text
from cohortlens.operators.tasks import ship_package

# A task's working memory is a small multiple of this, or of its longest text.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_text_session(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size, unless a limit is already set.

    Spark's default suits narrow rows. With text, the JVM and Python each hold several off-heap
    copies of a batch of tens of megabytes, and retain that memory in later stages.
    """
    ship_package(spark)
    if not spark.conf.get(_ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the ``text`` column and ``extra_columns``.

    ``return_type`` is the SQL type of the resulting column.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    configure_text_session(spark)
    # Catalyst would inline a deterministic UDF into downstream filters and evaluate it twice.
    text_udf = arrow_udf(apply, return_type).asNondeterministic()
    return text_udf(sanitize_text("text"), *extra_columns)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    # Split evenly to avoid a tiny final slice, which would still incur the full per-slice overhead.
    total_bytes = end_offsets.max(initial=0) + 1
    splits = (
        np.flatnonzero(
            np.diff(end_offsets * round(total_bytes / target_bytes) // total_bytes)
        )
        + 1
    ).tolist()
    return (
        slice(*pair) for pair in pairwise([0, *splits, len(texts)]) if pair[0] < pair[1]
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text i is ``distinct[indices[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
        encoded = pc.dictionary_encode(tokens)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), bounds
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        return cls.of(
            tokens.filter(is_nonempty),
            offsets(is_nonempty)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenise into lowercase runs of letters, including their combining marks."""
        raw_tokens = cls.between_blanks(texts)
        cleaned = pc.replace_substring_regex(
            raw_tokens.distinct, r"^\pM+|[^\pL\pM]\PL*", " "
        )
        subtokens = cls.between_blanks(pc.utf8_lower(cleaned))
        return cls(
            subtokens.distinct, *raw_tokens.expand(subtokens.indices, subtokens.bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one value per distinct word, over the tokens of each text."""
        return np.bincount(self.owners, word_values[self.indices], len(self.bounds) - 1)

    def once_each(self) -> TokenizedTexts:
        """Deduplicate the tokens within each text."""
        return self.at_most(1)

    def at_most(self, max_count: int) -> TokenizedTexts:
        """Sort each text's tokens by index, keeping at most ``max_count`` occurrences of each."""
        vocabulary_size = max(len(self.distinct), 1)
        keys = sorted_distinct(self.owners * vocabulary_size + self.indices, max_count)
        bounds = np.searchsorted(keys, np.arange(len(self.bounds)) * vocabulary_size)
        return TokenizedTexts(self.distinct, keys % vocabulary_size, bounds)

    def expand(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each token with its slice of ``values``; return the values and per-text bounds."""
        starts = bounds[self.indices]
        lengths = bounds[self.indices + 1] - starts
        output_offsets = offsets(lengths)
        positions = np.arange(output_offsets[-1]) + np.repeat(
            starts - output_offsets[:-1], lengths
        )
        return values[positions], output_offsets[self.bounds]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sorted_distinct(values: np.ndarray, max_count: int = 1) -> np.ndarray:
    """Sort the values and keep at most ``max_count`` occurrences of each.

    For integers, this is several times faster than ``np.unique``.
    """
    values = np.sort(values)
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_count:] = values[max_count:] != values[:-max_count]
    return values[keep_mask]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
