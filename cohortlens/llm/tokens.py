"""Byte-pair encoding (BPE) and decoding of texts, using a ``tokenizers`` JSON file.

Texts are split into chunks of about one word each. A worker encodes each distinct chunk once
and keeps the results in a bounded cache. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer

from cohortlens.llm.bpe_automaton import TokenAutomaton
from cohortlens.llm.words import (
    TokenizedTexts,
    offsets,
    apply_text_udf,
    configure_text_session,
)
from cohortlens.sources.storage import Location

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_DEFINITION_BYTES = 64 << 20
REMEMBERED_BYTES = 40 << 20

_BPE_VARIANT_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# Lookup tables for UTF-8 byte classes. A word-start byte cannot begin any whitespace character.
_BYTES = np.arange(256)
_IS_WORD_START = ~np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_DELIMITER = np.isin(_BYTES, list(b".,;:!?\n"))
_PROBE_TEXT = "One two, three.\nFour\nfive  six!?"


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from a local directory or URI, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    file = (
        Location(
            spark, folder if "://" in folder else f"file://{Path(folder).resolve()}"
        )
        / name
    )
    if file.exists() and file.size() > MAX_DEFINITION_BYTES:
        raise ValueError(f"{file.path} is too large to send to every task.")
    return file.read_bytes().decode()


def encode(docs: DataFrame, definition: str, and_decode: bool = False) -> DataFrame:
    """Add ``ids``, each full text's token ids from the BPE automaton, and optionally ``decoded``.

    The ids match those of the tokenizers library without added special tokens, truncation or
    padding. A null or empty text has no ids and decodes to an empty string. Rows are encoded
    independently, so duplicates and empty input need no special handling. Existing columns with
    these names are overwritten.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec = _get_automaton_codec(definition)
        ids = codec.chunks.encode(texts)
        columns = [ids, codec.decode(ids)] if and_decode else [ids]
        return pa.StructArray.from_arrays(columns, list(field_types))

    field_types = {"ids": "array<int>"} | ({"decoded": "string"} if and_decode else {})
    return_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in field_types.items()
    )
    encoded_df = docs.withColumn(
        "ids", apply_text_udf(docs.sparkSession, encode_batch, return_schema)
    )
    return encoded_df.withColumns(
        {name: encoded_df["ids"][name] for name in field_types}
    )


def decode(df: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the tokens of ``ids`` joined by the tokenizer's decoder, or else by spaces.

    A null array decodes to an empty string, and null or unknown ids are skipped.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _get_automaton_codec(definition).decode(ids)

    configure_text_session(df.sparkSession)
    ids = expr("coalesce(cast(ids AS array<int>), array())")
    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


class ChunkEncoder:
    """Encodes batches of texts with a per-chunk encoding function and caches its results.

    Chunks end only where the byte-level and word-level split patterns always end a word. A
    tokenizer is rejected if encoding a probe text in chunks gives different ids than encoding it
    whole.
    """

    def __init__(self, encode_chunk: Callable[[str], list[int]]):
        self._encode_chunk = encode_chunk
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
            encode_chunk(_PROBE_TEXT)
        ]:
            raise ValueError(
                "This tokenizer's words reach across spaces, stops or line ends."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        distinct_chunks, indices, chunk_offsets = _split_chunks(texts)
        cache_indices = self._look_up(distinct_chunks)
        chunks = TokenizedTexts(self._known, cache_indices[indices], chunk_offsets)
        ids, id_offsets = chunks.expand(
            self._ids.values.to_numpy(), self._ids.offsets.to_numpy()
        )
        # Frequent chunks are seen early, so evict the newer half of the cache.
        while self._known.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            older_half = slice(len(self._known) // 2)
            self._known, self._ids = self._known[older_half], self._ids[older_half]
        return pa.ListArray.from_arrays(pa.array(id_offsets, pa.int32()), ids)

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and caching any misses."""
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = list(map(self._encode_chunk, misses.to_numpy(zero_copy_only=False)))
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, self._ids.type)])
        self._known = pa.concat_arrays([self._known, misses])
        return cache_indices


class AutomatonCodec:
    """Splits text with the tokenizer's normaliser and pre-tokenizer, then runs the automaton."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        if model["type"] != "BPE" or any(map(model.get, _BPE_VARIANT_OPTIONS)):
            raise ValueError(
                f"Only plain BPE is supported, without any of {', '.join(_BPE_VARIANT_OPTIONS)}."
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.automaton = TokenAutomaton(model["vocab"], merges, word_suffix)
        pipeline_config = config | {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        pipeline = Tokenizer.from_str(
            json.dumps(pipeline_config | {"added_tokens": []})
        )
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._labels = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 2)), pa.string()
        )
        self.chunks = ChunkEncoder(self._encode_chunk)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string, skipping null and unknown ids."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy().view(np.uint32)
        tokens = self._labels.take(np.minimum(flat_ids, len(self._labels) - 1))
        valid_offsets = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
        row_offsets = valid_offsets[offsets(ids.value_lengths().to_numpy())]
        token_lists = pa.LargeListArray.from_arrays(row_offsets, tokens.drop_null())
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())

    def _encode_chunk(self, chunk: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._special_pattern.split(chunk)):
            if i % 2:
                ids.append(self._special[part])
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._splitter.pre_tokenize_str(part):
                ids += self.automaton.encode(word)
        return ids


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """Return a chunk encoder backed by the tokenizers library, built once per worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(
        lambda chunk: tokenizer.encode(chunk, add_special_tokens=False).ids
    )


@lru_cache(maxsize=1)
def _get_automaton_codec(definition: str) -> AutomatonCodec:
    return AutomatonCodec(definition)


def _split_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split before a word's space, between a letter and a delimiter, and after a lone newline."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    text_offsets = offsets(pc.binary_length(texts).to_numpy())
    data_buffer = texts.buffers()[2] or pa.py_buffer(b"")
    utf8_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    spaces = np.flatnonzero(utf8_bytes[:-1] == ord(" "))
    is_boundary[spaces] = _IS_WORD_START[utf8_bytes[spaces + 1]]
    delimiters = np.flatnonzero(_IS_DELIMITER[utf8_bytes[1:-1]]) + 1
    is_boundary[delimiters] = _IS_LETTER[utf8_bytes[delimiters - 1]]
    newlines = delimiters[utf8_bytes[delimiters] == ord("\n")]
    is_boundary[newlines + 1] |= (
        _IS_VISIBLE[utf8_bytes[newlines - 1]] & _IS_WORD_START[utf8_bytes[newlines + 1]]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return TokenizedTexts.of(chunks, np.searchsorted(boundaries, text_offsets))
