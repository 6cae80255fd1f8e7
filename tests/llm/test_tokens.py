import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlens.llm import tokens
from cohortlens.llm.bpe_automaton import START_STATE, TokenAutomaton
from cohortlens.llm.jobs import PACKING_TOKENIZER, WORD_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    generate_text,
)

TEXT_FRAGMENTS = [*" \n\t.,!'<=1aIé̸́ \u0085 Σя漢😀", "  ", "'s", "ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def definition(spark, request) -> str:
    return tokens.read_tokenizer(spark, request.param)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition) -> tokens.AutomatonCodec:
    return tokens.AutomatonCodec(definition)


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    parts = list(word)
    for left, right in merges:
        for i in range(len(word)):
            if parts[i : i + 2] == [left, right]:
                parts[i : i + 2] = [left + right]
    return parts


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 8:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab and len(left + right) < 6:
            vocab.append(left + right)
            merges.append((left, right))
    automaton = TokenAutomaton({token: i for i, token in enumerate(vocab)}, merges)
    for token_ids in itertools.product(range(len(vocab)), repeat=3):
        state, parts = START_STATE, [vocab[token_id] for token_id in token_ids]
        for token_id in token_ids:
            state = None if state is None else automaton.step(state, token_id)
        expected = reference_bpe_merge("".join(parts), merges)
        assert (state is not None) == (parts == expected)
        assert [
            vocab[token_id] for token_id in automaton.encode("".join(parts))
        ] == expected


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        TokenAutomaton({"a": 0, "aaa": 1, "aa": 2}, [("aa", "a"), ("a", "a")])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_codec_matches_reference_tokenizer_on_arbitrary_text(
    definition, library, codec, texts
):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    batch = pa.array(["before", *texts])[1:]
    assert tokens.library_encoder(definition).encode(batch).to_pylist() == expected
    ids = codec.chunks.encode(batch)
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(token_ids, False) for token_ids in expected
    ]


def test_chunk_cache_eviction_preserves_token_ids(library, codec, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        text = generate_text(seed, 200).replace("a ", "a.\n")
        expected = library.encode(text, add_special_tokens=False).ids
        assert codec.chunks.encode(pa.array([text])).to_pylist() == [expected]


def test_rejects_tokenizer_that_merges_across_words():
    with pytest.raises(ValueError, match="reach across"):
        tokens.ChunkEncoder(lambda chunk: [len(chunk)])


def test_edge_case_rows_match_reference_tokenizer(spark, definition, library):
    rows = [
        *EDGE_CASE_ROWS,
        make_doc(1, "ab" * 20_000),
        make_doc(2, "<|startoftext|>It's <|ENDOFTEXT|>"),
    ]
    encoded_df = tokens.encode(
        make_documents_df(spark, rows), definition, and_decode=True
    )
    actual = collect(
        tokens.decode(encoded_df.withColumnRenamed("decoded", "at_once"), definition)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == row["at_once"] == library.decode(row["ids"], False)


def test_decode_skips_null_and_unknown_ids(spark, definition, library):
    ids_df = spark.sql("VALUES (array(40, NULL, -1, 999999, 41)), (NULL) AS given(ids)")
    decoded = {row["decoded"] for row in collect(tokens.decode(ids_df, definition))}
    assert decoded == {library.decode([40, 41]), ""}
