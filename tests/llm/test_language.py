import itertools

import numpy as np
import pytest

from cohortlens.llm.crf import forward_backward
from cohortlens.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect,
    make_doc,
    make_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_doc(n, generate_text(n, 150, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(150)
    ]
    edge_cases = [row for row in EDGE_CASE_ROWS if row["doc_id"] != 9005]
    return train_language_model(
        make_documents_df(spark, rows + edge_cases), per_language=45, feature_bits=14
    )


@pytest.mark.parametrize("stickiness", [0, 12])
def test_forward_backward_matches_brute_force_enumeration(stickiness):
    rng = np.random.default_rng(stickiness)
    emissions = rng.normal(size=(9, 3))
    bounds = np.array([0, 7, 7, 8, 9])
    transitions = rng.normal(size=(3, 3)) + stickiness * np.eye(3)
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in ((0, 7), (7, 8), (8, 9)):
        positions = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        scores = emissions[positions, paths].sum(axis=1)
        scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_probs = (np.exp(scores) / np.exp(scores).sum())[:, None]
        np.add.at(marginals, (positions, paths), path_probs)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs)
    actual = forward_backward(emissions, np.arange(9), transitions, bounds)
    np.testing.assert_allclose(actual[0], marginals, atol=1e-6)
    np.testing.assert_allclose(actual[1], transition_counts, atol=1e-6)


def test_predicts_language_of_unseen_texts_regardless_of_label(spark, model):
    rows = [
        make_doc(n, generate_text(-n, 1 + n // 3, LANGUAGES[n % 3]).title(), "wrong")
        for n in range(90)
    ]
    for row in collect(identify_languages(make_documents_df(spark, rows), model)):
        assert (
            row["lang_pred"] == LANGUAGES[row["doc_id"] % 3] and 0.5 < row["score"] <= 1
        )


def test_detects_language_switches_at_exact_word_offsets(spark, model):
    text = f"{generate_text(1, 30)} xyz {generate_text(2, 29)}, {generate_text(3, 10, 'bb')}. {generate_text(4, 30, 'cc')}"
    (row,) = collect(
        identify_languages(make_documents_df(spark, [make_doc(1, text)]), model)
    )
    assert [tuple(segment.values()) for segment in row["segments"]] == [
        (0, "aa"),
        (60, "bb"),
        (70, "cc"),
    ]
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(0.6, abs=0.02)
    assert list(model.field.transitions.argmax(axis=1)) == [0, 1, 2]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect(
        identify_languages(
            make_documents_df(spark, [*EDGE_CASE_ROWS, make_doc(1, "́ 1́")]), model
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in LANGUAGES) == (row["score"] > 0) == has_letter
        assert has_letter or (row["lang_pred"], row["segments"]) == ("und", [])


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = make_documents_df(spark, [make_doc(1, "some words", None)])
    (row,) = collect(identify_languages(docs, train_language_model(docs)))
    assert (row["lang_pred"], row["score"]) == ("und", 0)
