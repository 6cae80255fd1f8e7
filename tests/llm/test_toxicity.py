import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import toxicity
from cohortlens.llm.corpus import sample_texts
from cohortlens.models.classifiers import sigmoid
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
    generate_text,
)

# Nonsense words that stand in for real insults.
TOXIC_WORDS = ["grobnik", "SNARFLE!", "wuzzock,"]


def make_corpus(start: int, stop: int) -> list[dict]:
    """Build a synthetic corpus in which every fifth document is toxic."""
    return [
        make_doc(
            n,
            f"{generate_text(n, 30)} {'' if n % 5 else TOXIC_WORDS[n % 3]} {generate_text(-n, 9)}",
        )
        for n in range(start, stop)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, make_corpus(0, 900) + EDGE_CASE_ROWS)
    return toxicity.train_toxicity_model(
        docs, docs.filter("doc_id % 10 = 0"), prior=0.2
    )


def test_classifies_unseen_docs_with_half_of_positives_labelled(spark, model):
    for row in collect(
        toxicity.score_toxicity(
            make_documents_df(spark, make_corpus(2000, 2200)), model
        )
    ):
        assert row["predicted"] == (row["doc_id"] % 5 == 0) == (row["score"] >= 0.3)


def test_drops_long_doc_ending_in_unseen_toxic_word_variant(spark, model):
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, make_doc(1, f"{EDGE_CASE_ROWS[4]['text']} (Grobniks)")]
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(collect(filtered_df, *EDGE_CASE_ROWS[0])) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_negative_class_risk_stays_non_negative():
    # Each labelled positive has a unique stem, so the model could overfit by memorizing them.
    stems = [[i] for i in range(10)] + [[]]
    patterns = pa.table(
        {"is_confirmed": [True] * 10 + [False], "stems": stems, "n": [1] * 11}
    )
    weights, bias = toxicity.minimise_risk(patterns, prior=0.25, penalties=np.zeros(10))
    assert sigmoid(bias) - 0.25 * sigmoid(bias + weights).mean() == pytest.approx(
        0, abs=0.01
    )


def test_scores_are_zero_without_labelled_positives(spark):
    docs = make_documents_df(spark, make_corpus(0, 10))
    model = toxicity.train_toxicity_model(docs, docs.filter("false"), prior=0.2)
    assert {row["score"] for row in collect(toxicity.score_toxicity(docs, model))} == {
        0
    }


def test_training_sample_is_bounded_and_deterministic(spark):
    def collect_sample(rows):
        texts_df = make_documents_df(spark, rows).selectExpr(
            "doc_id", "text", "doc_id < 5 AS stratum"
        )
        return sort_rows(collect(sample_texts(texts_df, texts_df, 20)))

    sampled_rows = collect_sample(make_corpus(0, 100))
    assert sampled_rows == collect_sample(make_corpus(0, 100)[::-1] * 2)
    assert [row["stratum"] for row in sampled_rows] == [False] * 20 + [True] * 5
