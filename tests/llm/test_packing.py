import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import packing
from cohortlens.llm.jobs import PACKING_TOKENIZER
from cohortlens.llm.tokens import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
    generate_text,
)

CONTEXT_LENGTH = 256


def total(length_counts) -> int:
    return sum(length * count for length, count in length_counts.items())


@pytest.mark.parametrize("seed", range(40))
def test_closest_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    available = {length: rng.randint(0, 6) for length in rng.sample(range(2, 30), 4)}
    capacity = rng.randint(0, 70)
    combinations = itertools.product(
        *(range(count + 1) for count in available.values())
    )
    subset_sums = (total(dict(zip(available, counts))) for counts in combinations)
    selected = packing.closest_subset_sum(available, capacity)
    assert total(selected) == max(
        subset_sum for subset_sum in subset_sums if subset_sum <= capacity
    )
    assert selected <= Counter(available)


def test_plan_is_optimal_where_first_fit_decreasing_is_not():
    histogram = {3: 2 * 10**9, 2: 4 * 10**9}
    assert packing.plan_packing(histogram, 7) == [
        packing.PackingPattern({3: 1, 2: 2}, 2 * 10**9)
    ]


def test_rejects_chunks_longer_than_context_length():
    with pytest.raises(ValueError):
        packing.plan_packing({8: 1}, 7)


def test_packed_sequences_contain_every_chunk_at_its_offset(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(make_doc(i, generate_text(i, i % 170)) for i in range(400)),
    ]
    tokenizer_json = read_tokenizer(spark, PACKING_TOKENIZER)
    chunks_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows), tokenizer_json, 1, CONTEXT_LENGTH
    )
    packed_df = packing.pack_chunks(chunks_df, CONTEXT_LENGTH)
    chunks = collect(packed_df)
    assembled = collect(packing.assemble_sequences(packed_df, 0, CONTEXT_LENGTH))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in assembled
    }

    expected = []
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        starts = range(0, len(ids), CONTEXT_LENGTH)
        expected += [
            (row["doc_id"], start, len(ids), ids[start : start + CONTEXT_LENGTH])
            for start in starts
        ]
    actual, sequence_lengths = [], defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        ids = sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
        actual.append(
            (chunk["doc_id"], chunk["start"], chunk["doc_tokens"], ids.tolist())
        )
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == CONTEXT_LENGTH
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / CONTEXT_LENGTH + 4


def test_pads_sequences_unless_length_is_power_of_two(spark):
    packed_df = spark.sql(
        """VALUES (0, 0, 2, X'0500000006000000'), (1, 2, 1, X'0700000000000000'),
                  (1, 0, 2, X'0500000006000000') AS pieces(sequence_id, offset, length, ids)"""
    ).selectExpr(
        "sequence_id", "offset", "length", "substring(ids, 1, 4 * length) AS ids"
    )
    sequences = collect(
        packing.assemble_sequences(packed_df, 9, window=4).orderBy("sequence_id")
    )
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    assert ids == [[5, 6], [5, 6, 7, 9]]
