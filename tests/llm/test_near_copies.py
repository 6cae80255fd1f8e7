import itertools
import random

import numpy as np
import pytest

from cohortlens.llm import near_copies
from cohortlens.llm.graphs import connected_components, salted_join
from cohortlens.llm.lsh_forest import LSHForest, jaccard_similarities
from cohortlens.llm.near_copies import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
    generate_text,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def reference_clusters(rows: list[dict]) -> list[tuple]:
    """Compute (doc_id, class_id, n_links, class_size) by brute-force pairwise comparison."""
    shingle_sets = []
    for row in rows:
        words = (row["text"] or "").lower().encode().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    clusters = [{idx} for idx in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            degrees[i], degrees[j], merged = (
                degrees[i] + 1,
                degrees[j] + 1,
                clusters[i] | clusters[j],
            )
            for member in merged:
                clusters[member] = merged
    doc_ids = [row["doc_id"] for row in rows]
    return [
        (
            doc_id,
            min({doc_ids[idx] for idx in members} - {None}, default=None),
            degree,
            len(members),
        )
        for doc_id, members, degree in zip(doc_ids, clusters, degrees)
    ]


def test_links_and_clusters_match_brute_force(spark):
    base_text = generate_text("family", 150)
    passage = generate_text("passage", 60)
    rows = [
        *EDGE_CASE_ROWS,
        *(make_doc(i, apply_random_edits(base_text, i, 1 + i % 3)) for i in range(90)),
        *(make_doc(100 + i, base_text) for i in range(40)),
        *(make_doc(200 + i, f"{passage} {generate_text(i, 4 + i)}") for i in range(30)),
        *(
            make_doc(399 - step, numbered(8 * step, 8 * step + 100))
            for step in range(40)
        ),
        *(
            make_doc(400, numbered(900, 912)),
            make_doc(401, numbered(900, 914)),
            make_doc(402, numbered(900, 917)),
        ),
        *(
            make_doc(403, "Too short"),
            make_doc(404, "too\nSHORT"),
            make_doc(405, "too short too"),
        ),
        make_doc(406, apply_random_edits(EDGE_CASE_ROWS[4]["text"], 0, 50)),
    ]
    result = collect(
        find_near_duplicates(make_documents_df(spark, rows), block_sets=16)
    )
    actual = [
        (row["doc_id"], row["class_id"], row["n_links"], row["class_size"])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_clusters(rows))
    # Documents 400 and 401 have a Jaccard similarity of exactly 0.8.
    assert (401, 400, 1, 2) in actual
    assert sum(row["class_size"] for row in result if row["kept"]) == len(rows)
    assert all(row["doc_id"] == row["class_id"] for row in result if row["kept"])


@pytest.fixture
def rims(monkeypatch) -> list[int]:
    """Record, per search, the maximum number of blocks in any host that need pairwise comparison."""
    search_cells = near_copies._search_cells
    max_block_counts = []

    def search_cells_spy(placed, forest):
        max_block_counts.append(placed.selectExpr("max(rim_blocks)").first()[0])
        return search_cells(placed, forest)

    monkeypatch.setattr(near_copies, "_search_cells", search_cells_spy)
    return max_block_counts


def test_links_large_cluster_without_pairwise_comparison(spark, rims):
    rows = [
        make_doc(i, apply_random_edits(numbered(0, 120), i, 1)) for i in range(1500)
    ]
    result = collect(
        find_near_duplicates(make_documents_df(spark, rows)), "class_id", "n_links"
    )
    assert result == [{"class_id": 0, "n_links": 1499}] * 1500
    assert rims[0] <= 1


def test_texts_sharing_a_passage_are_compared_only_with_their_near_duplicates(
    spark, rims
):
    texts = [
        f"{numbered(0, 100)} {numbered(100 * i, 100 * i + 50)}" for i in range(1, 801)
    ]
    texts += [
        apply_random_edits(text, i, 1 + i % 4) for i, text in enumerate(texts[:200])
    ]
    # These truncated texts are mostly the shared passage, but still near-duplicates of their originals.
    texts += [text.rsplit(" ", 25)[0] for text in texts[200:220]]
    rows = [make_doc(i, text) for i, text in enumerate(texts)]
    result = collect(
        find_near_duplicates(make_documents_df(spark, rows), block_sets=64)
    )
    actual = [
        (row["doc_id"], row["class_id"], row["n_links"], row["class_size"])
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_clusters(rows))
    assert (1000, 200, 1, 2) in actual
    assert rims[0] <= 1


def test_finds_large_sparse_cluster_without_pairwise_comparison(spark, rims):
    rows = [
        make_doc(i, apply_random_edits(numbered(0, 150), i, min(i, 3)))
        for i in range(500)
    ]
    rows += [
        make_doc(500 + i, apply_random_edits(numbered(0, 150), -i, 5))
        for i in range(1, 20)
    ]
    result = collect(
        find_near_duplicates(
            make_documents_df(spark, rows), block_sets=32, count_links=False
        )
    )
    expected = [
        (doc_id, class_id, size)
        for doc_id, class_id, _, size in reference_clusters(rows)
    ]
    assert (
        sorted((row["doc_id"], row["class_id"], row["class_size"]) for row in result)
        == expected
    )
    assert rims[0] <= 1


def test_worst_case_pair_of_remote_set_meets_target_recall():
    forest = LSHForest(recall=0.99, trees=16)
    num_pairs = 4000
    num_unique = np.flatnonzero(forest.is_remote(np.arange(101), 100))[0]
    shingles = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 100), np.uint64)
    roots, minhashes = [], []
    # The second set lacks a fifth of the first, all removed from the first set's unique shingles.
    for offset in (0, 20):
        subset = shingles[:, offset:].ravel()
        starts = np.arange(num_pairs) * (100 - offset)
        roots.append(
            forest.labels(subset, starts) >> forest.bits_below(forest.root_depth)
        )
        minhashes.append(
            forest.minima(
                subset, starts, np.tile(np.arange(offset, 100) < num_unique, num_pairs)
            )
        )
    assert np.equal(*minhashes).mean() == pytest.approx(
        (num_unique - 20) / num_unique, abs=0.01
    )
    assert (
        np.equal(*roots).any(axis=1) & np.equal(*minhashes).any(axis=1)
    ).mean() >= 0.985


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        make_doc(5, apply_random_edits(text, 1, 1)),
        make_doc(3, text),
        make_doc(3, text),
        make_doc(4, generate_text(2, 200)),
    ]
    docs = make_documents_df(spark, [*rows, make_doc(6, None), make_doc(7, "")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect(deduplicated)) == [3, 4, 6, 7]


@pytest.mark.parametrize(("recall", "trees", "depth"), [(0.9999, 32, 6), (0.9, 4, 3)])
def test_root_collision_rate_at_threshold_meets_target_recall(recall, trees, depth):
    forest = LSHForest(recall=recall, trees=trees)
    num_pairs = 4000
    shingles = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 50), np.uint64)
    left_roots, right_roots = (
        forest.labels(subset.ravel(), np.arange(num_pairs) * 45)
        >> forest.bits_below(forest.root_depth)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    assert forest.root_depth == depth
    assert (left_roots == right_roots).mean() == pytest.approx(0.8**depth, abs=0.015)
    assert (left_roots == right_roots).any(axis=1).mean() >= recall - 1 / num_pairs


def test_jaccard_similarities_are_exact():
    rng = np.random.default_rng(1)
    sets = [
        np.unique(rng.integers(0, 9000, size)) for size in (1, 50, 4000, 8000, 9000)
    ]
    similarities = jaccard_similarities(sets)
    for (i, a), (j, b) in itertools.permutations(enumerate(sets), 2):
        assert similarities[i, j] == len(np.intersect1d(a, b)) / len(np.union1d(a, b))


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="trees"):
        LSHForest(threshold=0.2, trees=4)


def test_connected_components_handles_long_paths(spark):
    paths = np.random.default_rng(2).permutation(120).reshape(2, -1).tolist()
    edges = [pair for path in paths for pair in itertools.pairwise(path)] + [(500, 500)]
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = {node: min(path) for path in paths for node in path if node != min(path)}
    assert sorted(map(tuple, components.collect())) == sorted(expected.items())


def test_salted_join_matches_plain_join_on_skewed_key(spark):
    skewed_df = spark.range(300).selectExpr("id", "greatest(id - 289, 0) AS key")
    key_counts = skewed_df.filter("key != 5").groupBy("key").count()
    joined = salted_join(
        skewed_df, key_counts, "key", "count", "id", "left", rows_per_salt=20
    )
    assert sorted(joined.collect()) == sorted(
        skewed_df.join(key_counts, "key", "left").collect()
    )
