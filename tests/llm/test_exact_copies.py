import duckdb
import pyarrow as pa
import pytest

from cohortlens.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from cohortlens.llm.jobs import EXACT_COPY_GROUPS_SQL
from cohortlens.sources.storage import Workspace
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMA,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
    generate_text,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(make_doc(i, generate_text(i % 90, 6) + " " * (i % 7)) for i in range(150)),
    *(make_doc(i, "a very\ncommon text") for i in range(1000, 1100)),
]


@pytest.mark.parametrize("key_bits", [62, 3])
def test_groups_match_reference_sql_despite_hash_collisions(
    spark, output_dir, key_bits
):
    actual = find_exact_duplicates(
        make_documents_df(spark, ROWS), output_dir, bucket_capacity=8, key_bits=key_bits
    )
    with duckdb.connect() as conn:
        conn.register("documents", pa.Table.from_pylist(ROWS, SCHEMA))
        expected = conn.sql(EXACT_COPY_GROUPS_SQL).to_arrow_table().to_pylist()
    assert sort_rows(collect(actual.drop("text_hash"))) == sort_rows(expected)

    index = Workspace(spark, output_dir)
    directory = index.load("directory").toPandas()
    entries = index.load("buckets").toPandas()
    global_depth = directory.local_depth.max()
    assert sorted(directory.slot) == list(range(2**global_depth))
    for bucket, bucket_slots in directory.groupby("bucket"):
        assert sorted(bucket_slots.slot - bucket) == list(
            range(2 ** (global_depth - bucket_slots.local_depth.max()))
        )
    expected_buckets = directory.set_index("slot").bucket[
        entries.key.to_numpy() >> key_bits - global_depth
    ]
    assert list(expected_buckets) == list(entries.bucket)
    assert directory.pages.max() > 1
    assert entries.groupby("bucket").key.nunique().max() <= 8
    assert (entries.link.max() > 0) == (key_bits == 3)


def test_keeps_longest_text_then_lowest_id_and_preserves_columns(spark):
    rows = [
        *(
            make_doc(1, "a b"),
            make_doc(3, "a  b"),
            make_doc(2, "a\t\nb"),
            make_doc(None, "a b "),
        ),
        *(
            make_doc(4, "A b"),
            make_doc(4, "A b"),
            make_doc(5, "a b"),
            make_doc(6, None),
            make_doc(7, ""),
        ),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect(deduplicated)) == [2, 4, 5, 6]
