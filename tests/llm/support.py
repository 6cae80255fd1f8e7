"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_no row_key text_hash key bucket slot shard mix place body length kept keep_id score "
    "predicted stratum ticket ids decoded words lines n_words distance digest labels set_no spans "
    "work entity stays disputed_id statistics label lang_pred start offset _slice _scope"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu".split(),
    "bb": "bro ble gru dra ven wol zem".split(),
    "cc": "ча ше жу ды ло ми".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_doc(
    doc_id: int | None, text: str | None, lang: str | None = "aa", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


# Nulls in every column, empty and very long texts, duplicate rows, and one id with two texts.
EDGE_CASE_ROWS = [
    make_doc(9001, None),
    make_doc(9002, ""),
    make_doc(9003, " \t\r\n\x0b\x0c"),
    make_doc(9004, "12 ... 34", None, None),
    make_doc(9005, generate_text("long", 220_000)),
    make_doc(9006, generate_text("twice", 40)),
    make_doc(9006, generate_text("twice", 40)),
    make_doc(9007, generate_text("one id", 40)),
    make_doc(9007, generate_text("two texts", 40), None),
    make_doc(None, generate_text("no id", 40), source=None),
    make_doc(None, None, None, None),
    make_doc(-9008, "Ǆ İ ß é \x00    😀 漢字"),
]


def make_documents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    docs = spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMA)).repartition(
        3
    )
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect(df: DataFrame, *columns: str) -> list[dict]:
    return (df.select(*columns) if columns else df).toArrow().to_pylist()


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def write_tables(directory, rows: Sequence[dict], labels: Sequence[tuple] = ()) -> str:
    """Write the ``documents`` and ``labels`` tables. Labels are (doc_id, quality, toxic) tuples."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMA), directory / "documents.parquet"
    )
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    label_rows = [dict(zip(label_schema.names, values)) for values in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, label_schema), directory / "labels.parquet"
    )
    return str(directory)
