"""PII pseudonymisation using surrogates that are consistent across the corpus.

The first pass extracts entities, and Spark resolves collisions between their surrogates. The second
pass rewrites the texts. Any task can derive an entity's default surrogate from the key, so only the
overrides caused by collisions are joined to the documents.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, struct, xxhash64

from cohortlens.llm.corpus import unique_column_name
from cohortlens.llm.entities import find_mentions
from cohortlens.llm.graphs import salted_join
from cohortlens.llm.surrogates import generate_surrogate, format_surrogate
from cohortlens.llm.words import apply_text_udf
from cohortlens.operators.frames import aggregate, checkpoint_dataframe
from cohortlens.operators.tasks import ship_package

MAX_ATTEMPTS = 64

_ENTITY_SCHEMA = "struct<kind: string, value: string>"
_REWRITE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
_MAX_BROADCAST_CHARS = 16 << 20


def replace_entities(docs: DataFrame, key: bytes, with_spans: bool = True) -> DataFrame:
    """Replace PII in ``text`` and add ``spans`` with each surrogate's kind and code point range.

    Covers names, email and IP addresses, phone, card, account and social security numbers, and
    credentials. Within ``docs``, an entity always maps to the same surrogate, distinct entities of
    the same kind map to distinct surrogates, and no surrogate equals a real entity value. Texts
    without entities, including null and empty texts, are unchanged and have no spans. All rows are
    preserved, including duplicates and null ids. Other columns pass through, except that an existing
    ``spans`` column is overwritten when ``with_spans`` is true.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    spark = docs.sparkSession
    row_key = xxhash64(docs["doc_id"], docs["text"])
    entities_col = apply_text_udf(
        spark, _extract_entities, f"array<{_ENTITY_SCHEMA}>"
    ).alias("entities")
    row_entities_df = docs.select(row_key.alias("row_key"), entities_col)
    mentions_df = checkpoint_dataframe(
        row_entities_df.selectExpr("row_key", "explode(entities) AS entity")
    )
    surrogates_df = assign_surrogates(
        aggregate(mentions_df, ["entity"], uses="count(*)"), key
    )
    overrides_df = _overrides_by_row(mentions_df, surrogates_df.filter("attempt > 0"))
    temp_name = unique_column_name(docs, "work")
    nested_overrides_df = overrides_df.select(
        struct("row_key", "exceptions").alias(temp_name)
    )
    joined_df = docs.join(
        nested_overrides_df, row_key == col(temp_name)["row_key"], "left"
    )
    rewritten_col = apply_text_udf(
        spark,
        partial(_rewrite_texts, key),
        _REWRITE_SCHEMA,
        col(temp_name)["exceptions"],
    )
    column_updates = {"text": coalesce(col(temp_name)["text"], "text")}
    if with_spans:
        column_updates["spans"] = col(temp_name)["spans"]
    return (
        joined_df.withColumn(temp_name, rewritten_col)
        .withColumns(column_updates)
        .drop(temp_name)
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Add ``surrogate`` and ``attempt`` to rows of distinct ``entity`` values and their ``uses``.

    Each attempt generates a new candidate for every unassigned entity. A candidate is rejected if it
    equals a real value or is already assigned. If several entities generate the same available
    candidate, it goes to the entity that sorts first.
    """
    ship_package(entities_df.sparkSession)
    pending_df = checkpoint_dataframe(entities_df)
    reserved_df = pending_df.selectExpr("entity AS claimed")
    assigned_df = None
    for attempt in range(MAX_ATTEMPTS):
        candidates_df = pending_df.select(
            struct(
                "entity.kind", _surrogate_candidate(key, attempt).alias("value")
            ).alias("claimed"),
            struct("entity", "uses").alias("claimant"),
        )
        resolved_df = aggregate(
            candidates_df.unionByName(reserved_df, allowMissingColumns=True),
            ["claimed"],
            winner="if(count(claimant) = count(*), min(claimant), NULL)",
        )
        accepted_df = checkpoint_dataframe(
            resolved_df.filter("winner IS NOT NULL").selectExpr(
                "winner.*", "claimed", f"{attempt} AS attempt"
            )
        )
        assigned_df = (
            accepted_df if assigned_df is None else assigned_df.union(accepted_df)
        )
        reserved_df = reserved_df.union(accepted_df.select("claimed"))
        pending_df = checkpoint_dataframe(
            pending_df.join(accepted_df, "entity", "left_anti")
        )
        if not pending_df.count():
            return assigned_df.selectExpr(
                "entity", "uses", "claimed.value AS surrogate", "attempt"
            )
    raise ValueError(
        f"Some entities have no free surrogate after {MAX_ATTEMPTS} attempts."
    )


def _overrides_by_row(mentions_df: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Collect the non-default surrogates per row_key, with a broadcast hint if the result is small."""
    matched_df = salted_join(mentions_df, exceptions, "entity", "uses", "row_key")
    override_expr = "struct(entity.kind, entity.value, surrogate)"
    overrides_df = checkpoint_dataframe(
        aggregate(
            matched_df,
            ["row_key"],
            exceptions=f"collect_set({override_expr})",
            characters=f"sum(length(to_json({override_expr})))",
        )
    )
    total_chars = overrides_df.selectExpr("coalesce(sum(characters), 0)").first()[0]
    return (
        broadcast(overrides_df) if total_chars <= _MAX_BROADCAST_CHARS else overrides_df
    )


def _extract_entities(texts: pa.Array) -> pa.Array:
    entities: list[list] = [[]] * len(texts)
    for row_index, _, mentions in find_mentions(texts):
        entities[row_index] = sorted(
            {(mention.kind, mention.value) for mention in mentions}
        )
    return pa.array(
        entities, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
    )


def _surrogate_candidate(key: bytes, attempt: int) -> Column:
    def generate_candidates(entities: pa.Array) -> pa.Array:
        candidates = (
            generate_surrogate(key, **entity, attempt=attempt)
            for entity in entities.to_pylist()
        )
        return pa.array(candidates, pa.string())

    return arrow_udf(generate_candidates, "string")("entity")


def _rewrite_texts(key: bytes, texts: pa.Array, exceptions: pa.Array) -> pa.Array:
    """Return the rewritten texts (null if unchanged) and the spans of their surrogates."""
    rewritten: list[str | None] = [None] * len(texts)
    spans: list[list] = [[] for _ in rewritten]
    for row_index, text, mentions in find_mentions(texts):
        overrides = exceptions[row_index].as_py() or []
        surrogates = {
            (override["kind"], override["value"]): override["surrogate"]
            for override in overrides
        }
        parts, prev_end, output_length = [], 0, 0
        for start, end, kind, value in mentions:
            if (kind, value) not in surrogates:
                surrogates[kind, value] = generate_surrogate(key, kind, value, 0)
            surrogate = format_surrogate(kind, text[start:end], surrogates[kind, value])
            parts += [text[prev_end:start], surrogate]
            output_length += start - prev_end + len(surrogate)
            spans[row_index].append(
                (kind, output_length - len(surrogate), output_length)
            )
            prev_end = end
        rewritten[row_index] = "".join([*parts, text[prev_end:]])
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    columns = [pa.array(rewritten, pa.string()), pa.array(spans, pa.list_(span_type))]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])
