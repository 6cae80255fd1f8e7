"""Parse and validate uploaded CSV files, stored one per row, each with its own header.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting, so the text is
tokenised with regular expressions instead. All quantifiers are possessive, so matching runs in
linear time and cannot overflow the stack, regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.fields import (
    CATEGORICAL_COLUMNS,
    HEADER_TO_COLUMN,
    FIELDS,
    NOT_PLACED,
    NUMERIC_COLUMNS,
    HEADER_ALIASES,
    PLACED,
    PROFILE_COLUMNS,
)
from cohortlens.functions.sql import array, evaluate_once, double, parse_decimal, text
from cohortlens.operators.frames import checkpoint_dataframe, spread
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_table

USABLE = "usable"

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|[^",\n]*+)'
_WELL_FORMED_CSV_PATTERN = rf"\A{_CELL_PATTERN}(?:(?:,|\r?\n){_CELL_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'
_CELL_AFTER_COMMA_PATTERN = rf",({_QUOTED_CELL_PATTERN}|[^,]*+)"
_BOM_PATTERN = r"\A\x{FEFF}"

_KNOWN_COLUMNS = tuple(HEADER_ALIASES)


def load_usable_uploads(data_dir: str, workspace: Workspace) -> DataFrame:
    """Parse the uploads once, record unusable ones in ``unscored_files`` and return the rest."""
    parsed_df = checkpoint_dataframe(
        parse_uploads(read_table(workspace.spark, data_dir, "cohort_uploads"))
    )
    unusable_df = validate_uploads(parsed_df).filter(f"verdict != '{USABLE}'")
    workspace.save(
        "unscored_files", unusable_df.select("upload_id", "verdict", "missing_fields")
    )
    return parsed_df.filter(f"verdict = '{USABLE}'")


def validate_uploads(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed file with its verdict, schema mismatches and label availability.

    The verdict is ``empty``, ``broken``, ``repeated_column``, ``missing_field`` or ``usable``.
    The diagnostic columns are null for empty and broken files.
    """
    known_headers_sql = array(map(text, HEADER_TO_COLUMN))
    diagnostics = {
        "missing_fields": _missing_fields_sql(with_default=False),
        "defaulted_fields": _missing_fields_sql(with_default=True),
        "unknown_headers": f"sort_array(array_except(header, {known_headers_sql}))",
        "record_count": "bigint(size(records))",
        "has_ids": f"{_column_index_sql('student_id')} >= 0",
        "has_labels": _has_labels_sql(),
    }
    return parsed_df.selectExpr(
        "upload_id",
        "verdict",
        *(
            f"CASE WHEN verdict NOT IN ('empty', 'broken') THEN {expr} END AS {name}"
            for name, expr in diagnostics.items()
        ),
    )


def extract_upload_records(
    parsed_df: DataFrame, labelled_only: bool = False, with_defaulted: bool = False
) -> DataFrame:
    """Explode usable parsed files into records in the canonical schema, numbered within each file.

    Records are repartitioned before casting, so that one very large file does not skew downstream
    stages. ``with_defaulted`` adds ``defaulted_fields``, the fields that were filled with defaults
    because the record's file has no column for them.
    """
    file_filter_sql = _has_labels_sql() if labelled_only else f"verdict = '{USABLE}'"
    annotated_df = parsed_df.selectExpr(
        "*", f"{_missing_fields_sql(with_default=True)} AS defaulted_fields"
    )
    records_df = annotated_df.selectExpr(
        "upload_id",
        "campus_id",
        "positions",
        "defaulted_fields",
        f"posexplode(CASE WHEN {file_filter_sql} THEN records END) AS (position, cells)",
    )
    defaults = (FIELDS[name].default for name in NUMERIC_COLUMNS)
    numbers_sql = f"""zip_with({array(map(_column_index_sql, NUMERIC_COLUMNS))},
        {array("NULL" if default is None else double(default) for default in defaults)},
        (at, fallback) -> if(at < 0, fallback, {parse_decimal("get(cells, at)")}))"""
    typed_df = spread(records_df, "upload_id", "position").selectExpr(
        "*", f"{numbers_sql} AS numbers"
    )
    return typed_df.selectExpr(
        "upload_id",
        "position + 1L AS row_no",
        "campus_id",
        f"{_text_cell_sql('student_id', 'string(position + 1)')} AS student_id",
        *(
            f"get(numbers, {index}) AS {name}"
            for index, name in enumerate(NUMERIC_COLUMNS)
        ),
        *(
            f"{_text_cell_sql(name, text(FIELDS[name].default))} AS {name}"
            for name in CATEGORICAL_COLUMNS
        ),
        f"{_text_cell_sql('placement_status', 'NULL')} AS placement_status",
        *(["defaulted_fields"] if with_defaulted else []),
    )


def parse_uploads(uploads_df: DataFrame) -> DataFrame:
    """Parse each file into its header, records, canonical ``columns``, positions and verdict."""
    id_columns = ("upload_id", "campus_id")
    header_map_sql = f"map({', '.join(f'{text(h)}, {text(c)}' for h, c in HEADER_TO_COLUMN.items())})"
    lines_sql = f"regexp_extract_all(body, {text(_RECORD_PATTERN)}, 0)"
    positions_sql = array(
        f"int(array_position(columns, '{name}')) - 1" for name in _KNOWN_COLUMNS
    )
    verdict_sql = f"""CASE
        WHEN header IS NULL THEN 'empty'
        WHEN NOT is_sound OR exists(records, cells -> size(cells) > size(header)) THEN 'broken'
        WHEN array_compact(columns) != array_distinct(array_compact(columns)) THEN 'repeated_column'
        WHEN size({_missing_fields_sql(with_default=False)}) > 0 THEN 'missing_field'
        ELSE '{USABLE}' END"""
    return (
        uploads_df.selectExpr(
            *id_columns, f"regexp_replace(csv_text, {text(_BOM_PATTERN)}, '') AS body"
        )
        .selectExpr(
            *id_columns,
            f"""NOT contains(body, '"') OR body RLIKE {text(_WELL_FORMED_CSV_PATTERN)} AS is_sound""",
            f"{evaluate_once(f'transform({lines_sql}, line -> {_split_line_sql()})')} AS lines",
        )
        .selectExpr(
            *id_columns,
            "is_sound",
            "transform(get(lines, 0), name -> trim(name)) AS header",
            "slice(lines, 2, greatest(size(lines), 0)) AS records",
        )
        .selectExpr(
            "*",
            f"transform(header, name -> try_element_at({header_map_sql}, name)) AS columns",
        )
        .selectExpr(
            "*",
            f"{positions_sql} AS positions",
            f"{evaluate_once(verdict_sql)} AS verdict",
        )
    )


def _split_line_sql() -> str:
    unquote_sql = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    cells_sql = (
        f"regexp_extract_all(concat(',', line), {text(_CELL_AFTER_COMMA_PATTERN)}, 1)"
    )
    split_quoted_sql = f"""transform({cells_sql}, cell -> if(startswith(cell, '"'), {unquote_sql}, cell))"""
    return f"""if(contains(line, '"'), {split_quoted_sql}, split(line, ','))"""


def _has_labels_sql() -> str:
    """Build SQL that checks that a file is usable, fully labelled and contains both classes."""
    status_sql = f"get(cells, {_column_index_sql('placement_status')})"
    statuses_sql = f"transform(records, cells -> coalesce({status_sql}, ''))"
    expected_labels_sql = array(map(text, sorted((PLACED, NOT_PLACED))))
    return f"verdict = '{USABLE}' AND sort_array(array_distinct({statuses_sql})) = {expected_labels_sql}"


def _missing_fields_sql(with_default: bool) -> str:
    names = sorted(
        name
        for name in PROFILE_COLUMNS
        if (FIELDS[name].default is not None) == with_default
    )
    return f"array_except({array(map(text, names))}, columns)"


def _column_index_sql(name: str) -> str:
    """Build SQL for the zero-based index of a known column in the file, or -1 if it is absent."""
    return f"get(positions, {_KNOWN_COLUMNS.index(name)})"


def _text_cell_sql(name: str, fallback_sql: str) -> str:
    return f"if({_column_index_sql(name)} < 0, {fallback_sql}, nullif(get(cells, {_column_index_sql(name)}), ''))"
