"""Read and write student CSV files, and conform student tables to the canonical schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortlens.fields import HEADER_TO_COLUMN, FIELDS, NUMERIC_COLUMNS, PROFILE_COLUMNS
from cohortlens.functions.sql import parse_decimal
from cohortlens.operators.ordering import with_row_number
from cohortlens.sources.storage import CommitLog, Location

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_student_csv(
    spark: SparkSession, *paths: str, multiline: bool = False
) -> DataFrame:
    """Read the first of ``paths`` that exists: a CSV file, or a directory of files with one schema.

    Set ``multiline`` if quoted cells contain line breaks; Spark then cannot split files across tasks.
    """
    path = next((path for path in paths if Location(spark, path).exists()), None)
    if path is None:
        raise FileNotFoundError(f"No student file was found at: {', '.join(paths)}.")
    return conform_to_schema(
        spark.read.csv(path, multiLine=multiline, enforceSchema=False, **CSV_OPTIONS)
    )


def normalise_headers(df: DataFrame) -> DataFrame:
    """Trim column names and map known headers to canonical names. Unknown columns are kept."""
    names = [
        HEADER_TO_COLUMN.get(name.strip(" "), name.strip(" ")) for name in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"These columns are named twice: {', '.join(duplicates)}.")
    return df.toDF(*names)


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Prepare a table for scoring: normalise names, cast numbers to double and add default columns.

    Unparseable numbers become null. If ``student_id`` is absent, it is generated by numbering the
    rows from 1 in input order.
    """
    df = normalise_headers(df)
    dtypes = dict(df.dtypes)
    missing = [
        name
        for name in PROFILE_COLUMNS
        if name not in dtypes and FIELDS[name].default is None
    ]
    if missing:
        raise ValueError(f"These required columns are missing: {', '.join(missing)}.")
    columns = {}
    for name in PROFILE_COLUMNS:
        target_type = "double" if name in NUMERIC_COLUMNS else "string"
        if name not in dtypes:
            columns[name] = lit(FIELDS[name].default).cast(target_type)
        elif name in NUMERIC_COLUMNS and dtypes[name] == "string":
            columns[name] = expr(parse_decimal(name))
        else:
            columns[name] = col(name).try_cast(target_type)
    df = df.withColumns(columns)
    return df if "student_id" in dtypes else with_row_number(df, "student_id")


def write_csv(
    df: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` to a new commit as CSV files with a header, and return the commit directory."""
    with CommitLog(location).commit() as commit_dir:
        df.write.partitionBy(*partition_by).csv(commit_dir.path, **CSV_OPTIONS)
    return commit_dir.path
