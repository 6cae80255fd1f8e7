"""Strict JSON validation of scoring requests, with alias resolution and default values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlens.fields import CATEGORY_FIELDS, FIELDS, NUMERIC_COLUMNS, CategoryField
from cohortlens.functions.sql import (
    DECIMAL_PATTERN,
    array,
    evaluate_once,
    double,
    is_in,
    text,
)

# The models that a request may select, and the default if it selects none.
MODEL_FIELD = CategoryField(
    "model", ("logistic_regression", "random_forest", "xgboost"), "random_forest"
)
# Legacy clients send these fields under an alias. Only these six keys are nullable.
FIELD_TO_ALIAS = {
    "ssc_percentage": "ssc_marks",
    "hsc_percentage": "hsc_marks",
    "certifications": "workshops_certifications",
}
# Defaults that apply to requests but not to files.
REQUEST_DEFAULTS = {"ssc_percentage": 70, "hsc_percentage": 70}

MALFORMED = "malformed"

_KEY_TO_FIELD = {name: name for name in NUMERIC_COLUMNS} | {
    a: f for f, a in FIELD_TO_ALIAS.items()
}
_NUMERIC_KEYS = list(_KEY_TO_FIELD)
_CATEGORICAL_KEYS = (*CATEGORY_FIELDS, MODEL_FIELD)
_JSON_NUMBER_PATTERN = rf'\A(?:-?[0-9][0-9.E+-]*|"{DECIMAL_PATTERN}")\z'
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[{}\[\]]|[^"{}\[\]]++'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', '_unreadable')"
)


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each ``payload``. Supports both batch and streaming DataFrames.

    Adds ``violations``, an array of (key_name, violation) sorted by key; ``accepted``; and
    ``model_used`` and the profile columns with defaults applied, valid only for accepted rows.
    """
    # Variants preserve distinctions that a typed schema loses: absent vs. null, and 1e2 vs. "1e2".
    parsed_sql = f"""CASE WHEN parsed._unreadable IS NOT NULL
        AND {_from_json_sql("payload", "string")}._unreadable IS NULL
        THEN {_from_json_sql(_strip_nested_json_sql("payload"), "variant")} ELSE parsed END"""
    # A number that overflows a double would be serialised as the string "Infinity".
    is_overflow_sql = (
        "endswith(json, 'Infinity\"') AND schema_of_variant(value) = 'DOUBLE'"
    )
    variants_sql = array(_NUMERIC_KEYS)
    json_values_sql = f"""zip_with({variants_sql}, transform({variants_sql}, value -> to_json(value)),
        (value, json) -> if({is_overflow_sql}, '1E999', json))"""
    number_sql = f"""if(json RLIKE {text(_JSON_NUMBER_PATTERN)}, try_cast(btrim(json, '"') AS double), NULL)"""
    categories_sql = array(
        f"if({field.name} IS NULL, '{field.default}', try_cast({field.name} AS string))"
        for field in _CATEGORICAL_KEYS
    )
    field_checks_sql = (
        f"concat({_numeric_violations_sql()}, {_categorical_violations_sql()})"
    )
    violations_sql = f"""CASE WHEN _unreadable IS NULL AND {_is_single_json_value_sql("payload")}
        THEN sort_array(filter({field_checks_sql}, finding -> finding IS NOT NULL))
        ELSE array({_violation_sql("'payload'", MALFORMED)}) END"""
    return (
        requests_df.selectExpr(
            "*", f"{evaluate_once(_from_json_sql('payload', 'variant'))} AS parsed"
        )
        .selectExpr(*requests_df.columns, f"inline(array({parsed_sql}))")
        .selectExpr("*", f"{json_values_sql} AS jsons")
        .selectExpr(
            "*",
            f"transform(jsons, json -> {number_sql}) AS numbers",
            f"{categories_sql} AS words",
        )
        .selectExpr("*", f"{evaluate_once(violations_sql)} AS violations")
        .selectExpr(
            *requests_df.columns,
            f"get(words, {_CATEGORICAL_KEYS.index(MODEL_FIELD)}) AS model_used",
            *(f"{_number_or_default_sql(name)} AS {name}" for name in NUMERIC_COLUMNS),
            *(
                f"get(words, {index}) AS {field.name}"
                for index, field in enumerate(CATEGORY_FIELDS)
            ),
            "violations",
            "size(violations) = 0 AS accepted",
        )
    )


def rejections(checked: DataFrame) -> DataFrame:
    """Return the rejected requests with their raw payload, ``reason`` and ``bad_keys``."""
    is_malformed_sql = f"violations[0].violation = '{MALFORMED}'"
    return checked.filter("NOT accepted").selectExpr(
        "request_id",
        "campus_id",
        "received_at",
        "payload",
        f"if({is_malformed_sql}, '{MALFORMED}', 'invalid_fields') AS reason",
        f"if({is_malformed_sql}, array(), violations.key_name) AS bad_keys",
        "violations",
    )


def _from_json_sql(payload: str, data_type: str) -> str:
    """Build SQL that parses the known keys as ``data_type``. ``_unreadable`` is null on success."""
    keys = [*_NUMERIC_KEYS, *(field.name for field in _CATEGORICAL_KEYS)]
    schema = ", ".join([*(f"{key} {data_type}" for key in keys), "_unreadable string"])
    return f"from_json({payload}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _strip_nested_json_sql(payload: str) -> str:
    """Build SQL that empties nested objects and arrays in valid JSON.

    Nested objects may contain duplicate keys, which variants do not allow.
    """
    depth_sql = "so_far.depth + int(token IN ('{', '[')) - int(token IN ('}', ']'))"
    output_sql = (
        f"concat(so_far.kept, if(least(so_far.depth, {depth_sql}) <= 1, token, ''))"
    )
    return f"""aggregate(regexp_extract_all({payload}, {text(_JSON_TOKEN_PATTERN)}, 0),
        struct(0 AS depth, '' AS kept),
        (so_far, token) -> struct({depth_sql} AS depth, {output_sql} AS kept)).kept"""


def _is_single_json_value_sql(payload: str) -> str:
    """Build SQL that checks that nothing follows the first JSON value, which ``from_json`` does not.

    There is no trailing content if the first closing brace is the last character. Otherwise the
    payload is wrapped in an array with a sentinel that it cannot contain, and the sentinel must
    parse as the second element.
    """
    sentinel = f"string(xxhash64({payload}))"
    return f"""(instr({payload}, '}}') = greatest(length({payload}), 1)
        OR get_json_object(concat('[', {payload}, ',', {sentinel}, ']'), '$[1]') = {sentinel})"""


def _violation_sql(key: str, violation: str) -> str:
    return f"named_struct('key_name', {key}, 'violation', '{violation}')"


def _numeric_violations_sql() -> str:
    rules_sql = array(
        f"""struct('{key}' AS key, {_get_default(name) is None} AS required,
            {name in FIELD_TO_ALIAS} AS nullable, {FIELDS[name].is_count} AS whole,
            {double(FIELDS[name].request_range[0])} AS low,
            {double(FIELDS[name].request_range[1])} AS high)"""
        for key, name in _KEY_TO_FIELD.items()
    )
    return f"""transform({rules_sql}, (rule, at) -> CASE
        WHEN jsons[at] IS NULL THEN if(rule.required, {_violation_sql("rule.key", "missing")}, NULL)
        WHEN jsons[at] = 'null' AND rule.nullable THEN NULL
        WHEN numbers[at] IS NULL OR rule.whole AND numbers[at] != rint(numbers[at])
            THEN {_violation_sql("rule.key", "wrong_type")}
        WHEN numbers[at] < rule.low OR numbers[at] > rule.high
            THEN {_violation_sql("rule.key", "out_of_range")} END)"""


def _categorical_violations_sql() -> str:
    return array(
        f"""CASE WHEN {is_in(f"words[{index}]", field.values)} THEN NULL
            ELSE {_violation_sql(text(field.name), "unknown_value")} END"""
        for index, field in enumerate(_CATEGORICAL_KEYS)
    )


def _get_default(name: str) -> float | None:
    return REQUEST_DEFAULTS.get(name, FIELDS[name].default)


def _number_or_default_sql(name: str) -> str:
    candidates = [
        f"get(numbers, {index})"
        for index, field_name in enumerate(_KEY_TO_FIELD.values())
        if field_name == name
    ]
    default = [] if _get_default(name) is None else [double(_get_default(name))]
    return f"coalesce({', '.join(candidates + default)})"
