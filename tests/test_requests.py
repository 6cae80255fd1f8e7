import json
import re
from collections import Counter
from pathlib import Path

import pytest

from cohortlens.fields import CATEGORY_FIELDS, FIELDS, NUMERIC_COLUMNS, PROFILE_COLUMNS
from cohortlens.plans import intake, scoring
from cohortlens.plans.sql import load_job_sql
from cohortlens.sources.payloads import FIELD_TO_ALIAS, MODEL_FIELD, validate_requests
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_table
from cohortlens.streaming import requests
from tests.support import (
    append_parquet_file,
    make_request,
    collect_sorted_rows,
    run_sql,
    make_student,
    read_table_rows,
)

REQUIRED_FIELDS_JSON = '"cgpa": 7.5, "aptitude_test_score": 70, "soft_skills_rating": 4'
MALFORMED_VIOLATION = {"payload": "malformed"}

# Synthetic payloads and their expected violations. Most are intentionally invalid.
PAYLOAD_CASES = [
    (f"{{{REQUIRED_FIELDS_JSON}}}", {}),
    (
        f' {{"cgpa": 99, {REQUIRED_FIELDS_JSON}, "x": {{"cgpa": -1, "cgpa": []}}, "CGPA": true}}\n',
        {},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "projects": 2.0, "backlogs": " +3 ", "degree_percentage": 1e2}}',
        {},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "ssc_percentage": null, "ssc_marks": 55, "hsc_marks": null}}',
        {},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "certifications": 0, "workshops_certifications": 5, "model": "xgboost"}}',
        {},
    ),
    (f'{{{REQUIRED_FIELDS_JSON}, "_unreadable": "only a key"}}', {}),
    (None, MALFORMED_VIOLATION),
    ("", MALFORMED_VIOLATION),
    ("null", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON}", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON},}}", MALFORMED_VIOLATION),
    (f"[{{{REQUIRED_FIELDS_JSON}}}]", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON}}} and more", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON}}}, {{}}", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON}}}]", MALFORMED_VIOLATION),
    (f"{{{REQUIRED_FIELDS_JSON}, 'gender': 'Male'}}", MALFORMED_VIOLATION),
    (f'{{{REQUIRED_FIELDS_JSON}, "notes": NaN}}', MALFORMED_VIOLATION),
    (f'{{{REQUIRED_FIELDS_JSON}, "projects": 02}}', MALFORMED_VIOLATION),
    (
        "{}",
        dict.fromkeys(["aptitude_test_score", "cgpa", "soft_skills_rating"], "missing"),
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "cgpa": 10.01, "ssc_marks": -1}}',
        dict.fromkeys(["cgpa", "ssc_marks"], "out_of_range"),
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "cgpa": "1e0", "projects": 99.5}}',
        dict.fromkeys(["cgpa", "projects"], "wrong_type"),
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "cgpa": true, "backlogs": null}}',
        dict.fromkeys(["backlogs", "cgpa"], "wrong_type"),
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "gender": "male", "model": null}}',
        dict.fromkeys(["gender", "model"], "unknown_value"),
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "projects": {{"a": 1, "a": 2}}}}',
        {"projects": "wrong_type"},
    ),
    (f'{{{REQUIRED_FIELDS_JSON}, "projects": {{"a": 1, "a": 2}}, "projects": 2}}', {}),
    (
        f'{{"gender": [{{"}}\\"": 1, "}}\\"": [2]}}], {REQUIRED_FIELDS_JSON}}}',
        {"gender": "unknown_value"},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "projects": {{"a": 1, "a": 02}}}}',
        MALFORMED_VIOLATION,
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "degree_percentage": 1e999}}',
        {"degree_percentage": "out_of_range"},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "degree_percentage": -1e999}}',
        {"degree_percentage": "out_of_range"},
    ),
    (
        f'{{{REQUIRED_FIELDS_JSON}, "degree_percentage": "Infinity"}}',
        {"degree_percentage": "wrong_type"},
    ),
]


def reference_violations(payload: str | None) -> dict[str, str]:
    try:
        body = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return MALFORMED_VIOLATION
    if not isinstance(body, dict):
        return MALFORMED_VIOLATION
    required = ("cgpa", "aptitude_test_score", "soft_skills_rating")
    violations = {key: "missing" for key in required if key not in body}
    for field in (*CATEGORY_FIELDS, MODEL_FIELD):
        if body.get(field.name, field.default) not in field.values:
            violations[field.name] = "unknown_value"
    for name, key in [*zip(NUMERIC_COLUMNS, NUMERIC_COLUMNS), *FIELD_TO_ALIAS.items()]:
        value, (low, high) = body.get(key, 0), FIELDS[name].request_range
        if isinstance(value, str) and re.fullmatch(r" *[+-]?\d+(\.\d+)? *", value):
            value = float(value)
        if value is None and name in FIELD_TO_ALIAS:
            continue
        if type(value) not in (int, float) or (FIELDS[name].is_count and value % 1):
            violations[key] = "wrong_type"
        elif not low <= value <= high:
            violations[key] = "out_of_range"
    return violations


@pytest.fixture
def odd_requests(data_dir):
    rows = [
        make_request(request_id, payload)
        for request_id, (payload, _) in enumerate(PAYLOAD_CASES)
    ]
    append_parquet_file(data_dir, "prediction_requests", rows)
    return data_dir


def test_validates_payloads_and_fills_defaults(spark, odd_requests):
    validated_df = validate_requests(
        read_table(spark, odd_requests, "prediction_requests")
    )
    rows = collect_sorted_rows(validated_df, "request_id")
    for row, (payload, expected) in zip(rows, PAYLOAD_CASES, strict=True):
        actual = [
            (entry["key_name"], entry["violation"]) for entry in row["violations"]
        ]
        assert actual == list(expected.items()), payload
        assert reference_violations(payload) == expected
    defaults = [
        7.5,
        70,
        70,
        68,
        70,
        65,
        4,
        80,
        0,
        0,
        1,
        1,
        0,
        "Male",
        "Yes",
        "Yes",
        "CS",
    ]
    assert (
        [rows[0][name] for name in PROFILE_COLUMNS]
        == [rows[1][name] for name in PROFILE_COLUMNS]
        == defaults
    )
    assert (rows[2]["projects"], rows[2]["backlogs"], rows[2]["degree_percentage"]) == (
        2,
        3,
        100,
    )
    assert (rows[3]["ssc_percentage"], rows[3]["hsc_percentage"]) == (55, 70)
    assert (rows[4]["certifications"], rows[4]["model_used"]) == (0, "xgboost")
    assert rows[0]["model_used"] == "random_forest"


def test_violation_counts_match_reference(spark, medium_data, output_dir):
    requests_by_id = {
        row["request_id"]: row
        for row in read_table_rows(medium_data, "prediction_requests")
    }
    campus_violations = [
        (violation, row["campus_id"])
        for row in requests_by_id.values()
        for violation in reference_violations(row["payload"]).items()
    ]
    count_rows = collect_sorted_rows(
        intake.request_violation_counts(spark, medium_data, output_dir)
    )
    for column, occurrences in (
        ("requests", campus_violations),
        ("campuses", set(campus_violations)),
    ):
        actual = {
            (row["key_name"], row["violation"]): row[column] for row in count_rows
        }
        assert actual == Counter(violation for violation, _ in occurrences)
    output_dfs = map(
        Workspace(spark, output_dir).load, ("valid_requests", "quarantined_requests")
    )
    assert sum(df.count() for df in output_dfs) == len(requests_by_id)


def test_responses_match_selected_model_scores(spark, small_data, data_dir, output_dir):
    responses = collect_sorted_rows(
        scoring.score_prediction_requests(spark, small_data, output_dir)
    )
    payloads = {
        r["request_id"]: r["payload"]
        for r in read_table_rows(small_data, "prediction_requests")
    }
    assert sorted(row["request_id"] for row in responses) == sorted(payloads)
    logged_rows = collect_sorted_rows(Workspace(spark, output_dir).load("predictions"))
    count_columns = [name for name in NUMERIC_COLUMNS if FIELDS[name].is_count]
    student_rows = [
        make_student(
            row["request_id"],
            **{
                n: int(row[n]) if n in count_columns else row[n]
                for n in PROFILE_COLUMNS
            },
        )
        for row in logged_rows
    ]
    append_parquet_file(data_dir, "students", student_rows)
    scores = run_sql(data_dir, load_job_sql("score_all_models")).to_pylist()
    expected = {
        (row["student_id"], row["model_name"]): row["probability"] for row in scores
    }
    for row in responses:
        assert row["accepted"] == (
            not reference_violations(payloads[row["request_id"]])
        )
        if not row["accepted"]:
            assert set(list(row.values())[2:]) == {None}
            continue
        probability = expected[row["request_id"], row["model_used"]]
        assert row["probability_placed"] == round(probability, 4)
        assert row["probability_not_placed"] == round(1 - probability, 4)
        assert row["placement_label"] == (
            "Placed" if probability > 0.5 else "Not Placed"
        )
        assert ("Low Risk" in row["risk_level"]) == (row["probability_placed"] >= 0.8)


def test_prediction_logging_is_idempotent(spark, odd_requests, output_dir):
    for _ in range(2):
        scoring.score_prediction_requests(spark, odd_requests, output_dir)
    assert Workspace(spark, output_dir).load("predictions").count() == 7


def test_streaming_validation_matches_batch(spark, odd_requests):
    logged_rows = collect_sorted_rows(
        requests.stream_score_and_log(spark, odd_requests), "request_id"
    )
    valid_ids = [
        request_id
        for request_id, (_, violations) in enumerate(PAYLOAD_CASES)
        if not violations
    ]
    assert [row["request_id"] for row in logged_rows] == valid_ids
    quarantined_rows = collect_sorted_rows(
        requests.stream_quarantine_requests(spark, odd_requests)
    )
    assert len(quarantined_rows) == len(PAYLOAD_CASES) - len(valid_ids)
    for row in quarantined_rows:
        _, violations = PAYLOAD_CASES[row["request_id"]]
        assert (row["reason"] == "malformed") == (violations == MALFORMED_VIOLATION)
        assert row["bad_keys"] == sorted(violations.keys() - MALFORMED_VIOLATION.keys())


def test_returns_responses_when_log_write_fails(
    spark, odd_requests, output_dir, caplog
):
    Path(output_dir).mkdir()
    (Path(output_dir) / "predictions").write_text(
        "a file where the log's folder should be"
    )
    responses_df = scoring.score_prediction_requests(spark, odd_requests, output_dir)
    assert responses_df.count() == len(PAYLOAD_CASES)
    assert "could not be logged" in caplog.text
