import csv
import io
import random
import re

import numpy as np
import pytest

from cohortlens.fields import HEADER_TO_COLUMN, FIELDS, NUMERIC_COLUMNS, PROFILE_COLUMNS
from cohortlens.models.bundles import BundleError
from cohortlens.plans import intake, scoring
from cohortlens.plans.sql import load_job_sql
from cohortlens.sources.storage import Workspace
from tests import support
from tests.support import (
    append_parquet_file,
    reference_f1,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    upload,
)

HEADER = "cgpa,SSC_Marks,hsc_marks,AptitudeTestScore,soft_skills_rating"

# Synthetic CSV files and their expected verdicts. Several are intentionally malformed.
UPLOAD_CASES = [
    (None, "empty"),
    ("﻿\r\n\n", "empty"),
    (HEADER, "usable"),
    (
        f'﻿\n"StudentID", {HEADER} \r\n"a,""b""\n\nc",+7, 60 ,1e2,.5,4.\r\n\r\n,8\n""\n \n',
        "usable",
    ),
    (
        f'{HEADER},Gender,Notes,Notes\n7,60,60,60,4, Male,"back\\",x\n7,60,60,60,"4\n","",',
        "usable",
    ),
    (f'{HEADER}\n7,60,60,60,"4', "broken"),
    (f'{HEADER}\n7,6"0",60,60,4', "broken"),
    (f'{HEADER}\n"7" ,60,60,60,4', "broken"),
    (f"{HEADER}\n7,60,60,60,4,", "broken"),
    (f"{HEADER},ssc_percentage\n7", "repeated_column"),
    ("Cgpa,gender,\n7,Male,", "missing_field"),
    (f"{HEADER},PlacementStatus\n7,1,1,1,1,Placed\n6,1,1,1,1,NotPlaced", "usable"),
    (f"{HEADER},PlacementStatus\n7,1,1,1,1,Placed\n6,1,1,1,1,NotPlaced\n5", "usable"),
]


def has_valid_quoting(text: str) -> bool:
    state = "start"
    for char in text.replace("\r\n", "\n"):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char in ",\n":
            state = "start"
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == '"' or state == "closed":
            return False
        else:
            state = "plain"
    return state != "quoted"


def reference_parse_csv(text: str | None) -> tuple[str, list[dict]]:
    text = (text or "").removeprefix("﻿")
    if not has_valid_quoting(text):
        return "broken", []
    rows = [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]
    if not rows:
        return "empty", []
    columns = [HEADER_TO_COLUMN.get(name.strip(" ")) for name in rows[0]]
    if any(len(cells) > len(columns) for cells in rows):
        return "broken", []
    if any(name and columns.count(name) > 1 for name in columns):
        return "repeated_column", []
    if any(
        FIELDS[name].default is None and name not in columns for name in PROFILE_COLUMNS
    ):
        return "missing_field", []
    records = []
    for row_no, cells in enumerate(rows[1:], start=1):
        record = {"row_no": row_no, "student_id": str(row_no), "placement_status": None}
        record |= {name: FIELDS[name].default for name in PROFILE_COLUMNS}
        for name, cell in zip(columns, cells + [""] * len(columns)):
            if name in NUMERIC_COLUMNS:
                record[name] = (
                    float(cell) if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", cell) else None
                )
            elif name:
                record[name] = cell or None
        records.append(record)
    return "usable", records


def assert_ingest_matches_reference(spark, data_dir):
    verdicts, records = {}, []
    for file in sorted(
        read_table_rows(data_dir, "cohort_uploads"), key=lambda row: row["upload_id"]
    ):
        verdicts[file["upload_id"]], file_records = reference_parse_csv(
            file["csv_text"]
        )
        records += [
            row | {key: file[key] for key in ("upload_id", "campus_id")}
            for row in file_records
        ]
    check_results = collect_sorted_rows(intake.upload_schema_check(spark, data_dir))
    assert {row["upload_id"]: row["verdict"] for row in check_results} == verdicts
    assert (
        collect_sorted_rows(
            intake.ingest_cohort_files(spark, data_dir), "upload_id", "row_no"
        )
        == records
    )


@pytest.fixture
def odd_uploads(data_dir):
    append_parquet_file(
        data_dir,
        "cohort_uploads",
        [upload(i, text) for i, (text, _) in enumerate(UPLOAD_CASES)],
    )
    return data_dir


def test_generated_uploads_match_reference_parser(spark, medium_data):
    assert_ingest_matches_reference(spark, medium_data)


def test_edge_case_fuzzed_and_large_files_match_reference_parser(spark, odd_uploads):
    rng = random.Random(1)
    tokens = [",", ",", "\n", "\r\n", '"', '""', '"x,\ny"', "7", "4.5", " ", "\\", "é"]
    csv_texts = [
        f"student_id,gender,{HEADER}\n{''.join(rng.choices(tokens, k=rng.randrange(12)))}"
        for _ in range(1500)
    ]
    csv_texts.append(f"{HEADER},Gender\n" + '7,60,"60",60,4,"a ""b"""\n' * 20_000)
    csv_texts.append(f'{HEADER},Gender\n7,60,60,60,4,"' + 'a""' * 50_000 + '"')
    append_parquet_file(
        odd_uploads,
        "cohort_uploads",
        [upload(100 + i, text) for i, text in enumerate(csv_texts)],
    )
    assert_ingest_matches_reference(spark, odd_uploads)


def test_schema_check_reports_verdict_and_metadata_per_file(spark, odd_uploads):
    check_results = collect_sorted_rows(
        intake.upload_schema_check(spark, odd_uploads), "upload_id"
    )
    assert [row["verdict"] for row in check_results] == [
        verdict for _, verdict in UPLOAD_CASES
    ]
    assert [i for i, row in enumerate(check_results) if row["has_labels"]] == [11]
    assert [i for i, row in enumerate(check_results) if row["has_ids"]] == [3]
    assert [row["record_count"] for row in check_results[:6]] == [
        None,
        None,
        0,
        4,
        2,
        None,
    ]
    assert check_results[4]["unknown_headers"] == ["Notes"]
    assert check_results[10]["unknown_headers"] == ["", "Cgpa"]
    assert check_results[10]["missing_fields"][:2] == ["aptitude_test_score", "cgpa"]
    assert len(check_results[10]["defaulted_fields"]) == 11
    assert check_results[9]["has_labels"] is False


def test_rerun_ingests_only_new_uploads(spark, odd_uploads, output_dir):
    initial_count = intake.ingest_cohort_files(spark, odd_uploads, output_dir).count()
    append_parquet_file(odd_uploads, "cohort_uploads", [upload(50, f"{HEADER}\n7\n7")])
    assert (
        intake.ingest_cohort_files(spark, odd_uploads, output_dir).count()
        == initial_count + 2
    )
    quarantined_rows = collect_sorted_rows(
        Workspace(spark, output_dir).load("quarantined_files"), "upload_id"
    )
    assert [row["reason"] for row in quarantined_rows] == [
        v for _, v in UPLOAD_CASES if v != "usable"
    ]


def test_missing_input_and_unknown_model_raise(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="cohort_uploads is missing"):
        intake.ingest_cohort_files(spark, data_dir)
    with pytest.raises(BundleError, match="Unknown model"):
        scoring.score_uploaded_cohorts(spark, data_dir, model="neural_net")


def test_upload_scores_and_benchmarks_match_students_table(spark, small_data, data_dir):
    labelled_query = "SELECT DISTINCT * FROM students WHERE placement_status IN ('Placed', 'NotPlaced')"
    students = run_sql(small_data, f"{labelled_query} ORDER BY student_id").to_pylist()

    def to_csv(rows, columns):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [columns, *([row[name] for name in columns] for row in rows)]
        )
        return buffer.getvalue()

    columns = ["student_id", *support.DEFAULT_PROFILE]
    csv_texts = [
        to_csv(students, columns),
        to_csv(students[:60], [*columns, "placement_status"]),
    ]
    append_parquet_file(
        data_dir,
        "cohort_uploads",
        [upload(i, text) for i, text in enumerate(csv_texts)],
    )
    append_parquet_file(data_dir, "students", students)

    roster = (
        run_sql(data_dir, load_job_sql("export_cohort_roster"))
        .sort_by("student_id")
        .to_pylist()
    )
    scored_rows = collect_sorted_rows(
        scoring.score_uploaded_cohorts(spark, data_dir).where("upload_id = 0"), "row_no"
    )
    for name in ("placement_prob", "predicted_status", "risk_tier"):
        assert [row[name] for row in scored_rows] == [row[name] for row in roster]

    scores = (
        run_sql(data_dir, load_job_sql("score_all_models"))
        .sort_by("student_id")
        .to_pandas()
    )
    benchmarks = collect_sorted_rows(
        scoring.benchmark_uploaded_cohorts(spark, data_dir), "upload_id", "roc_auc"
    )
    assert [row["label_source"] for row in benchmarks] == ["students"] * 3 + [
        "upload"
    ] * 3
    assert [row["n"] for row in benchmarks] == [len(students)] * 3 + [60] * 3
    assert [row["is_best"] for row in benchmarks] == [False, False, True] * 2
    for row in benchmarks:
        labels = np.array(
            [
                student["placement_status"] == "Placed"
                for student in students[: row["n"]]
            ]
        )
        probabilities = scores[
            scores.model_name == row["model_name"]
        ].probability.to_numpy()[: row["n"]]
        assert row["roc_auc"] == pytest.approx(pairwise_auc(labels, probabilities))
        assert row["f1"] == pytest.approx(reference_f1(labels, probabilities >= 0.5))
