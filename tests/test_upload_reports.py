"""Test reports, policy simulations and advice for synthetic uploads using the toy random forest."""

import pytest

from cohortlens.models.bundles import BundleError
from cohortlens.plans import uploads
from cohortlens.sources.storage import Workspace
from tests.support import append_parquet_file, assert_rows, upload
from tests.toy_tables import write_toy_tables

HEADER = "CGPA,SSC_Marks,HSC_Marks,AptitudeTestScore,SoftSkillsRating"
UPLOADS = [
    upload(1, "\n".join([HEADER, *(f"{5 + i % 5},70,70,80,4.5" for i in range(25))])),
    upload(2, HEADER),
    upload(3, "CGPA\n7"),
    upload(
        4,
        f"{HEADER},Projects,PlacementStatus\nten,70,70,77,4.5,4,Placed\n11,70,70,80,4.5,1,",
    ),
]


@pytest.fixture(scope="module")
def toy_data(spark, tmp_path_factory) -> str:
    data_dir = write_toy_tables(str(tmp_path_factory.mktemp("toy")))
    append_parquet_file(data_dir, "cohort_uploads", UPLOADS)
    return data_dir


def test_reports_summarize_uploads_and_record_unscored_files(
    spark, toy_data, output_dir
):
    expected = [
        (1, 0, 1, 25, 15, 5, 5, 10, 40, 45),
        (1, 1, 1, 15, 15, 0, 0, 10, 100 / 3, 100 / 3),
        (1, 3, 1, 5, 0, 5, 0, 0, 100, 50),
        (1, 5, 1, 5, 0, 0, 5, 0, 100, 75),
        (2, 0, 1, 0, 0, 0, 0, 0, None, None),
        (4, 0, 1, 2, 1, 0, 1, 1, 50, 50),
    ]
    assert_rows(uploads.report_uploaded_cohorts(spark, toy_data, output_dir), expected)
    assert_rows(
        Workspace(spark, output_dir).load("unscored_files"), [(3, "missing_field")]
    )


def test_reports_apply_model_and_filter_options(spark, toy_data):
    options = {"model": "xgboost", "filters": {"cgpa_band": "middle"}}
    report_df = uploads.report_uploaded_cohorts(spark, toy_data, **options).filter(
        "band_no = 0"
    )
    assert_rows(report_df, [(1, 0, 1, 10, 0, 0, 10), (2, 0, 1, 0), (4, 0, 1, 0)])
    with pytest.raises(BundleError, match="Unknown model"):
        uploads.report_uploaded_cohorts(spark, toy_data, model="oracle")


def test_simulations_summarize_scenarios_and_record_transitions(
    spark, toy_data, output_dir
):
    empty_metrics = (0, 0, 0, 0, 0, 0, [0, 0, 0], [0, 0, 0])
    expected = [
        (1, "lift", 25, 40, 60, 20, 5, 10, [15, 5, 5], [10, 5, 10]),
        (2, "lift", *empty_metrics),
        (4, "lift", 2, 50, 50, 0, 0, 0, [1, 0, 1], [1, 0, 1]),
        *((upload_id, "idle", *empty_metrics) for upload_id in (1, 2, 4)),
    ]
    assert_rows(
        uploads.simulate_uploaded_cohorts(spark, toy_data, output_dir), expected
    )
    transition_df = (
        Workspace(spark, output_dir).load("transitions").filter("row_no = 3")
    )
    assert_rows(
        transition_df, [(1, "lift", 3, "3", 0.4996, 0.5, "Not Placed", "Placed", True)]
    )


def test_scenario_delta_on_missing_column_has_no_effect(spark, data_dir):
    skills_upload = upload(5, f"{HEADER},TechnicalSkillScore\n8,70,70,80,4.5,65")
    append_parquet_file(data_dir, "cohort_uploads", [UPLOADS[0], skills_upload])
    scenario = {
        "scenario_name": "skills",
        "target_segment": "all",
        "delta_technical_skill_score": 30,
    }
    append_parquet_file(data_dir, "policy_scenarios", [scenario])
    without_column, with_column = (
        uploads.simulate_uploaded_cohorts(spark, data_dir).sort("upload_id").collect()
    )
    assert without_column.mean_gain == 0 < with_column.mean_gain


def test_generates_advice_for_uploaded_students(spark, toy_data):
    expected = [
        (1, 1, 6, "1", "cgpa", "MEDIUM", 0, "students", 50, 230 / 3),
        (1, 2, 6, "2", "cgpa", "MEDIUM", 25, "students", 60, 230 / 3),
        (1, 3, 6, "3", "cgpa", "MEDIUM", 0, "students", 70, 230 / 3),
        (1, 4, 0, "4", None, "OPTIMAL", None, "students", None, None),
        (4, 1, 2, "1", "aptitude_test_score", "HIGH", 0, "upload", 77, 77),
        (4, 2, 4, "2", "projects", "MEDIUM", 0, "upload", 33.3, 100),
    ]
    assert_rows(
        uploads.advise_uploaded_students(spark, toy_data).filter("row_no <= 4"),
        expected,
    )
