import pytest

from cohortlens.cli import discover_jobs
from tests.support import append_parquet_file, assert_matches_sql, read_table_rows

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def chosen(small_data) -> list[dict]:
    students = read_table_rows(small_data, "students")
    return [
        row for row in students if row["department"] == "CS" and (row["cgpa"] or 0) > 8
    ]


@pytest.fixture(scope="module")
def only_chosen(new_data_dir, small_data, chosen) -> str:
    data_dir = new_data_dir()
    append_parquet_file(data_dir, "students", chosen)
    append_parquet_file(
        data_dir, "policy_scenarios", read_table_rows(small_data, "policy_scenarios")
    )
    return data_dir


@pytest.mark.parametrize("job", ["campus_kpis", "intervention_impact"])
def test_filtered_report_matches_sql_on_prefiltered_input(
    spark, small_data, only_chosen, job
):
    filters = {"department": "CS", "cgpa_band": "high", "gender": "ALL"}
    assert_matches_sql(JOBS[job](spark, small_data, filters=filters), job, only_chosen)


def test_remediation_plan_filters_by_student_ids(
    spark, small_data, chosen, only_chosen
):
    student_ids = [row["student_id"] for row in chosen]
    plan_df = JOBS["remediation_plan"](spark, small_data, student_ids=student_ids)
    assert_matches_sql(plan_df, "remediation_plan", only_chosen)
