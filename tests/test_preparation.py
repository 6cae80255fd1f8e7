import json
import math

import numpy as np
import pytest

from cohortlens.fields import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PROFILE_COLUMNS
from cohortlens.functions.features import CountMaxima
from cohortlens.models.preprocessor import ModelInput, Preprocessor, fit_preprocessors
from cohortlens.operators.sampling import draw_sample, stratified_split
from cohortlens.plans import exploration, preparation
from cohortlens.plans.preparation import PreparedData
from cohortlens.plans.sql import load_job_sql
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_labelled_students
from tests.support import (
    NULL_PROFILE,
    append_parquet_file,
    make_prediction,
    collect_sorted_rows,
    run_sql,
    make_student,
)

LABELLED_STUDENTS_SQL = (
    "SELECT DISTINCT * FROM students WHERE placement_status IN ('Placed', 'NotPlaced')"
)


def test_split_and_folds_are_stratified_and_uncorrelated_with_ids(spark, medium_data):
    split = preparation.stratified_split_and_folds(spark, medium_data).toPandas()
    assert len(split) == run_sql(medium_data, LABELLED_STUDENTS_SQL).num_rows
    assert (split.fold_no.isna() == (split.split_name == "test")).all()
    for _, stratum in split.groupby("label"):
        assert (stratum.split_name == "test").sum() == round(0.2 * len(stratum))
        fold_sizes = stratum.fold_no.value_counts()
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    is_test = (split.sort_values("student_id").split_name == "test").to_numpy()
    for decile in np.array_split(is_test, 10):
        assert abs(decile.sum() - 0.2 * len(decile)) <= 2 * math.sqrt(len(decile))


def test_sampling_is_independent_of_row_order_and_partitioning(spark, small_data):
    students_df = read_labelled_students(spark, small_data)
    reordered_df = students_df.repartition(3).sortWithinPartitions("cgpa")
    for sampler in (stratified_split, lambda df: draw_sample(df, 50)):
        assert collect_sorted_rows(
            sampler(students_df), "student_id"
        ) == collect_sorted_rows(sampler(reordered_df), "student_id")


def test_background_sample_contains_distinct_unmodified_students(
    spark, small_data, data_dir
):
    students_by_id = {
        row["student_id"]: row
        for row in run_sql(small_data, LABELLED_STUDENTS_SQL).to_pylist()
    }
    sample = collect_sorted_rows(
        preparation.background_sample(spark, small_data), "sample_no"
    )
    assert [row["sample_no"] for row in sample] == list(range(1, 101))
    assert len({row["student_id"] for row in sample}) == 100
    assert all(
        row[name] == students_by_id[row["student_id"]][name]
        for row in sample
        for name in PROFILE_COLUMNS
    )
    append_parquet_file(
        data_dir,
        "students",
        [
            make_student(1, **NULL_PROFILE),
            make_student(1, **NULL_PROFILE),
            make_student(2, "placed"),
        ],
    )
    assert preparation.background_sample(spark, data_dir).count() == 1


def test_prepared_features_use_train_split_statistics(
    spark, medium_data, prepared_dir, data_dir
):
    labelled = run_sql(medium_data, LABELLED_STUDENTS_SQL)
    append_parquet_file(data_dir, "students", labelled.to_pylist())
    features = run_sql(data_dir, load_job_sql("derive_student_features")).to_pandas()
    workspace = Workspace(spark, prepared_dir)
    pdf = PreparedData.load(workspace).all_rows().toPandas()
    pdf = pdf.merge(labelled.to_pandas(), on="student_id").merge(
        features, on="student_id"
    )
    is_train = pdf.split_name == "train"
    numeric = pdf[[*NUMERIC_COLUMNS, *features.columns[1:]]].astype(float)
    numeric = numeric.fillna(numeric[is_train].median())
    expected = [(numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0)]
    for name in CATEGORICAL_COLUMNS:
        train_values = pdf[name][is_train].dropna()
        expected += [
            pdf[name].fillna(train_values.mode()[0]) == value
            for value in sorted(set(train_values))
        ]
    assert len(pdf) == labelled.num_rows
    np.testing.assert_allclose(
        np.stack(pdf.inputs), np.column_stack(expected), atol=1e-9
    )
    total_students = run_sql(medium_data, "SELECT DISTINCT * FROM students").num_rows
    assert workspace.load("unlabelled_students").count() == total_students - len(pdf)


def test_preprocessor_handles_unseen_categories_tied_modes_and_zero_variance(
    spark, data_dir
):
    train_rows = [
        make_student(1, gender="Male", cgpa=0.1),
        make_student(2, cgpa=0.1),
        make_student(3, **NULL_PROFILE),
    ]
    append_parquet_file(
        data_dir, "students", [*train_rows, make_student(4, gender="Other", cgpa=2.1)]
    )
    students_df = read_labelled_students(spark, data_dir)
    (preprocessor,) = fit_preprocessors(
        students_df, CountMaxima(1, 1, 1, 1), ["student_id < 4"]
    )
    assert (
        Preprocessor.from_json(json.loads(json.dumps(preprocessor.to_json())))
        == preprocessor
    )
    feature_indices = [
        preprocessor.names.index(name)
        for name in ("cgpa", "gender_Female", "gender_Male")
    ]
    features = np.array(
        [
            row["inputs"]
            for row in collect_sorted_rows(
                preprocessor.transform(students_df), "student_id"
            )
        ]
    )
    assert features[:, feature_indices].tolist() == [
        [0, 0, 1],
        [0, 1, 0],
        [0, 1, 0],
        [2, 0, 0],
    ]


def test_saved_maxima_are_reused_and_never_inferred(spark, new_data_dir, output_dir):
    cohort_dir = new_data_dir()
    single_student_dir = new_data_dir()
    doubled_counts = {
        "internships": 2,
        "projects": 6,
        "certifications": 4,
        "work_experience_months": 18,
    }
    append_parquet_file(
        cohort_dir, "students", [make_student(1), make_student(2, **doubled_counts)]
    )
    append_parquet_file(single_student_dir, "students", [make_student(1)])
    with pytest.raises(FileNotFoundError):
        preparation.derive_student_features(
            spark, single_student_dir, maxima_dir=output_dir
        )
    cohort_features = collect_sorted_rows(
        preparation.derive_student_features(spark, cohort_dir, output_dir), "student_id"
    )
    student_features = collect_sorted_rows(
        preparation.derive_student_features(
            spark, single_student_dir, maxima_dir=output_dir
        )
    )
    assert student_features == cohort_features[:1]
    assert student_features[0]["portfolio_strength"] == 50
    Workspace(spark, output_dir).save_json("maxima", {"internships": 2, "projects": 6})
    with pytest.raises(
        ValueError, match="missing for: certifications, work_experience_months"
    ):
        preparation.derive_student_features(
            spark, single_student_dir, maxima_dir=output_dir
        )


def test_preprocessor_rejects_unknown_source_column():
    with pytest.raises(ValueError, match="no profile supplies"):
        Preprocessor(
            CountMaxima(1, 1, 1, 1), (ModelInput("salary", "salary", None, 0, 0, 1),)
        )


def test_log_quartiles_are_within_rank_error(spark, medium_data):
    log_pdf = run_sql(medium_data, "SELECT * FROM prediction_log").to_pandas()
    summaries = collect_sorted_rows(
        exploration.approximate_log_quantiles(spark, medium_data)
    )
    assert len(summaries) == 14 * log_pdf.model_used.nunique()
    for row in summaries:
        values = log_pdf[row["field_name"]][
            log_pdf.model_used == row["model_used"]
        ].dropna()
        expected_stats = [
            len(values),
            values.min(),
            values.max(),
            pytest.approx(values.mean()),
        ]
        assert [
            row[name] for name in ("n", "min_value", "max_value", "mean")
        ] == expected_stats
        for name, quantile in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_log_quartiles_handle_single_value_and_all_null_columns(spark, data_dir):
    append_parquet_file(
        data_dir, "prediction_log", [make_prediction(1, 0.25), make_prediction(2, None)]
    )
    summaries = collect_sorted_rows(
        exploration.approximate_log_quantiles(spark, data_dir)
    )
    stats_by_field = {row["field_name"]: list(row.values())[2:] for row in summaries}
    assert stats_by_field["probability_placed"] == [1, *[0.25] * 6]
    assert stats_by_field["cgpa"] == [0, *[None] * 6]
