"""Synthetic models and tables small enough to compute every expected result by hand.

The logistic regression predicts probabilities of 0.1, 0.25, 0.5, 0.75 and 0.9 for CGPAs 5 to 9.
The random forest predicts 0.25 for CGPA <= 6, 0.4996 for CGPA <= 7, 0.5 for CGPA <= 8 and 0.75
otherwise. The XGBoost model predicts 0.25 for an aptitude score <= 70 and 0.75 otherwise.
"""

import math
from datetime import timedelta

from tests.support import (
    START_TIME,
    append_parquet_file,
    make_prediction,
    make_report,
    make_student,
)

LN3 = math.log(3)


def write_toy_tables(data_dir: str) -> str:
    tables = _make_model_tables() | {
        "students": _make_students(),
        "run_scores": _make_run_scores(),
        "prediction_log": _make_prediction_log(),
        "outcome_reports": [
            make_report(1, 99, 0),
            make_report(2, 1, 0),
            make_report(3, 98, 0, "Pending"),
        ],
        "policy_scenarios": [
            {"scenario_name": "lift", "target_segment": "all", "delta_cgpa": 1.0},
            {"scenario_name": "idle", "target_segment": "untrained"},
        ],
    }
    for table_name, rows in tables.items():
        append_parquet_file(data_dir, table_name, rows)
    return data_dir


def _make_model_tables() -> dict[str, list[dict]]:
    def make_split(input_name: str, threshold: float, left_child: int) -> dict:
        children = {"left_child": left_child, "right_child": left_child + 1}
        return {
            "input_name": input_name,
            "threshold": threshold,
            "cover": 2,
            "gain": 1,
        } | children

    def make_leaves(*values: float) -> list[dict]:
        return [{"leaf_value": value, "cover": 1} for value in values]

    common_fields = {
        "model_version": "v1",
        "created_at": START_TIME - timedelta(days=180),
        "intercept": 0,
    }
    common_fields |= {"baseline_f1": 2 / 3, "baseline_mean": 0.45, "baseline_std": 0.25}
    common_fields |= {"baseline_histogram": [1] * 10}
    for count_column in (
        "internships",
        "projects",
        "certifications",
        "work_experience_months",
    ):
        common_fields[f"{count_column}_max"] = 10
    columns = (
        "input_name input_no source_field category fill_value center spread coefficient"
    )
    inputs = [
        ("cgpa", 0, "cgpa", "", 7, 7, 1, LN3),
        ("aptitude", 1, "aptitude_test_score", "", 50, 50, 10, 0),
        ("trained", 2, "placement_training", "Yes", 1, 0, 1, 0),
    ]
    cgpa_splits = [
        make_split("cgpa", 0, 1),
        make_split("cgpa", -1, 3),
        make_split("cgpa", 1, 5),
    ]
    trees = {
        "random_forest": cgpa_splits + make_leaves(0.25, 0.4996, 0.5, 0.75),
        "xgboost": [make_split("aptitude", 2, 1), *make_leaves(-LN3, LN3)],
    }
    return {
        "model_bundles": [
            {
                "model_name": name,
                "model_family": family,
                "decision_threshold": threshold,
            }
            | common_fields
            for name, family, threshold in (
                ("logistic_regression", "logistic", 0.7),
                ("random_forest", "forest", 0.5),
                ("xgboost", "boosted", 0.5),
            )
        ],
        "model_inputs": [dict(zip(columns.split(), values)) for values in inputs],
        "model_trees": [
            {"tree_id": tree_id, "model_name": name, "nodes": nodes}
            for tree_id, (name, nodes) in enumerate(trees.items())
        ],
    }


def _make_students() -> list[dict]:
    columns = (
        "campus_id",
        "cgpa",
        "aptitude_test_score",
        "gender",
        "placement_training",
    )
    rows = [
        (1, "Placed", 1, 9.0, 80.0, "Female", "Yes"),
        (1, "Placed", 1, 9.0, 80.0, "Female", "Yes"),
        (2, "Placed", 1, 8.0, 60.0, "Male", "Yes"),
        (3, "Placed", 1, 6.0, 80.0, "Male", "No"),
        (4, "NotPlaced", 1, 8.0, 60.0, "Female", "No"),
        (5, "NotPlaced", 2, 5.0, 70.0, "Male", "Yes"),
        (6, " placed ", 2, 7.0, None, None, "Yes"),
        (7, None, 2, None, 90.0, "Female", "Yes"),
    ]
    return [
        make_student(student_id, status, **dict(zip(columns, values)))
        for student_id, status, *values in rows
    ]


def _make_run_scores() -> list[dict]:
    scores = {
        ("xgboost", "test"): [
            (1, 1.0),
            (1, 0.5),
            (0, 0.5),
            (1, 0.3),
            (0, 0.0),
            (None, 0.9),
        ],
        ("other", "test"): [(1, 0.9), (1, 0.1), (0, 0.2), (1, 0.8), (0, 0.6), (1, 1.1)],
        ("xgboost", "train"): [(1, 0.9), (0, 0.1)],
    }
    rows = [
        {
            "example_id": i + 10 * (split == "train"),
            "model_name": model,
            "split_name": split,
        }
        | {"true_label": label, "probability": probability}
        for (model, split), examples in scores.items()
        for i, (label, probability) in enumerate(examples)
    ]
    return rows + rows[:2]


def _make_prediction_log() -> list[dict]:
    """Build a prediction log for two models.

    One model has three full days of predictions that trigger alerts. The other has a single day
    with probabilities on the lower edge of every histogram bin.
    """
    return [
        *(make_prediction(i, 0.9, i // 20) for i in range(79)),
        *(
            make_prediction(100 + i, i % 10 / 10, model_used="random_forest")
            for i in range(20)
        ),
        make_prediction(90, None, 3, model_used=""),
    ]
