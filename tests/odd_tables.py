"""Small synthetic tables in which nearly every row is an edge case."""

from tests.support import (
    NULL_PROFILE,
    append_parquet_file,
    make_prediction,
    make_report,
    make_student,
)


def write_edge_case_tables(data_dir: str) -> None:
    for table, rows in _make_tables().items():
        append_parquet_file(data_dir, table, rows[::2])
        append_parquet_file(data_dir, table, rows[1::2])


def _make_tables() -> dict[str, list[dict]]:
    return {
        "students": _make_students(),
        "outcome_reports": _make_outcome_reports(),
        "prediction_log": _make_prediction_log(),
        "legacy_log": [
            {"log_id": 1, "logged_at": "2024-01-01T00:00:00", "model_used": "xgboost"},
            {
                "log_id": 2,
                "logged_at": "soon",
                "model_used": "",
                "probability_placed": 0.25,
            },
        ],
        "run_scores": _make_run_scores(),
        "policy_scenarios": [
            {"scenario_name": "idle", "target_segment": "all", "delta_cgpa": 0.0},
            {"scenario_name": "nobody", "target_segment": "Trained", "delta_cgpa": 1.0},
            {
                "scenario_name": "setback",
                "target_segment": "trained",
                "delta_cgpa": -9.0,
            },
            {
                "scenario_name": "half",
                "target_segment": "all",
                "delta_internships": 0.5,
            },
        ],
    }


def _make_students() -> list[dict]:
    high_achiever = {
        "cgpa": 9.6,
        "soft_skills_rating": 4.3,
        "extracurricular_activities": "Yes",
    }
    rows = [
        *[make_student(1)] * 6,
        make_student(2, "NotPlaced"),
        make_student(3, "NotPlaced", **NULL_PROFILE),
        make_student(4, None, **NULL_PROFILE, campus_id=2),
        make_student(
            -5, " Placed ", cgpa=7.0, internships=-1, department="ALL", campus_id=2
        ),
        make_student(
            6, "Pending", cgpa=5.1, aptitude_test_score=31.0, placement_training="No"
        ),
        make_student(7, "", cgpa=8.0, ssc_percentage=None, gender="", department=" CS"),
        make_student(
            8, **high_achiever, gender="Male", department="Mécatronique", backlogs=0
        ),
        make_student(
            9,
            cgpa=10.4,
            backlogs=14,
            placement_training="yes",
            department="it's ${x} \\",
        ),
        make_student(
            10, "NotPlaced", cgpa=0.0, soft_skills_rating=7.5, placement_training="No"
        ),
        make_student(11, cgpa=None, projects=None, hsc_percentage=41.5, campus_id=3),
        make_student(
            2**62, "PLACED", cgpa=8.5, attendance_percentage=104.0, campus_id=3
        ),
    ]
    return [row | {"certifications": 0, "degree_percentage": None} for row in rows]


def _make_outcome_reports() -> list[dict]:
    return [
        *[make_report(1, 1, 100, "NotPlaced", cgpa=None)] * 2,
        make_report(2, 1, 100, campus_id=9),
        make_report(3, 1, 50, "NotPlaced"),
        make_report(4, 4, 17),
        make_report(5, 70, 17.001, "NotPlaced", **NULL_PROFILE),
        make_report(6, 70, 200, "placed"),
        make_report(7, 71, 150, None),
    ]


def _make_prediction_log() -> list[dict]:
    bin_edges = [i / 10 for i in range(11)]
    probs_by_day = {
        0: bin_edges * 2,
        1: [0.95] * 20,
        2: [0.95] * 20,
        3: [1.0] * 90,
        4: [0.95] * 19,
    }
    probs_by_day |= {day: [0.0] * 25 for day in (6, 7, 8.99999)}
    entries = [
        (day, probability)
        for day, probs in probs_by_day.items()
        for probability in probs
    ]
    return [
        *(
            make_prediction(3 * i, p, day)
            for i, (day, p) in enumerate(reversed(entries))
        ),
        make_prediction(1000, None),
        make_prediction(1001, 1.5, campus_id=2),
        make_prediction(1002, 0.3, -25_000.5, model_used="random_forest"),
        make_prediction(1003, None, model_used="retired"),
        make_prediction(1004, 0.7, model_used="XGBoost"),
    ]


def _make_run_scores() -> list[dict]:
    scores = {
        ("xgboost", "test"): [
            (1, 1.0),
            (0, 0.0),
            (1, 0.5),
            (0, 0.5),
            (0, 0.99),
            (1, 0.01),
            (0, 0.3),
        ],
        ("xgboost", "train"): [
            (1, 0.6),
            (0, 0.6),
            (None, 0.2),
            (2, 0.9),
            (1, None),
            (0, -0.1),
        ],
        ("only_zeros", "test"): [(0, 0.2), (0, 0.7), (0, 0.7)],
        ("only_ones", "test"): [(1, 0.2)],
        ("random_forest", "Test"): [(1, 0.4), (0, 0.1)],
    }
    splits = ["test", "train", "Test"]
    rows = [
        {
            "example_id": 100 * splits.index(split) + i,
            "model_name": model,
            "split_name": split,
            "true_label": label,
            "probability": probability,
        }
        for (model, split), group_scores in scores.items()
        for i, (label, probability) in enumerate(group_scores)
    ]
    return rows + rows[:3]
