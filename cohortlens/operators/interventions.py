"""What-if analysis: adjust profiles, clamp the changes to the training ranges and rescore them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.fields import FIELDS
from cohortlens.functions.grades import to_percentage, predicted_status
from cohortlens.functions.sql import array, clamp, double, safe_divide, text
from cohortlens.models.bundles import ModelBundle
from cohortlens.models.preprocessor import FillStrategy
from cohortlens.models.scoring import score
from cohortlens.sources.tables import INTERVENTION_FIELDS

# Cohort segments that a scenario can target, with their SQL predicates.
SEGMENTS = {
    "all": "true",
    "untrained": "placement_training = 'No'",
    "trained": "placement_training = 'Yes'",
    "no_extracurriculars": "extracurricular_activities = 'No'",
}

# Output columns for each student that a scenario targets, followed by the aggregates over them.
TRANSITION_COLUMNS = {
    "probability_before": "before",
    "probability_after": "after",
    "status_before": predicted_status("before"),
    "status_after": predicted_status("after"),
    "newly_shortlistable": "before < 0.5D AND after >= 0.5D",
}
_COHORT_SIZE = "count(probability_before)"
_PLACED_BEFORE = "count_if(probability_before >= 0.5D)"
_PLACED_AFTER = "count_if(probability_after >= 0.5D)"
IMPACT_AGGREGATES = {
    "cohort_size": _COHORT_SIZE,
    "baseline_rate": safe_divide(f"100D * {_PLACED_BEFORE}", _COHORT_SIZE),
    "projected_rate": safe_divide(f"100D * {_PLACED_AFTER}", _COHORT_SIZE),
    "uplift": safe_divide(f"100D * ({_PLACED_AFTER} - {_PLACED_BEFORE})", _COHORT_SIZE),
    "newly_placed": "count_if(newly_shortlistable)",
    "mean_gain": safe_divide(
        "100D * sum(probability_after - probability_before)", _COHORT_SIZE
    ),
}


class RemediationRule(NamedTuple):
    """If ``field`` meets ``trigger``, add a numeric ``change`` to it or assign a string ``change``."""

    field: str
    trigger: str
    change: float | str
    priority: str


# Order matters: ``rule_no`` is the 1-based position in this tuple.
REMEDIATION_RULES = (
    RemediationRule("placement_training", "= 'No'", "Yes", "CRITICAL"),
    RemediationRule("aptitude_test_score", "< 78", 10, "HIGH"),
    RemediationRule("soft_skills_rating", "< 4.3D", 0.5, "HIGH"),
    RemediationRule("projects", "< 2", 1, "MEDIUM"),
    RemediationRule("certifications", "< 2", 1, "MEDIUM"),
    RemediationRule("cgpa", "< 7.5D", 0.5, "MEDIUM"),
    RemediationRule("internships", "< 1", 1, "MEDIUM"),
    RemediationRule("extracurricular_activities", "= 'No'", "Yes", "LOW"),
)


def apply_scenarios(
    students_df: DataFrame,
    scenarios_df: DataFrame,
    bundle: ModelBundle,
    fixed: str | None = None,
) -> DataFrame:
    """Return one row per scenario and targeted student, with ``before`` and ``after`` probabilities.

    ``fixed`` names an array column that lists the fields to leave unchanged in each row.
    """
    segments_expr = array(
        f"CASE WHEN {predicate} THEN '{name}' END"
        for name, predicate in SEGMENTS.items()
    )
    targeted_df = (
        score(students_df, bundle, FillStrategy.ZERO, "before")
        .selectExpr("*", f"explode({segments_expr}) AS target_segment")
        .join(scenarios_df, "target_segment")
    )
    update_conditions = {
        name: f"delta_{name} != 0 AND {_is_adjustable_sql(name, fixed)}"
        for name in INTERVENTION_FIELDS
    }
    updated_columns = {
        name: expr(
            f"if({update_conditions[name]}, {_clamped_increment_sql(name, f'delta_{name}')}, {name})"
        )
        for name in INTERVENTION_FIELDS
    }
    return score(
        targeted_df.withColumns(updated_columns), bundle, FillStrategy.ZERO, "after"
    )


def recommend_remediations(
    students_df: DataFrame,
    bundle: ModelBundle,
    passthrough_columns: Sequence[str] = ("student_id",),
    fixed: str | None = None,
) -> DataFrame:
    """Return one row per student and triggered rule with its uplift, or rule 0 if none is triggered.

    Fields listed in the array column ``fixed`` never trigger a rule.
    """
    numbered_rules = list(enumerate(REMEDIATION_RULES, start=1))
    triggered_rules_expr = array(
        f"CASE WHEN {rule.field} {rule.trigger} AND {_is_adjustable_sql(rule.field, fixed)} THEN {rule_no} END"
        for rule_no, rule in numbered_rules
    )
    candidates_df = score(students_df, bundle, FillStrategy.ZERO, "before").selectExpr(
        "*", f"explode_outer(array_compact({triggered_rules_expr})) AS rule_no"
    )
    updated_columns = {
        rule.field: expr(
            f"if(rule_no = {rule_no}, {_remediated_value_sql(rule)}, {rule.field})"
        )
        for rule_no, rule in numbered_rules
    }
    fields_expr = array(text(rule.field) for rule in REMEDIATION_RULES)
    priorities_expr = array(text(rule.priority) for rule in REMEDIATION_RULES)
    return score(
        candidates_df.withColumns(updated_columns), bundle, FillStrategy.ZERO, "after"
    ).selectExpr(
        *passthrough_columns,
        "coalesce(rule_no, 0) AS rule_no",
        f"get({fields_expr}, rule_no - 1) AS field_name",
        f"coalesce(get({priorities_expr}, rule_no - 1), 'OPTIMAL') AS priority",
        f"CASE WHEN rule_no IS NOT NULL THEN {to_percentage('after - before')} END AS uplift",
    )


def _is_adjustable_sql(field: str, fixed: str | None) -> str:
    return f"NOT array_contains({fixed}, '{field}')" if fixed else "true"


def _clamped_increment_sql(field: str, delta_expr: str) -> str:
    return clamp(f"({field} + {delta_expr})", *FIELDS[field].trained_range)


def _remediated_value_sql(rule: RemediationRule) -> str:
    if isinstance(rule.change, str):
        return text(rule.change)
    return _clamped_increment_sql(rule.field, double(rule.change))
