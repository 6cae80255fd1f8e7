"""What-if analysis of how interventions and per-student remediations affect placement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cohortlens.functions.grades import RISK_TIERS, to_percentage, risk_tier
from cohortlens.functions.sql import array, text
from cohortlens.models.bundles import load_served_bundle
from cohortlens.models.classifiers import FOREST
from cohortlens.operators.cohorts import Filters, filter_cohort
from cohortlens.operators.frames import aggregate, alias_expressions
from cohortlens.operators.interventions import (
    IMPACT_AGGREGATES,
    TRANSITION_COLUMNS,
    apply_scenarios,
    recommend_remediations,
)
from cohortlens.operators.ordering import top_n_per_group
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_distinct_students, read_lookup, read_table


def intervention_transitions(
    spark: SparkSession, data_dir: str, model: str = FOREST, filters: Filters = None
) -> DataFrame:
    """Return each targeted student's probability and status before and after each intervention."""
    scenario_results = apply_scenarios(
        filter_cohort(read_distinct_students(spark, data_dir), filters),
        read_lookup(spark, data_dir, "policy_scenarios"),
        load_served_bundle(spark, data_dir, model),
    )
    return scenario_results.selectExpr(
        "scenario_name",
        "student_id",
        *alias_expressions(TRANSITION_COLUMNS),
        "placement_training",
        "extracurricular_activities",
    )


def intervention_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
    filters: Filters = None,
) -> DataFrame:
    """Estimate each intervention's effect on its cohort's projected placement rate.

    Writes the underlying per-student ``transitions``.
    """
    transitions = intervention_transitions(spark, data_dir, model, filters)
    saved_transitions = Workspace(spark, output_dir).save("transitions", transitions)
    scenarios = read_table(spark, data_dir, "policy_scenarios").select("scenario_name")
    totals = aggregate(saved_transitions, scenarios.columns, **IMPACT_AGGREGATES)
    return scenarios.join(totals, scenarios.columns, "left").fillna(0)


def intervention_top_gainers(
    spark: SparkSession,
    data_dir: str,
    model: str = FOREST,
    filters: Filters = None,
    count: int = 50,
) -> DataFrame:
    """Return the top ``count`` students by probability gain for each intervention."""
    gains = intervention_transitions(spark, data_dir, model, filters).selectExpr(
        "scenario_name",
        "student_id",
        f"{to_percentage('probability_before')} AS baseline_prob",
        f"{to_percentage('probability_after')} AS projected_prob",
        f"{to_percentage('probability_after - probability_before')} AS prob_gain",
        "newly_shortlistable",
        "placement_training",
        "extracurricular_activities",
    )
    order_by = [desc("prob_gain"), "student_id"]
    top_gainers = top_n_per_group(
        gains, ["scenario_name"], order_by, count, "gain_rank"
    )
    return top_gainers.select("scenario_name", "gain_rank", *gains.columns[1:])


def intervention_tier_migration(
    spark: SparkSession, data_dir: str, model: str = FOREST, filters: Filters = None
) -> DataFrame:
    """Count projected student transitions between risk tiers under each intervention."""
    tier_transitions = intervention_transitions(
        spark, data_dir, model, filters
    ).selectExpr(
        "scenario_name",
        f"{risk_tier('probability_before')} AS tier_before",
        f"{risk_tier('probability_after')} AS tier_after",
    )
    tiers_expr = array(map(text, RISK_TIERS))
    all_tier_pairs = (
        read_table(spark, data_dir, "policy_scenarios")
        .selectExpr("scenario_name", f"explode({tiers_expr}) AS tier_before")
        .selectExpr("*", f"explode({tiers_expr}) AS tier_after")
    )
    counts = aggregate(
        tier_transitions, tier_transitions.columns, student_count="count(*)"
    )
    return (
        all_tier_pairs.join(counts, tier_transitions.columns, "left")
        .fillna({"student_count": 0})
        .selectExpr(
            "*",
            "sum(student_count) OVER (PARTITION BY scenario_name, tier_before) AS before_total",
            "sum(student_count) OVER (PARTITION BY scenario_name, tier_after) AS after_total",
        )
    )


def remediation_plan(
    spark: SparkSession,
    data_dir: str,
    model: str = FOREST,
    student_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend remediation actions based on each student's profile, with their projected gains."""
    students = filter_cohort(
        read_distinct_students(spark, data_dir), student_ids=student_ids
    )
    return recommend_remediations(students, load_served_bundle(spark, data_dir, model))
