"""Readiness reports, intervention simulations and recommendations for uploaded cohort files.

Every job parses each file once and records the unusable files in ``unscored_files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.grades import (
    RISK_TIER_EDGES,
    RISK_TIERS,
    bucketize,
    cgpa_report_band,
    to_permille,
)
from cohortlens.functions.labels import IS_PLACED
from cohortlens.functions.sql import array, double, text
from cohortlens.models.bundles import load_served_bundle
from cohortlens.models.classifiers import FOREST
from cohortlens.models.preprocessor import FillStrategy
from cohortlens.models.scoring import score
from cohortlens.operators import interventions
from cohortlens.operators.cohorts import (
    COMPETENCY_SCALE_FACTORS,
    CRITICAL_RISK_THRESHOLD_TENTHS,
    Filters,
    competency_score,
    filter_cohort,
)
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    collect_summary,
    checkpoint_dataframe,
    alias_expressions,
)
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import read_distinct_students, read_lookup
from cohortlens.sources.uploads import extract_upload_records, load_usable_uploads


def report_uploaded_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
    filters: Filters = None,
) -> DataFrame:
    """Compute summary metrics and risk tier counts per upload, overall (band 0) and by CGPA band."""
    bundle = load_served_bundle(spark, data_dir, model)
    uploads_df = load_usable_uploads(data_dir, Workspace(spark, output_dir))
    bands_sql = (
        f"if(cgpa BETWEEN 0 AND 10, array(0, {cgpa_report_band('cgpa')}), array(0))"
    )
    scored_df = score(
        filter_cohort(extract_upload_records(uploads_df), filters),
        bundle,
        FillStrategy.ZERO,
    ).selectExpr(
        "upload_id",
        "campus_id",
        "probability",
        f"{to_permille('probability')} AS tenths",
        f"{bucketize('probability', RISK_TIER_EDGES)} AS tier_no",
        f"explode({bands_sql}) AS band_no",
    )
    # Unscored placeholder rows affect no metric, but ensure that a file with no records gets band 0.
    placeholder_df = uploads_df.selectExpr("upload_id", "campus_id", "0 AS band_no")
    return aggregate(
        scored_df.unionByName(placeholder_df, allowMissingColumns=True),
        ["upload_id", "band_no", "campus_id"],
        cohort_size="count(probability)",
        high_risk="count_if(tier_no = 0)",
        moderate_risk="count_if(tier_no = 1)",
        interview_ready="count_if(tier_no = 2)",
        critical_count=f"count_if(tenths < {CRITICAL_RISK_THRESHOLD_TENTHS})",
        placement_rate="100 * avg(double(if(band_no = 0, probability >= 0.5D, tenths >= 500)))",
        mean_likelihood="avg(tenths) / 10",
    )


def simulate_uploaded_cohorts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
) -> DataFrame:
    """Apply every policy scenario to each upload and report the change in placement rate and tiers.

    Fields with no column in a file are left unchanged. Writes per-record results to ``transitions``.
    """
    bundle = load_served_bundle(spark, data_dir, model)
    workspace = Workspace(spark, output_dir)
    uploads_df = load_usable_uploads(data_dir, workspace)
    scenarios_df = read_lookup(spark, data_dir, "policy_scenarios")
    records_df = extract_upload_records(uploads_df, with_defaulted=True)
    simulated_df = interventions.apply_scenarios(
        records_df, scenarios_df, bundle, fixed="defaulted_fields"
    )
    keys = ["upload_id", "scenario_name"]
    transitions_df = workspace.save(
        "transitions",
        simulated_df.selectExpr(
            *keys,
            "row_no",
            "student_id",
            *alias_expressions(interventions.TRANSITION_COLUMNS),
        ),
    )
    scenario_names_sql = array(
        text(name)
        for (name,) in collect_summary(scenarios_df.select(keys[1]), "scenarios")
    )
    placeholder_df = uploads_df.selectExpr(
        "upload_id", f"explode({scenario_names_sql}) AS scenario_name"
    )
    tier_aggregates = {
        f"tiers_{phase}": array(
            f"count_if({bucketize(f'probability_{phase}', RISK_TIER_EDGES)} = {tier_no})"
            for tier_no in range(len(RISK_TIERS))
        )
        for phase in ("before", "after")
    }
    combined_df = transitions_df.unionByName(placeholder_df, allowMissingColumns=True)
    return aggregate(
        combined_df, keys, **interventions.IMPACT_AGGREGATES, **tier_aggregates
    )


def advise_uploaded_students(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
) -> DataFrame:
    """Recommend remediations for each uploaded record, with their uplift and a peer benchmark.

    Peers are the placed records in the same file, falling back to placed students of all campuses.
    """
    bundle = load_served_bundle(spark, data_dir, model)
    uploads_df = load_usable_uploads(data_dir, Workspace(spark, output_dir))
    records_df = checkpoint_dataframe(
        extract_upload_records(uploads_df, with_defaulted=True)
    )
    benchmark_fields = [
        rule.field
        for rule in interventions.REMEDIATION_RULES
        if rule.field in COMPETENCY_SCALE_FACTORS
    ]
    means_sql = array(f"avg({name})" for name in benchmark_fields)
    upload_means_df = broadcast_if_small(
        aggregate(records_df.filter(IS_PLACED), ["upload_id"], means=means_sql)
    )
    (global_means,) = (
        read_distinct_students(spark, data_dir, where=IS_PLACED)
        .selectExpr(means_sql)
        .first()
    )
    benchmarked_df = records_df.join(upload_means_df, "upload_id", "left").selectExpr(
        "*",
        f"{array(benchmark_fields)} AS student_values",
        f"coalesce(means, {array(double(mean or 0) for mean in global_means)}) AS peer_values",
    )
    passthrough_columns = (
        "upload_id",
        "row_no",
        "student_id",
        "means",
        "student_values",
        "peer_values",
    )

    def competency_score_sql(array_column: str) -> str:
        cases = (
            f"WHEN '{name}' THEN {competency_score(name, f'{array_column}[{index}]')}"
            for index, name in enumerate(benchmark_fields)
        )
        return f"CASE field_name {' '.join(cases)} END"

    recommendations_df = interventions.recommend_remediations(
        benchmarked_df, bundle, passthrough_columns, "defaulted_fields"
    )
    return recommendations_df.selectExpr(
        "upload_id",
        "row_no",
        "rule_no",
        "student_id",
        "field_name",
        "priority",
        "uplift",
        "if(means IS NULL, 'students', 'upload') AS peer_scope",
        f"{competency_score_sql('student_values')} AS student_score",
        f"{competency_score_sql('peer_values')} AS peer_score",
    )
