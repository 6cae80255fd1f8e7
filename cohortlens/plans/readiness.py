"""Readiness reports for placement officers: KPIs, rosters and outreach lists.

``model`` is the name or family of a served model. ``filters`` restrict the cohort by department,
gender, placement_training, extracurricular_activities or cgpa_band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cohortlens.fields import PROFILE_COLUMNS
from cohortlens.functions.grades import cgpa_report_band, to_permille, risk_tier
from cohortlens.functions.labels import IS_PLACED, IS_UNLABELLED
from cohortlens.functions.sql import double
from cohortlens.models.bundles import load_served_bundle
from cohortlens.models.classifiers import FOREST, LOGISTIC
from cohortlens.models.preprocessor import FillStrategy
from cohortlens.models.scoring import score
from cohortlens.operators import thresholds
from cohortlens.operators.cohorts import (
    ALL,
    COMPETENCY_SCALE_FACTORS,
    CRITICAL_RISK_THRESHOLD_TENTHS,
    FILTERS,
    Filters,
    competency_score,
    filter_cohort,
    with_readiness_columns,
)
from cohortlens.operators.contributions import input_means, with_linear_contributions
from cohortlens.operators.frames import (
    aggregate,
    broadcast_if_small,
    checkpoint_dataframe,
    alias_expressions,
)
from cohortlens.operators.ordering import rank_within_groups
from cohortlens.session import run_concurrently
from cohortlens.sources.csv_files import write_csv
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import (
    read_distinct_students,
    read_labelled_students,
    read_table,
)

TOP_LIKELIHOODS = 30
HISTOGRAM_BINS = 30
TEMPLATE_ROWS = 20

ROSTER_FIELDS = (
    "cgpa",
    "ssc_percentage",
    "hsc_percentage",
    "aptitude_test_score",
    "soft_skills_rating",
    "internships",
    "projects",
    "certifications",
    "placement_training",
)

_COHORT_AGGREGATES = {
    "cohort_size": "count(*)",
    "placed_count": "count_if(probability >= 0.5D)",
    "critical_count": f"count_if(tenths < {CRITICAL_RISK_THRESHOLD_TENTHS})",
    "total_tenths": "sum(tenths)",
}
_ROLLUP_AGGREGATES = {name: f"sum({name})" for name in _COHORT_AGGREGATES}
_PLACEMENT_RATE = "100D * placed_count / cohort_size AS placement_rate"
_MEAN_LIKELIHOOD = "total_tenths / (10 * cohort_size) AS mean_likelihood"


def campus_kpis(
    spark: SparkSession, data_dir: str, model: str = FOREST, filters: Filters = None
) -> DataFrame:
    """Compute cohort size, projected placements, critical cases and mean likelihood per campus."""
    scored = _score_students(spark, data_dir, model, filters)
    # Pre-aggregate by likelihood so each campus has at most 1001 rows, regardless of its size.
    buckets = aggregate(scored, ["campus_id", "tenths"], **_COHORT_AGGREGATES)
    bucket_expr = (
        f"struct(tenths, int(least(cohort_size, {TOP_LIKELIHOODS})) AS copies)"
    )
    top_buckets_expr = (
        f"slice(sort_array(collect_list({bucket_expr}), false), 1, {TOP_LIKELIHOODS})"
    )
    likelihoods_expr = "flatten(transform(highest, each -> array_repeat(each.tenths / 10, each.copies)))"
    return aggregate(
        buckets, ["campus_id"], **_ROLLUP_AGGREGATES, highest=top_buckets_expr
    ).selectExpr(
        "campus_id",
        "cohort_size",
        "placed_count",
        _PLACEMENT_RATE,
        "critical_count",
        "100D * critical_count / cohort_size AS critical_pct",
        _MEAN_LIKELIHOOD,
        f"reverse(slice({likelihoods_expr}, 1, {TOP_LIKELIHOODS})) AS top_likelihoods",
    )


def filtered_cohort_kpis(
    spark: SparkSession, data_dir: str, model: str = FOREST
) -> DataFrame:
    """Precompute the KPIs for every combination of the five cohort filters."""
    dimension_exprs = {
        name: f"nullif({expr}, '{ALL}')" for name, expr in FILTERS.items()
    }
    scored = _score_students(spark, data_dir, model).selectExpr(
        *alias_expressions(dimension_exprs), "probability", "tenths"
    )
    # Pre-aggregate to the finest grain because the cube expands each input row 32 times.
    pre_aggregated = aggregate(scored, list(FILTERS), **_COHORT_AGGREGATES)
    is_selectable = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in FILTERS
    )
    agg_exprs = alias_expressions(_ROLLUP_AGGREGATES | {"is_choice": is_selectable})
    return (
        pre_aggregated.cube(*FILTERS)
        .agg(*map(F.expr, agg_exprs))
        .filter("is_choice")
        .selectExpr(
            *(f"coalesce({name}, '{ALL}') AS {name}" for name in FILTERS),
            "cohort_size",
            "placed_count",
            "critical_count",
            _PLACEMENT_RATE,
            _MEAN_LIKELIHOOD,
        )
    )


def readiness_by_cgpa_band(
    spark: SparkSession, data_dir: str, model: str = FOREST, filters: Filters = None
) -> DataFrame:
    """Aggregate projected readiness by campus and CGPA band."""
    scored = _score_students(
        spark, data_dir, model, filters, where="cgpa >= 0 AND cgpa <= 10"
    )
    return aggregate(
        scored.selectExpr("*", f"{cgpa_report_band('cgpa')} AS band_no"),
        ["campus_id", "band_no"],
        student_count="count(*)",
        placement_rate="100D * count_if(tenths >= 500) / count(*)",
        mean_likelihood="sum(tenths) / (10 * count(*))",
    )


def risk_tier_histogram(
    spark: SparkSession, data_dir: str, model: str = FOREST, filters: Filters = None
) -> DataFrame:
    """Count students by risk tier across 30 equal-width likelihood bins."""
    binned = _score_students(spark, data_dir, model, filters).selectExpr(
        f"{risk_tier('probability')} AS risk_tier",
        f"int(least(tenths * {HISTOGRAM_BINS} div 1000, {HISTOGRAM_BINS - 1})) AS bin_no",
    )
    bin_counts = aggregate(binned, ["risk_tier", "bin_no"], student_count="count(*)")
    totals = aggregate(
        bin_counts, [], everyone="sum(student_count)", bins="collect_list(struct(*))"
    )
    tier_bins_expr = "filter(bins, bin -> bin.risk_tier = risk_tier).student_count"
    tier_count_expr = f"aggregate({tier_bins_expr}, 0L, (total, n) -> total + n)"
    return totals.selectExpr("*", "inline(bins)").selectExpr(
        *bin_counts.columns,
        f"{tier_count_expr} AS tier_count",
        f"100D * {tier_count_expr} / everyone AS tier_pct",
    )


def export_cohort_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = FOREST,
    filters: Filters = None,
    student_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Export each campus's readiness roster, ranked by descending placement probability.

    ``filters`` and ``student_ids`` are applied before scoring. Writes two CSV outputs: ``rosters``,
    partitioned by campus with files in rank order, and the input ``template``.
    """
    students = filter_cohort(
        read_distinct_students(spark, data_dir, "campus_id"), filters, student_ids
    )
    scored = with_readiness_columns(
        score(students, load_served_bundle(spark, data_dir, model), FillStrategy.ZERO)
    )
    report_columns = (*ROSTER_FIELDS, "placement_prob", "risk_tier", "predicted_status")
    # Ranking samples its input before the shuffle, so checkpoint to avoid scoring twice.
    checkpointed = checkpoint_dataframe(
        scored.select("student_id", "campus_id", *report_columns)
    )
    order_by = [desc("placement_prob"), "student_id"]
    ranked = rank_within_groups(checkpointed, ["campus_id"], order_by, "roster_rank")
    workspace = Workspace(spark, output_dir)
    roster = checkpoint_dataframe(
        ranked.select("student_id", "campus_id", "roster_rank", *report_columns)
    )
    sort_keys = ("campus_id", "roster_rank")
    sorted_roster = roster.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            sorted_roster, workspace / "rosters", partition_by=["campus_id"]
        ),
        lambda: write_csv(input_template(spark, data_dir), workspace / "template"),
    )
    return roster


def input_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upload template with the expected columns and the first 20 students as examples."""
    students = read_distinct_students(spark, data_dir, "placement_status")
    examples = students.orderBy("student_id").limit(TEMPLATE_ROWS)
    return examples.select("student_id", *PROFILE_COLUMNS, "placement_status")


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's competency scores (0-100) with the mean of their placed peers.

    Peers come from the student's campus, falling back to all campuses if it has no placed students.
    """
    raw_students = read_table(spark, data_dir, "students")
    columns = ("student_id", "campus_id", *COMPETENCY_SCALE_FACTORS)
    partial_aggs = {
        f"{agg_func}_{name}": f"{agg_func}({name})"
        for name in COMPETENCY_SCALE_FACTORS
        for agg_func in ("sum", "count")
    }
    placed = raw_students.filter(IS_PLACED).select(*columns).distinct()
    campus_stats = broadcast_if_small(
        aggregate(placed, ["campus_id"], **partial_aggs, peers="count(*)")
    )
    mean_exprs = {
        name: f"try_divide(sum(sum_{name}), sum(count_{name}))"
        for name in COMPETENCY_SCALE_FACTORS
    }
    global_means = aggregate(campus_stats, [], **mean_exprs).first()

    peer_mean_exprs = {
        f"peer_{name}": f"if(peers > 0, try_divide(sum_{name}, count_{name}), {double(mean or 0)})"
        for name, mean in global_means.asDict().items()
    }
    stack_args = ", ".join(
        f"'{name}', {competency_score(name, name)}, {competency_score(name, f'peer_{name}')}"
        for name in COMPETENCY_SCALE_FACTORS
    )
    students = (
        raw_students.select(*columns).distinct().join(campus_stats, "campus_id", "left")
    )
    return students.selectExpr("*", *alias_expressions(peer_mean_exprs)).selectExpr(
        "student_id",
        f"stack({len(COMPETENCY_SCALE_FACTORS)}, {stack_args}) AS (field_name, student_score, peer_score)",
        "if(peers > 0, 'campus', 'all') AS peer_scope",
    )


def at_risk_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unlabelled at-risk students per campus, with each one's lowest-contributing feature.

    Uses the logistic model with the threshold that minimises cost on the labelled students.
    """
    bundle = load_served_bundle(spark, data_dir, LOGISTIC)
    preprocessor = bundle.preprocessor
    labelled = read_labelled_students(spark, data_dir)
    threshold_costs = thresholds.sweep(score(labelled, bundle, FillStrategy.STORED), [])
    min_cost_row, means = run_concurrently(
        spark,
        threshold_costs.orderBy("cost", "cut_no").first,
        lambda: input_means(preprocessor.transform(labelled)),
    )
    unlabelled = read_distinct_students(
        spark, data_dir, "campus_id", where=IS_UNLABELLED if means else "false"
    )
    explained = with_linear_contributions(
        score(unlabelled, bundle, FillStrategy.STORED), bundle, means
    )
    argmin_expr = "int(array_position(contributions, array_min(contributions))) - 1"
    candidates = checkpoint_dataframe(
        explained.selectExpr(
            "student_id",
            "campus_id",
            "probability",
            f"{double(min_cost_row.threshold)} AS threshold",
            f"{preprocessor.name_at(argmin_expr)} AS main_obstacle",
            "array_min(contributions) AS obstacle_contribution",
        )
    )
    at_risk = candidates.filter("probability < threshold")
    ranked = rank_within_groups(
        at_risk, ["campus_id"], ["probability", "student_id"], "outreach_rank"
    )
    return ranked.select(
        "student_id", "campus_id", "outreach_rank", *candidates.columns[2:]
    )


def _score_students(
    spark: SparkSession,
    data_dir: str,
    model: str,
    filters: Filters = None,
    where: str = "true",
) -> DataFrame:
    """Score distinct students, adding ``probability`` and its per-mille value, ``tenths``."""
    students = filter_cohort(
        read_distinct_students(spark, data_dir, "campus_id", where=where), filters
    )
    scored = score(
        students, load_served_bundle(spark, data_dir, model), FillStrategy.ZERO
    )
    return scored.selectExpr("*", f"{to_permille('probability')} AS tenths")
