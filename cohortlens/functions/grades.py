"""SQL expression builders for bins, bands and risk scales."""

from __future__ import annotations

from collections.abc import Sequence

from cohortlens.functions.sql import array, double, text

PROBABILITY_BIN_EDGES = tuple(step / 10 for step in range(1, 10))
NUM_DRIFT_BINS = len(PROBABILITY_BIN_EDGES) + 1
CGPA_BAND_EDGES = (7, 7.5, 8, 8.5)

# Three risk scales, each in ascending order of placement probability: tiers for cohort reports,
# levels for scoring responses, and four grades for individual scores.
RISK_TIERS = ("High Risk", "Moderate Risk", "Interview Ready")
RISK_TIER_EDGES = (0.5, 0.75)
RISK_LEVELS = (
    "High Risk of Non-Placement",
    "Moderate Probability of Placement (Medium Risk)",
    "High Probability of Placement (Low Risk)",
)
RISK_LEVEL_EDGES = (0.5, 0.8)
RISK_GRADES = ("high", "borderline", "moderate", "low")
RISK_GRADE_EDGES = (0.5, 0.7, 0.9)


def bucketize(
    value: str,
    edges: Sequence[float],
    labels: Sequence[str] | None = None,
    *,
    edge_goes_up: bool = True,
) -> str:
    """Bucket ``value`` by ``edges``, returning the bucket's label or zero-based index."""
    buckets = [text(label) for label in labels] if labels else range(len(edges) + 1)
    operator = "<" if edge_goes_up else "<="
    when_clauses = " ".join(
        f"WHEN {value} {operator} {double(edge)} THEN {bucket}"
        for edge, bucket in zip(edges, buckets)
    )
    return f"CASE {when_clauses} WHEN {value} IS NOT NULL THEN {buckets[-1]} END"


def drift_bin(probability: str) -> str:
    """Return the bin index i where i/10 <= p < (i+1)/10. The last bin includes 1."""
    return bucketize(probability, PROBABILITY_BIN_EDGES)


def reliability_bin(probability: str) -> str:
    """Return the bin index i where i/10 < p <= (i+1)/10. The first bin includes 0."""
    return bucketize(probability, PROBABILITY_BIN_EDGES, edge_goes_up=False)


def drift_histogram(bin_expr: str, row_count: str = "1L") -> str:
    """Build an aggregate expression for the array of row counts in the ten drift bins."""
    return array(
        f"sum(if({bin_expr} = {i}, {row_count}, 0L))" for i in range(NUM_DRIFT_BINS)
    )


def risk_tier(probability: str) -> str:
    """Map a probability to the risk tier used in cohort reports."""
    return bucketize(probability, RISK_TIER_EDGES, RISK_TIERS)


def risk_level(probability: str) -> str:
    """Map a probability to the risk level used in scoring responses."""
    return bucketize(probability, RISK_LEVEL_EDGES, RISK_LEVELS)


def risk_grade(probability: str) -> str:
    """Map a probability to one of the four risk grades used for individual scores."""
    return bucketize(probability, RISK_GRADE_EDGES, RISK_GRADES)


def predicted_status(probability: str) -> str:
    """Map a probability to the display label of the predicted outcome."""
    return bucketize(probability, (0.5,), ("Not Placed", "Placed"))


def to_permille(probability: str) -> str:
    """Convert a probability to integer permille, rounding half to even. These sum exactly."""
    return f"bigint(rint(100D * ({probability}) * 10D))"


def to_percentage(probability: str) -> str:
    """Convert a probability to a percentage with one decimal place, rounding half to even."""
    return f"({to_permille(probability)} / 10D)"


def cgpa_report_band(cgpa: str) -> str:
    """Map a CGPA to its reporting band, 1 to 5. Upper bounds are inclusive."""
    return f"(1 + {bucketize(cgpa, CGPA_BAND_EDGES, edge_goes_up=False)})"


def cgpa_filter_band(cgpa: str) -> str:
    """Map a CGPA to its cohort filter band: low, middle (7 to 8 inclusive) or high."""
    return (
        f"CASE WHEN {cgpa} < 7 THEN 'low' WHEN {cgpa} <= 8 THEN 'middle' "
        f"WHEN {cgpa} > 8 THEN 'high' END"
    )
