"""The 27 derived profile features, and the fitted maxima used to scale four of them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from cohortlens.functions.sql import clamp, double


@dataclass(frozen=True)
class CountMaxima:
    """Training-set maxima of the max-scaled count columns.

    They are fitted once and saved with the model. Computing them from the scoring batch would
    make a student's features depend on the other rows in that batch.
    """

    internships: float
    projects: float
    certifications: float
    work_experience_months: float

    @classmethod
    def from_mapping(cls, values: Mapping[str, float | None]) -> CountMaxima:
        """Load saved maxima, raising ``ValueError`` if any are missing."""
        missing = [name for name in MAX_SCALED_COLUMNS if values.get(name) is None]
        if missing:
            raise ValueError(f"Frozen maxima are missing for: {', '.join(missing)}.")
        return cls(*(float(values[name]) for name in MAX_SCALED_COLUMNS))


MAX_SCALED_COLUMNS = tuple(field.name for field in fields(CountMaxima))


def derived_feature_exprs(maxima: CountMaxima) -> dict[str, str]:
    """Return the SQL expression for each derived feature, in the order the models expect."""
    mark_cols = "ssc_percentage, hsc_percentage, degree_percentage"
    academic = (
        "((ssc_percentage + hsc_percentage + degree_percentage + 10D * cgpa) / 4D)"
    )
    risk_adjusted = f"({academic} - 5D * backlogs)"
    soft_skills = "(20D * soft_skills_rating)"
    exposure = "(2D * internships + projects + certifications)"
    scaled_counts = [
        _scale_by_max(name, getattr(maxima, name)) for name in MAX_SCALED_COLUMNS
    ]
    portfolio = f"(25D * ({' + '.join(scaled_counts)}))"
    has_extracurriculars = "int(extracurricular_activities <=> 'Yes')"
    has_training = "int(placement_training <=> 'Yes')"
    interview = f"(0.4D * technical_skill_score + 0.3D * aptitude_test_score + 0.3D * {soft_skills})"
    backlog_score = clamp("(100D - 12.5D * backlogs)", 0, 100)
    return {
        "cgpa_percentage": "10D * cgpa",
        "overall_academic_score": academic,
        "academic_consistency": f"100D - (greatest({mark_cols}) - least({mark_cols}))",
        "academic_trend": "degree_percentage - ssc_percentage",
        "backlog_penalty": "5D * backlogs",
        "academic_risk_adjusted": risk_adjusted,
        "soft_skills_scaled": soft_skills,
        "total_skill_composite": f"(aptitude_test_score + technical_skill_score + {soft_skills}) / 3D",
        "technical_aptitude_ratio": (
            "try_divide(technical_skill_score, aptitude_test_score + 1e-5D)"
        ),
        "skill_gap_tech_soft": f"technical_skill_score - {soft_skills}",
        "skill_gap_apt_soft": f"aptitude_test_score - {soft_skills}",
        "work_experience_years": "work_experience_months / 12D",
        "experience_score": f"{exposure} + work_experience_months / 6D",
        "practical_exposure_score": exposure,
        "projects_per_internship": "try_divide(projects, internships + 1D)",
        "internships_normalized": scaled_counts[0],
        "projects_normalized": scaled_counts[1],
        "certifications_normalized": scaled_counts[2],
        "work_experience_normalized": scaled_counts[3],
        "portfolio_strength": portfolio,
        "attendance_risk": "if(attendance_percentage >= 75D, 0D, 75D - attendance_percentage)",
        "engagement_index": f"0.7D * attendance_percentage + 0.3D * {backlog_score}",
        "extracurricular_binary": has_extracurriculars,
        "placement_training_binary": has_training,
        "support_index": f"{has_extracurriculars} + {has_training}",
        "interview_readiness_score": interview,
        "placement_readiness_score": (
            f"0.35D * {interview} + 0.3D * {risk_adjusted} + 0.2D * {portfolio}"
            " + 0.15D * attendance_percentage"
        ),
    }


def _scale_by_max(column: str, maximum: float) -> str:
    return f"{column} / {double(maximum)}" if maximum else "0D"
