"""Student profile schema: fields, valid ranges, defaults and header aliases."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class NumericField:
    """A numeric profile field. Both ranges are inclusive."""

    name: str
    trained_range: tuple[int, int]
    request_range: tuple[int, int]
    default: float | None = None
    is_count: bool = False


@dataclass(frozen=True)
class CategoryField:
    """A categorical profile field and its allowed values."""

    name: str
    values: tuple[str, ...]
    default: str


# Each entry gives the training range, the valid range for requests, and the default used when
# the field is missing from a file or request.
NUMERIC_FIELDS = (
    NumericField("cgpa", (5, 10), (0, 10)),
    NumericField("ssc_percentage", (35, 100), (0, 100)),
    NumericField("hsc_percentage", (35, 100), (0, 100)),
    NumericField("degree_percentage", (35, 100), (0, 100), 68),
    NumericField("aptitude_test_score", (30, 100), (0, 100)),
    NumericField("technical_skill_score", (30, 100), (0, 100), 65),
    NumericField("soft_skills_rating", (1, 5), (0, 5)),
    NumericField("attendance_percentage", (50, 100), (0, 100), 80),
    NumericField("backlogs", (0, 8), (0, 20), 0, is_count=True),
    NumericField("internships", (0, 4), (0, 10), 0, is_count=True),
    NumericField("projects", (0, 8), (0, 20), 1, is_count=True),
    NumericField("certifications", (0, 10), (0, 20), 1, is_count=True),
    NumericField("work_experience_months", (0, 33), (0, 120), 0, is_count=True),
)
CATEGORY_FIELDS = (
    CategoryField("gender", ("Female", "Male"), "Male"),
    CategoryField("placement_training", ("No", "Yes"), "Yes"),
    CategoryField("extracurricular_activities", ("No", "Yes"), "Yes"),
    CategoryField("department", ("CE", "CS", "ChemE", "ECE", "EE", "IT", "ME"), "CS"),
)

FIELDS = {field.name: field for field in (*NUMERIC_FIELDS, *CATEGORY_FIELDS)}
NUMERIC_COLUMNS = tuple(field.name for field in NUMERIC_FIELDS)
CATEGORICAL_COLUMNS = tuple(field.name for field in CATEGORY_FIELDS)
PROFILE_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)

# Alternative headers used in campus files, keyed by canonical column name.
HEADER_ALIASES = {
    "student_id": ("StudentID",),
    "cgpa": ("CGPA",),
    "ssc_percentage": ("SSC_Marks", "ssc_marks"),
    "hsc_percentage": ("HSC_Marks", "hsc_marks"),
    "degree_percentage": ("DegreePercentage",),
    "aptitude_test_score": ("AptitudeTestScore",),
    "technical_skill_score": ("TechnicalSkillScore",),
    "soft_skills_rating": ("SoftSkillsRating",),
    "attendance_percentage": ("AttendancePercentage",),
    "backlogs": ("Backlogs",),
    "internships": ("Internships",),
    "projects": ("Projects",),
    "certifications": (
        "Certifications",
        "Workshops/Certifications",
        "workshops_certifications",
    ),
    "work_experience_months": ("WorkExperienceMonths",),
    "gender": ("Gender",),
    "placement_training": ("PlacementTraining",),
    "extracurricular_activities": ("ExtracurricularActivities",),
    "department": ("Department",),
    "placement_status": ("PlacementStatus",),
}
HEADER_TO_COLUMN = {
    header: column
    for column, aliases in HEADER_ALIASES.items()
    for header in (column, *aliases)
}

# The two confirmed outcomes; any other status leaves a student unlabelled.
PLACED = "Placed"
NOT_PLACED = "NotPlaced"

SEED = 42
