"""Feature preprocessing for profiles: derivation, imputation, scaling and encoding in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from enum import Enum

from pyspark.sql import DataFrame, Row, SparkSession

from cohortlens.fields import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from cohortlens.functions.features import (
    MAX_SCALED_COLUMNS,
    CountMaxima,
    derived_feature_exprs,
)
from cohortlens.functions.sql import array, double, text
from cohortlens.operators.frames import (
    aggregate,
    collect_summary,
    create_small_dataframe,
)
from cohortlens.operators.profiling import count_values, describe_value_counts
from cohortlens.session import run_concurrently

MAX_CARDINALITY = 10_000


class FillStrategy(Enum):
    """Null imputation strategy: the value fitted in training, or zero as in cohort reports."""

    STORED = "stored"
    ZERO = "zero"


@dataclass(frozen=True)
class ModelInput:
    """One feature of the input vector. If ``category`` is set, it is a one-hot indicator."""

    input_name: str
    source_field: str
    category: str | None
    fill_value: float
    center: float
    spread: float


@dataclass(frozen=True)
class Preprocessor:
    """Fitted parameters for transforming a profile into a model's feature vector."""

    maxima: CountMaxima
    inputs: tuple[ModelInput, ...]

    def __post_init__(self):
        numeric_exprs = _numeric_source_exprs(self.maxima)
        for feature in self.inputs:
            if feature.source_field not in (
                numeric_exprs if feature.category is None else CATEGORICAL_COLUMNS
            ):
                raise ValueError(
                    f"Input {feature.input_name} needs {feature.source_field}, which no profile supplies."
                )

    @property
    def names(self) -> list[str]:
        return [feature.input_name for feature in self.inputs]

    def name_at(self, index_expr: str) -> str:
        """Return SQL that looks up a feature name by its index."""
        return f"get({array(map(text, self.names))}, {index_expr})"

    def raw_values(self, fill_strategy: FillStrategy) -> list[str]:
        """Return SQL for each feature after imputation and before scaling."""
        numeric_exprs = _numeric_source_exprs(self.maxima)
        exprs = []
        for feature in self.inputs:
            if feature.category is None:
                source_expr = numeric_exprs[feature.source_field]
            else:
                source_expr = f"{feature.source_field} = {text(feature.category)}"
            fill_value = (
                feature.fill_value if fill_strategy is FillStrategy.STORED else 0
            )
            exprs.append(f"coalesce(double({source_expr}), {double(fill_value)})")
        return exprs

    def display_values(self) -> list[str]:
        """Return SQL for each feature's unimputed source value as a (number, category) struct."""
        numeric_exprs = _numeric_source_exprs(self.maxima)
        source_exprs = (
            (
                (numeric_exprs[feature.source_field], "NULL")
                if feature.category is None
                else ("NULL", feature.source_field)
            )
            for feature in self.inputs
        )
        return [
            f"struct(double({number_expr}) AS number, string({category_expr}) AS category)"
            for number_expr, category_expr in source_exprs
        ]

    def scaled_values(self, fill_strategy: FillStrategy) -> list[str]:
        """Return SQL for each feature after imputation and scaling."""
        return [
            (
                raw_expr
                if (feature.center, feature.spread) == (0, 1)
                else f"(({raw_expr} - {double(feature.center)}) / {double(feature.spread)})"
            )
            for feature, raw_expr in zip(self.inputs, self.raw_values(fill_strategy))
        ]

    def transform(
        self, profiles_df: DataFrame, fill_strategy: FillStrategy = FillStrategy.STORED
    ) -> DataFrame:
        """Add the feature vector as the array column ``inputs``."""
        return profiles_df.selectExpr(
            "*", f"{array(self.scaled_values(fill_strategy))} AS inputs"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters with one row per feature, in vector order."""
        return create_small_dataframe(
            spark,
            [
                (index, *asdict(feature).values())
                for index, feature in enumerate(self.inputs)
            ],
            "input_no int, input_name string, source_field string, category string, "
            "fill_value double, center double, spread double",
        )

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: Mapping) -> Preprocessor:
        maxima = CountMaxima.from_mapping(data.get("maxima") or {})
        return cls(maxima, tuple(ModelInput(**feature) for feature in data["inputs"]))


def fit_maxima(profiles_df: DataFrame) -> CountMaxima:
    """Compute each count column's maximum. All-null columns get 1, so they stay null when scaled."""
    max_exprs = {name: f"coalesce(max({name}), 1)" for name in MAX_SCALED_COLUMNS}
    return CountMaxima.from_mapping(
        aggregate(profiles_df, [], **max_exprs).first().asDict()
    )


def fit_preprocessors(
    profiles_df: DataFrame,
    maxima: CountMaxima,
    training_filters: Sequence[str] = ("true",),
) -> list[Preprocessor]:
    """Fit one preprocessor per SQL predicate in ``training_filters``, sharing scans of the data.

    Numeric columns are imputed with their exact median, then standardised. Categorical columns are
    imputed with their mode and one-hot encoded over the observed values.
    """
    numeric_exprs = _numeric_source_exprs(maxima)
    set_counts_expr = array(f"count_if({condition})" for condition in training_filters)

    def count_values_by_set(
        columns: Sequence[str] | Mapping[str, str], data_type: str
    ) -> DataFrame:
        counts_df = count_values(
            profiles_df, columns, data_type, per_set=set_counts_expr
        )
        exploded_df = counts_df.selectExpr(
            "field_name", "value", "posexplode(per_set) AS (set_no, n)"
        )
        return exploded_df.filter("n > 0")

    numeric_stats, category_rows = run_concurrently(
        profiles_df.sparkSession,
        lambda: collect_summary(
            describe_value_counts(
                count_values_by_set(numeric_exprs, "double"),
                ["set_no", "field_name"],
                parts=2,
            ),
            "inputs",
        ),
        lambda: collect_summary(
            count_values_by_set(CATEGORICAL_COLUMNS, "string").filter(
                "value IS NOT NULL"
            ),
            "category values",
            MAX_CARDINALITY * len(training_filters),
        ),
    )
    stats_by_key = {(row.set_no, row.field_name): row for row in numeric_stats}
    preprocessors = []
    for set_index in range(len(training_filters)):
        features = [
            _build_numeric_input(name, stats_by_key.get((set_index, name)))
            for name in numeric_exprs
        ]
        for name in CATEGORICAL_COLUMNS:
            value_counts = {
                row.value: row.n
                for row in category_rows
                if (row.set_no, row.field_name) == (set_index, name)
            }
            features += _build_one_hot_inputs(name, value_counts)
        preprocessors.append(Preprocessor(maxima, tuple(features)))
    return preprocessors


def _numeric_source_exprs(maxima: CountMaxima) -> dict[str, str]:
    return {name: name for name in NUMERIC_COLUMNS} | derived_feature_exprs(maxima)


def _build_numeric_input(name: str, stats: Row | None) -> ModelInput:
    if stats is None or stats.n == 0:
        return ModelInput(name, name, None, 0.0, 0.0, 1.0)
    median = stats.edges[1]
    # Derive the post-imputation mean and variance from the original moments to avoid another scan.
    row_count = stats.n + stats.null_count
    median_offset = median - stats.mean
    null_fraction = stats.null_count / row_count
    variance = (stats.squares + median_offset**2 * stats.n * null_fraction) / row_count
    imputed_mean = stats.mean + median_offset * null_fraction
    return ModelInput(
        name, name, None, median, imputed_mean, math.sqrt(variance) or 1.0
    )


def _build_one_hot_inputs(
    name: str, value_counts: Mapping[str, int]
) -> list[ModelInput]:
    categories = sorted(value_counts)
    mode = max(categories, key=value_counts.get, default=None)
    return [
        ModelInput(
            f"{name}_{category}", name, category, float(category == mode), 0.0, 1.0
        )
        for category in categories
    ]
