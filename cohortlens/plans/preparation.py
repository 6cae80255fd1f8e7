"""Preparation of model training data from raw student records."""

from __future__ import annotations

import logging
import re
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.features import CountMaxima, derived_feature_exprs
from cohortlens.functions.labels import IS_LABELLED, IS_UNLABELLED, LABEL_EXPR
from cohortlens.functions.sql import array
from cohortlens.learning.training_set import TrainingSet
from cohortlens.models.bundles import load_served_bundle
from cohortlens.models.classifiers import LOGISTIC
from cohortlens.models.preprocessor import (
    FillStrategy,
    Preprocessor,
    fit_maxima,
    fit_preprocessors,
)
from cohortlens.operators.balance import class_weights, synthesise_minority
from cohortlens.operators.frames import (
    aggregate,
    collect_summary,
    checkpoint_and_cleanup,
    checkpoint_dataframe,
    alias_expressions,
)
from cohortlens.operators.profiling import count_nulls_and_duplicates
from cohortlens.operators.sampling import draw_sample, stratified_split
from cohortlens.plans.exploration import unlabelled_statuses
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import Workspace
from cohortlens.sources.tables import (
    read_distinct_students,
    read_labelled_students,
    read_table,
)

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreparedData:
    """The saved train and test tables, with their class weights and fitted preprocessor."""

    train: DataFrame
    test: DataFrame
    class_weights: DataFrame
    preprocessor: Preprocessor

    @classmethod
    def build(cls, labelled: DataFrame, workspace: Workspace) -> PreparedData:
        """Split distinct labelled students, fit the preprocessor on train only, and save both."""
        split_df = checkpoint_and_cleanup(stratified_split(labelled))
        maxima = fit_maxima(split_df)
        train, test = (
            split_df.filter(f"split_name = '{name}'") for name in ("train", "test")
        )
        (preprocessor,) = fit_preprocessors(train, maxima)
        columns = (
            "student_id",
            "label",
            "fold_no",
            f"{_inputs_struct_sql(preprocessor)} AS inputs",
        )
        tables = workspace.save_all(
            train=train.selectExpr(*columns),
            test=test.selectExpr(*columns),
            class_weights=class_weights(train),
        )
        workspace.save_json("maxima", asdict(maxima))
        # Write the preprocessor last because it serves as the completion marker.
        workspace.save_json("preprocessor", preprocessor.to_json())
        return cls(*tables, preprocessor)

    @classmethod
    def load(cls, workspace: Workspace) -> PreparedData:
        """Load the tables and preprocessor saved by ``build``."""
        preprocessor = Preprocessor.from_json(workspace.load_json("preprocessor"))
        return cls(
            *map(workspace.load, ("train", "test", "class_weights")), preprocessor
        )

    @classmethod
    def obtain(
        cls, data_dir: str, workspace: Workspace, prepared_dir: str | None
    ) -> PreparedData:
        """Load from ``prepared_dir`` if given, otherwise build in the ``prepared`` subdirectory."""
        if prepared_dir:
            return cls.load(Workspace(workspace.spark, prepared_dir))
        return cls.build(
            read_labelled_students(workspace.spark, data_dir),
            workspace.within("prepared"),
        )

    def rows(self, split_name: str) -> DataFrame:
        """Return a split with ``inputs`` as an array, validating it against the preprocessor."""
        table = {"train": self.train, "test": self.test}[split_name]
        if table.schema["inputs"].dataType.names != _safe_column_names(
            self.preprocessor
        ):
            raise ValueError(
                f"The {split_name} table's inputs are not those of the preprocessor."
            )
        return table.selectExpr(
            "student_id",
            "label",
            f"'{split_name}' AS split_name",
            "fold_no",
            "array(inputs.*) AS inputs",
        )

    def all_rows(self) -> DataFrame:
        return self.rows("train").unionByName(self.rows("test"))

    def training_set(self) -> TrainingSet:
        """Return the train split, weighted by the saved class weights."""
        weights = collect_summary(
            self.class_weights.select("label", "class_weight"), "classes"
        )
        return TrainingSet(self.rows("train"), dict(weights))


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build leakage-free train and test tables of model inputs from raw student records.

    Writes the ``PreparedData`` outputs, plus ``null_counts``, ``unlabelled_students``,
    ``unlabelled_statuses`` and ``class_shares``.
    """
    students = read_table(spark, data_dir, "students")
    workspace = Workspace(spark, output_dir)
    prepared, _ = run_concurrently(
        spark,
        lambda: PreparedData.build(read_labelled_students(spark, data_dir), workspace),
        lambda: workspace.save_all(
            null_counts=count_nulls_and_duplicates(students, students.columns),
            unlabelled_students=students.filter(IS_UNLABELLED).distinct(),
            unlabelled_statuses=unlabelled_statuses(spark, data_dir),
        ),
    )
    prepared_df = prepared.all_rows().drop("fold_no")
    workspace.save("class_shares", _compute_class_proportions(prepared_df))
    return prepared_df


def derive_student_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    maxima_dir: str | None = None,
) -> DataFrame:
    """Fit the count maxima on the training set and compute the 27 derived features.

    Writes ``maxima`` and ``features``. For a later batch, pass the first run's output directory
    as ``maxima_dir`` to reuse its maxima; an error is raised if they are missing.
    """
    if maxima_dir:
        maxima = CountMaxima.from_mapping(
            Workspace(spark, maxima_dir).load_json("maxima")
        )
    else:
        maxima = fit_maxima(read_table(spark, data_dir, "students"))
    workspace = Workspace(spark, output_dir)
    workspace.save_json("maxima", asdict(maxima))
    students = read_distinct_students(spark, data_dir)
    features = students.selectExpr(
        "student_id", *alias_expressions(derived_feature_exprs(maxima))
    )
    return workspace.save("features", features)


def stratified_split_and_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled students to an exact 80/20 split, and training rows to five folds."""
    return stratified_split(_labels(spark, data_dir))


def class_shares_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class proportions in the train and test splits to verify stratification."""
    return _compute_class_proportions(stratified_split_and_folds(spark, data_dir))


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the imputation, scaling and one-hot encoding on all labelled students."""
    labelled = checkpoint_dataframe(read_labelled_students(spark, data_dir))
    (preprocessor,) = fit_preprocessors(labelled, fit_maxima(labelled))
    Workspace(spark, output_dir).save_json("preprocessor", preprocessor.to_json())
    return preprocessor.to_table(spark)


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's raw and scaled input vectors for the served models."""
    preprocessor = load_served_bundle(spark, data_dir, LOGISTIC).preprocessor
    return read_distinct_students(spark, data_dir).selectExpr(
        "student_id",
        f"{array(preprocessor.raw_values(FillStrategy.ZERO))} AS raw_values",
        f"{array(preprocessor.scaled_values(FillStrategy.ZERO))} AS inputs",
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the training set's class imbalance and compute balanced class weights."""
    return class_weights(_labels(spark, data_dir))


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class by interpolating between neighbouring students (SMOTE)."""
    preprocessor = load_served_bundle(spark, data_dir, LOGISTIC).preprocessor
    label_counts = aggregate(_labels(spark, data_dir), ["label"], n="count(*)")
    counts_before = dict(collect_summary(label_counts, "classes"))
    can_oversample = len(counts_before) == 2 and min(counts_before.values()) > 1
    counts_after = (
        dict.fromkeys(counts_before, max(counts_before.values()))
        if can_oversample
        else counts_before
    )
    _logger.info(
        "Students per label: %s before oversampling, %s after.",
        counts_before,
        counts_after,
    )
    return synthesise_minority(
        preprocessor.transform(read_labelled_students(spark, data_dir)), counts_before
    )


def background_sample(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Draw a deterministic sample of labelled students as background data for explanations."""
    return draw_sample(read_distinct_students(spark, data_dir, where=IS_LABELLED), size)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = read_table(spark, data_dir, "students").filter(IS_LABELLED)
    return labelled.selectExpr("student_id", f"{LABEL_EXPR} AS label").distinct()


def _compute_class_proportions(df: DataFrame) -> DataFrame:
    counts = aggregate(df, ["split_name", "label"], n="count(*)")
    return counts.selectExpr(
        "*", "100D * n / sum(n) OVER (PARTITION BY split_name) AS pct"
    )


def _safe_column_names(preprocessor: Preprocessor) -> list[str]:
    """Sanitise input names for Parquet; the index prefix stops ``Yes`` and ``yes`` colliding."""
    sanitised = (
        re.sub(r"\W", "_", name, flags=re.ASCII) for name in preprocessor.names
    )
    return [f"x{index}_{name}" for index, name in enumerate(sanitised)]


def _inputs_struct_sql(preprocessor: Preprocessor) -> str:
    input_exprs = dict(
        zip(
            _safe_column_names(preprocessor),
            preprocessor.scaled_values(FillStrategy.STORED),
        )
    )
    return f"struct({', '.join(alias_expressions(input_exprs))})"
