"""Shuffle-free model scoring for batch and streaming DataFrames.

Features are computed in the JVM, as is the score of a single logistic model. Tree ensembles have
thousands of branches, too many for code generation, so they are scored per Arrow batch instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortlens.functions.sql import array, double, sigmoid, text
from cohortlens.models.bundles import ModelBundle, BundleError
from cohortlens.models.classifiers import Classifier, LogisticModel, node_count
from cohortlens.models.preprocessor import FillStrategy, Preprocessor
from cohortlens.models.trees import validate_node_count
from cohortlens.operators.tasks import with_computed_vector


def score(
    profiles_df: DataFrame,
    bundle: ModelBundle,
    fill_strategy: FillStrategy,
    output_col: str = "probability",
) -> DataFrame:
    """Add one model's placement probability as ``output_col``."""
    model = bundle.model
    feature_exprs = bundle.preprocessor.scaled_values(fill_strategy)
    if isinstance(model, LogisticModel):
        terms = (
            f"{double(weight)} * {expr}"
            for weight, expr in zip(model.coefficients, feature_exprs)
        )
        log_odds = " + ".join([double(model.intercept), *terms])
        return profiles_df.selectExpr("*", f"{sigmoid(log_odds)} AS {output_col}")
    scored_df = with_probabilities(
        profiles_df, [model], array(feature_exprs), "_scores"
    )
    return scored_df.selectExpr("*", f"_scores[0] AS {output_col}").drop("_scores")


def score_all_bundles(
    profiles_df: DataFrame, bundles: Sequence[ModelBundle], fill_strategy: FillStrategy
) -> DataFrame:
    """Return one row per profile and bundle, with ``model_name`` and ``probability``."""
    scored_df = with_bundle_scores(profiles_df, bundles, fill_strategy, "_scores")
    return _explode_scores(scored_df, [bundle.name for bundle in bundles], "model_name")


def score_inputs(
    df: DataFrame, models: Mapping[str, Classifier], model_col: str
) -> DataFrame:
    """Score ``inputs``, returning one row per row and model with ``model_col`` and ``probability``."""
    scored_df = with_probabilities(df, list(models.values()), "inputs", "_scores")
    return _explode_scores(scored_df, list(models), model_col).drop("inputs")


def with_bundle_scores(
    profiles_df: DataFrame,
    bundles: Sequence[ModelBundle],
    fill_strategy: FillStrategy,
    output_col: str,
) -> DataFrame:
    """Add the array column ``output_col`` with one probability per bundle."""
    features_expr, model_slices = build_combined_inputs(bundles, fill_strategy)

    def predict_batch(features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                model.probability(features[:, feature_slice])
                for model, feature_slice in model_slices
            ]
        )

    return with_computed_vector(profiles_df, output_col, predict_batch, features_expr)


def score_selected_bundle(
    profiles_df: DataFrame, bundles: Sequence[ModelBundle], model_col: str
) -> DataFrame:
    """Add ``probability``, scoring each row with the bundle named in ``model_col``."""
    features_expr, model_slices = build_combined_inputs(bundles, FillStrategy.STORED)

    def predict_batch(features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        if not positions.all():
            raise BundleError("A row asks for a model that has no bundle.")
        result = np.empty((len(features), 1))
        for position, (model, feature_slice) in enumerate(model_slices, start=1):
            result[positions == position, 0] = model.probability(
                features[positions == position, feature_slice]
            )
        return result

    position_expr = (
        f"array_position({array(text(bundle.name) for bundle in bundles)}, {model_col})"
    )
    scored_df = with_computed_vector(
        profiles_df, "_scores", predict_batch, features_expr, position_expr
    )
    return scored_df.selectExpr("*", "_scores[0] AS probability").drop("_scores")


def build_combined_inputs(
    bundles: Sequence[ModelBundle], fill_strategy: FillStrategy
) -> tuple[str, list[tuple[Classifier, slice]]]:
    """Return SQL for one array of all the bundles' features, and each model with its slice of it."""
    validate_node_count(sum(node_count(bundle.model) for bundle in bundles))
    feature_exprs, slices = [], {}
    for preprocessor in dict.fromkeys(bundle.preprocessor for bundle in bundles):
        slices[preprocessor] = slice(
            len(feature_exprs), len(feature_exprs) + len(preprocessor.inputs)
        )
        feature_exprs += preprocessor.scaled_values(fill_strategy)
    return array(feature_exprs), [
        (bundle.model, slices[bundle.preprocessor]) for bundle in bundles
    ]


def score_perturbations(
    df: DataFrame,
    bundles: Sequence[ModelBundle],
    perturbations: Mapping[str, Mapping[int, float]],
) -> DataFrame:
    """Score ``inputs`` under named perturbations, each mapping feature indices to override values.

    Returns one row per input row, ``model_name`` and perturbation (``probe``). ``original`` is the
    probability under the first perturbation.
    """
    models = [bundle.model for bundle in bundles]

    def predict_batch(features: np.ndarray) -> np.ndarray:
        predictions = []
        for overrides in perturbations.values():
            perturbed = features.copy()
            perturbed[:, list(overrides)] = list(overrides.values())
            predictions += [model.probability(perturbed) for model in models]
        return np.column_stack(predictions)

    scored_df = with_computed_vector(df, "scores", predict_batch, "inputs")
    return scored_df.selectExpr(
        "scores", "posexplode(scores) AS (number, probability)"
    ).selectExpr(
        f"{array(text(bundle.name) for bundle in bundles)}[number % {len(models)}] AS model_name",
        f"{array(map(text, perturbations))}[int(number div {len(models)})] AS probe",
        "probability",
        f"scores[number % {len(models)}] AS original",
    )


def with_probabilities(
    df: DataFrame, models: Sequence[Classifier], features_expr: str, output_col: str
) -> DataFrame:
    """Add the array ``output_col`` of each model's probability for the SQL array ``features_expr``."""

    def predict_batch(features: np.ndarray) -> np.ndarray:
        return np.column_stack([model.probability(features) for model in models])

    validate_node_count(sum(map(node_count, models)))
    return with_computed_vector(df, output_col, predict_batch, features_expr)


def get_shared_preprocessor(bundles: Sequence[ModelBundle]) -> Preprocessor:
    """Return the preprocessor shared by bundles that are scored together, or raise if they differ."""
    if len({bundle.preprocessor for bundle in bundles}) != 1:
        names = [bundle.name for bundle in bundles]
        raise BundleError(f"The bundles {names} do not share one list of inputs.")
    return bundles[0].preprocessor


def _explode_scores(
    scored_df: DataFrame, model_names: Sequence[str], model_col: str
) -> DataFrame:
    structs_expr = array(
        f"named_struct('{model_col}', {text(name)}, 'probability', _scores[{index}])"
        for index, name in enumerate(model_names)
    )
    return scored_df.selectExpr("*", f"inline({structs_expr})").drop("_scores")
