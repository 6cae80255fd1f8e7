"""Score validated requests and build the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.fields import PROFILE_COLUMNS
from cohortlens.functions.grades import risk_level
from cohortlens.models.bundles import ModelBundle
from cohortlens.models.scoring import score_selected_bundle


def score_requests(
    validated_df: DataFrame, bundles: Sequence[ModelBundle]
) -> DataFrame:
    """Score each accepted request with the model named in ``model_used``."""
    scored_df = score_selected_bundle(
        validated_df.filter("accepted"), bundles, "model_used"
    )
    return scored_df.selectExpr(
        "*",
        "int(probability > 0.5D) AS placement_status",
        "if(probability > 0.5D, 'Placed', 'Not Placed') AS placement_label",
        "bround(probability, 4) AS probability_placed",
        "bround(1 - probability, 4) AS probability_not_placed",
    ).selectExpr("*", f"{risk_level('probability_placed')} AS risk_level")


def build_prediction_log(predictions_df: DataFrame) -> DataFrame:
    """Select the prediction log columns: IDs, timestamp, model, completed profile and prediction."""
    return predictions_df.selectExpr(
        "request_id",
        "campus_id",
        "received_at AS logged_at",
        "model_used",
        *PROFILE_COLUMNS,
        "probability_placed",
        "placement_status",
    )
