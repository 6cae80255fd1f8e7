"""Write model bundles to the three tables that served models are loaded from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import SparkSession

from cohortlens.models.bundles import BASELINE_COLUMNS, ModelBundle
from cohortlens.models.classifiers import LOGISTIC
from cohortlens.models.scoring import get_shared_preprocessor
from cohortlens.operators.frames import create_small_dataframe
from cohortlens.sources.storage import Location
from cohortlens.sources.tables import SCHEMAS


def write_model_tables(
    spark: SparkSession, bundles: Sequence[ModelBundle], data_dir: str
) -> None:
    """Write one logistic model and any tree models, with their baselines, as new tables."""
    (logistic,) = (
        bundle.model for bundle in bundles if bundle.model.family == LOGISTIC
    )
    input_rows = []
    for index, feature in enumerate(get_shared_preprocessor(bundles).inputs):
        source = (feature.source_field, feature.category or "")
        fitted_params = (
            feature.fill_value,
            feature.center,
            feature.spread,
            logistic.coefficients[index],
        )
        input_rows.append((feature.input_name, index, *source, *fitted_params))
    tree_rows = [
        (bundle.name, bundle.model.trees.to_nodes(root, bundle.preprocessor.names))
        for bundle in bundles
        if bundle.model is not logistic
        for root in bundle.model.trees.roots
    ]
    # Write ``model_bundles`` last so that readers never see a model without its inputs and trees.
    rows_by_table = {
        "model_inputs": input_rows,
        "model_trees": [
            (tree_id, *row) for tree_id, row in enumerate(tree_rows, start=1)
        ],
        "model_bundles": list(map(_build_header_row, bundles)),
    }
    targets = {
        name: Location(spark, data_dir) / f"{name}.parquet" for name in rows_by_table
    }
    if any(target.exists() for target in targets.values()):
        raise FileExistsError(f"{data_dir} already has served models.")
    for name, rows in rows_by_table.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            targets[name].path
        )


def _build_header_row(bundle: ModelBundle) -> tuple:
    return (
        bundle.name,
        bundle.model.family,
        bundle.version,
        bundle.trained_at,
        bundle.model.intercept,
        bundle.threshold,
        *astuple(bundle.preprocessor.maxima),
        *(bundle.baseline[name] for name in BASELINE_COLUMNS),
    )
