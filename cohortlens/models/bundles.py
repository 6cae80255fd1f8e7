"""Model bundles: a model and everything needed to score raw profiles, stored as tables or files."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortlens.fields import CATEGORICAL_COLUMNS
from cohortlens.functions.features import MAX_SCALED_COLUMNS, CountMaxima
from cohortlens.models import classifiers
from cohortlens.models.classifiers import BOOSTED, FOREST, LOGISTIC, Classifier
from cohortlens.models.preprocessor import ModelInput, Preprocessor
from cohortlens.models.trees import Trees
from cohortlens.operators.frames import create_small_dataframe
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import CommitLog, Location, Workspace
from cohortlens.sources.tables import read_model_table, read_table

MANIFEST_FILE = "manifest.json"
BUNDLE_FILES = ("model.npz", "preprocessor.json", "maxima.json", "baseline.json")

# Maps the baseline metrics stored in the ``model_bundles`` table to their column names.
BASELINE_COLUMNS = {
    "f1": "baseline_f1",
    "mean_probability": "baseline_mean",
    "std_probability": "baseline_std",
    "histogram": "baseline_histogram",
}


class BundleError(ValueError):
    """Raised when a bundle is unknown, incomplete or corrupt."""


@dataclass(frozen=True)
class ModelBundle:
    name: str
    version: str
    model: Classifier
    preprocessor: Preprocessor
    threshold: float = 0.5
    baseline: Mapping = field(default_factory=dict)
    trained_at: datetime = field(default_factory=partial(datetime.now, UTC))

    def __post_init__(self):
        classifiers.validate_input_width(self.model, len(self.preprocessor.inputs))


def new_version(family: str) -> str:
    """Return a version string made of the model family and the current UTC time."""
    return f"{family}-{datetime.now(UTC):%Y%m%d-%H%M%S}"


class ServingStore:
    """Stores served bundles in the ``served`` directory. Each is replaced in a single commit."""

    _NAMES = "served/_names"

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._root = workspace / "served"

    def exists(self) -> bool:
        return self._workspace.has(self._NAMES)

    def seeded_from(self, data_dir: str) -> ServingStore:
        """Seed a new store with the models in ``data_dir``. It exists only once seeding completes."""
        if not self.exists():
            bundles = load_served_bundles(self._root.spark, data_dir)
            for bundle in bundles:
                self.put(bundle)
            self._workspace.save_json(self._NAMES, [bundle.name for bundle in bundles])
        return self

    def put(self, bundle: ModelBundle) -> None:
        """Upsert the bundle by name, skipping the write if version and baseline are unchanged."""
        existing = (
            load_bundle(self._root, bundle.name)
            if bundle_exists(self._root, bundle.name)
            else None
        )
        if not existing or (existing.version, existing.baseline) != (
            bundle.version,
            bundle.baseline,
        ):
            save_bundle(bundle, self._root, overwrite=True)

    def load(self) -> list[ModelBundle]:
        """Load all bundles and verify their checksums."""
        names = self._workspace.load_json(self._NAMES)
        return run_concurrently(
            self._root.spark, *(partial(load_bundle, self._root, n) for n in names)
        )


def describe_served_models(
    spark: SparkSession, data_dir: str, reader: Callable[..., DataFrame] = read_table
) -> DataFrame:
    """Return ``describe_bundles`` metadata from the serving store, or else from ``model_bundles``."""
    store = ServingStore(Workspace(spark, data_dir))
    if store.exists():
        return describe_bundles(spark, store.load())
    return reader(spark, data_dir, "model_bundles")


def describe_bundles(spark: SparkSession, bundles: Sequence[ModelBundle]) -> DataFrame:
    """Return one row per bundle: name, family, version, training time, threshold and baseline."""
    rows = [
        (
            bundle.name,
            bundle.model.family,
            bundle.version,
            bundle.trained_at,
            bundle.threshold,
        )
        + tuple(map(bundle.baseline.get, BASELINE_COLUMNS))
        for bundle in bundles
    ]
    return create_small_dataframe(
        spark,
        rows,
        "model_name string, model_family string, model_version string, created_at timestamp, "
        "decision_threshold double, baseline_f1 double, baseline_mean double, baseline_std double, "
        "baseline_histogram array<bigint>",
    )


def load_served_bundles(
    spark: SparkSession,
    data_dir: str,
    models: Collection[str] | None = None,
    on_error: Callable[[str, ValueError], None] | None = None,
) -> list[ModelBundle]:
    """Load the served models, optionally filtered by name or family.

    Reads from the serving store in ``data_dir`` if there is one, otherwise from the model tables.
    If ``on_error`` is given, a model that fails to load from the tables is passed to it and skipped.
    """
    store = ServingStore(Workspace(spark, data_dir))
    if store.exists():
        candidates = [
            (bundle, {bundle.name, bundle.model.family}) for bundle in store.load()
        ]
        _validate_model_names(
            models, set().union(*(aliases for _, aliases in candidates))
        )
        return [
            bundle
            for bundle, aliases in candidates
            if models is None or aliases & set(models)
        ]
    tables = ["model_bundles", "model_inputs"]
    if models is None or set(models) != {LOGISTIC}:
        tables.append("model_trees")
    read_tasks = (partial(read_model_table, spark, data_dir, name) for name in tables)
    rows_by_table = dict(zip(tables, run_concurrently(spark, *read_tasks)))
    headers = sorted(rows_by_table["model_bundles"], key=lambda row: row["model_name"])
    valid_names = {
        row[column] for row in headers for column in ("model_name", "model_family")
    }
    _validate_model_names(models, valid_names)
    input_rows = sorted(rows_by_table["model_inputs"], key=lambda row: row["input_no"])
    tree_rows = sorted(
        rows_by_table.get("model_trees", ()), key=lambda row: row["tree_id"]
    )
    bundles = []
    for header in headers:
        if (
            models is None
            or header["model_name"] in models
            or header["model_family"] in models
        ):
            try:
                bundles.append(_build_bundle(header, input_rows, tree_rows))
            except ValueError as error:
                if on_error is None:
                    raise BundleError(
                        f"Cannot load {header['model_name']}: {error}"
                    ) from error
                on_error(header["model_name"], error)
    return bundles


def load_served_bundle(spark: SparkSession, data_dir: str, model: str) -> ModelBundle:
    """Load the served model with this name or family, raising if the match is ambiguous."""
    bundles = load_served_bundles(spark, data_dir, [model])
    if len(bundles) > 1:
        raise BundleError(
            f"Several models are {model}; name one of {[b.name for b in bundles]}."
        )
    return bundles[0]


def save_bundle(bundle: ModelBundle, root: Location, overwrite: bool = False) -> None:
    """Write the bundle to a self-contained directory under ``root``, with a checksum manifest.

    With ``overwrite``, it supersedes an existing bundle of that name, whose files are retained.
    """
    commit_log = CommitLog(root / bundle.name)
    if commit_log.commits and not overwrite:
        raise FileExistsError(
            f"{commit_log.location.path} holds a bundle; overwrite was not asked for."
        )
    preprocessor = bundle.preprocessor.to_json()
    CountMaxima.from_mapping(preprocessor["maxima"])
    contents = (
        classifiers.to_bytes(bundle.model),
        *map(
            _to_json_bytes,
            (preprocessor["inputs"], preprocessor["maxima"], dict(bundle.baseline)),
        ),
    )
    files = dict(zip(BUNDLE_FILES, contents, strict=True))
    manifest = {
        "model_name": bundle.name,
        "model_version": bundle.version,
        "model_family": bundle.model.family,
        "decision_threshold": bundle.threshold,
        "trained_at": bundle.trained_at.isoformat(),
        "created_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "sha256": {
            name: hashlib.sha256(content).hexdigest() for name, content in files.items()
        },
    }
    with commit_log.commit() as commit_dir:
        for name, content in (
            files | {MANIFEST_FILE: _to_json_bytes(manifest)}
        ).items():
            (commit_dir / name).write_bytes(content)


def bundle_exists(root: Location, name: str) -> bool:
    return bool(CommitLog(root / name).commits)


def load_bundle(root: Location, name: str) -> ModelBundle:
    """Load a bundle, raising ``BundleError`` on a missing file or a name or checksum mismatch."""
    try:
        commit_dir = CommitLog(root / name).current()[-1]
        manifest = json.loads((commit_dir / MANIFEST_FILE).read_bytes())
        files = {
            filename: (commit_dir / filename).read_bytes() for filename in BUNDLE_FILES
        }
    except FileNotFoundError as error:
        raise BundleError(f"The bundle {name} is incomplete: {error}") from error
    if manifest["model_name"] != name:
        raise BundleError(
            f"The folder of {name} holds the bundle {manifest['model_name']}."
        )
    for filename, content in files.items():
        if hashlib.sha256(content).hexdigest() != manifest["sha256"].get(filename):
            raise BundleError(
                f"The checksum of {filename} in the bundle {name} is wrong."
            )
    model_bytes, *json_payloads = files.values()
    inputs, maxima, baseline = map(json.loads, json_payloads)
    return ModelBundle(
        name,
        manifest["model_version"],
        classifiers.from_bytes(model_bytes),
        Preprocessor.from_json({"inputs": inputs, "maxima": maxima}),
        manifest["decision_threshold"],
        baseline,
        datetime.fromisoformat(manifest.get("trained_at", manifest["created_at"])),
    )


def _validate_model_names(
    models: Collection[str] | None, valid_names: set[str]
) -> None:
    if unknown_names := set(models or ()) - valid_names:
        raise BundleError(
            f"Unknown model {sorted(unknown_names)}; choose from {sorted(valid_names)}."
        )


def _to_json_bytes(content) -> bytes:
    return json.dumps(content, indent=1).encode()


def _build_bundle(
    header: Mapping, input_rows: Sequence[Mapping], tree_rows: Sequence[Mapping]
) -> ModelBundle:
    maxima = CountMaxima.from_mapping(
        {name: header[f"{name}_max"] for name in MAX_SCALED_COLUMNS}
    )
    preprocessor = Preprocessor(maxima, tuple(map(_model_input_from_row, input_rows)))
    name = header["model_name"]
    family = header["model_family"]
    if family == LOGISTIC:
        coefficients = np.array([row["coefficient"] for row in input_rows])
        model = classifiers.LogisticModel(coefficients, header["intercept"])
    elif family == FOREST:
        model = classifiers.ForestModel(_build_trees(name, tree_rows, preprocessor))
    elif family == BOOSTED:
        model = classifiers.BoostedModel(
            _build_trees(name, tree_rows, preprocessor), header["intercept"]
        )
    else:
        raise ValueError(f"The model family {family} is unknown.")
    baseline = {metric: header[column] for metric, column in BASELINE_COLUMNS.items()}
    version = header["model_version"]
    threshold = header["decision_threshold"]
    return ModelBundle(
        name, version, model, preprocessor, threshold, baseline, header["created_at"]
    )


def _model_input_from_row(row: Mapping) -> ModelInput:
    category = row["category"] if row["source_field"] in CATEGORICAL_COLUMNS else None
    fitted_params = (row["fill_value"], row["center"], row["spread"])
    return ModelInput(row["input_name"], row["source_field"], category, *fitted_params)


def _build_trees(
    name: str, tree_rows: Sequence[Mapping], preprocessor: Preprocessor
) -> Trees:
    input_indices = {
        input_name: index for index, input_name in enumerate(preprocessor.names)
    }
    trees = [
        Trees.from_nodes(row["nodes"], input_indices)
        for row in tree_rows
        if row["model_name"] == name
    ]
    if not trees:
        raise ValueError("The model has no trees.")
    return Trees.concatenate(trees)
