import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from cohortlens.models.bundles import (
    BundleError,
    load_bundle,
    save_bundle,
)
from cohortlens.models.classifiers import LogisticModel
from cohortlens.sources.storage import Location


@pytest.fixture
def root(spark, output_dir):
    return Location(spark, output_dir)


def test_replacing_bundle_requires_overwrite_flag(root, served):
    save_bundle(served["boosted"], root)
    with pytest.raises(FileExistsError):
        save_bundle(served["boosted"], root)
    save_bundle(served["boosted"], root, overwrite=True)
    reloaded = load_bundle(root, "xgboost")
    for attr in ("version", "preprocessor", "threshold", "baseline"):
        assert getattr(reloaded, attr) == getattr(served["boosted"], attr)


@pytest.mark.parametrize(
    ("name", "left_out", "problem"),
    [
        ("xgboost", "model.npz", "incomplete"),
        ("other", "", "holds the bundle"),
        ("xgboost", "", "checksum"),
    ],
)
def test_load_rejects_corrupt_bundles(
    spark, root, served, tmp_path, name, left_out, problem
):
    save_bundle(served["boosted"], root)
    copy_dir = tmp_path / "copies" / name
    shutil.copytree(
        Path(root.path) / "xgboost",
        copy_dir,
        ignore=shutil.ignore_patterns(".*", left_out),
    )
    maxima_path = copy_dir / "commit=1" / "maxima.json"
    maxima_path.write_text(maxima_path.read_text() + " ")
    with pytest.raises(BundleError, match=problem):
        load_bundle(Location(spark, str(copy_dir.parent)), name)
