"""Tests for the optimizations that bound disk, memory and runtime when training on large tables."""

import pickle
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.learning import splits
from cohortlens.learning.training_set import TrainingBatch
from cohortlens.models.classifiers import ForestModel
from cohortlens.operators import tasks
from cohortlens.operators.frames import checkpoint_dataframe
from cohortlens.session import run_concurrently
from cohortlens.sources.storage import Location


def make_synthetic_batch(num_rows: int, num_features: int = 12) -> TrainingBatch:
    """Generate a batch with noisy labels and features of cardinality 2 to 30."""
    rng = np.random.default_rng(11)
    features = (
        rng.integers(
            np.linspace(2, 30, num_features).astype(int), size=(num_rows, num_features)
        )
        / 4
    )
    log_odds = 4 * features[:, 0] + features[:, -1] - features[:, -2] - 1
    labels = (rng.logistic(size=num_rows) < log_odds).astype(int)
    return TrainingBatch(np.arange(num_rows), labels, np.arange(num_rows) % 5, features)


def to_checkpointed_df(spark, batch: TrainingBatch):
    columns = [batch.keys, batch.labels, batch.folds, tasks.from_matrix(batch.inputs)]
    table = pa.table(columns, names=["student_id", "label", "fold_no", "inputs"])
    return checkpoint_dataframe(spark.createDataFrame(table).repartition(2))


@pytest.fixture(scope="module")
def rows() -> TrainingBatch:
    return make_synthetic_batch(6000)


def list_shuffle_paths(spark) -> list[Path]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    paths = (Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs())
    return [file for path in paths for file in path.glob("*/shuffle_*.data")]


def list_shuffle_filenames(spark) -> set[str]:
    return {file.name for file in list_shuffle_paths(spark)}


def test_large_file_is_written_in_chunks(spark):
    content = bytes(range(256)) * 10_000
    location = Location(spark, "model.npz")
    location._files = mock_fs = Mock()
    location.write_bytes(content)
    chunks = [call.args[0] for call in mock_fs.create.return_value.write.call_args_list]
    assert b"".join(chunks) == content and max(map(len, chunks)) <= 2**20


def test_large_file_is_read_in_chunks(spark, tmp_path):
    content = bytes(range(256)) * 10_000
    location = Location(spark, tmp_path / "model.npz")
    location.write_bytes(content)
    stream = location._files.open(location._path)
    stream_spy = Mock(
        readNBytes=Mock(side_effect=stream.readNBytes), close=stream.close
    )
    location._files = Mock(**{"open.return_value": stream_spy})
    assert location.read_bytes() == content
    assert max(call.args[0] for call in stream_spy.readNBytes.call_args_list) <= 2**20


@pytest.mark.parametrize("collect_bytes", [0, 2**20])
def test_downcasting_partial_sums_is_lossless(spark, monkeypatch, collect_bytes):
    boundary_cases = [
        [0, sign * (2**bits - 1), sign * 2**bits]
        for bits in (7, 15, 31)
        for sign in (1, -1)
    ]
    other_cases = [
        [127, -127],
        [2**31 - 1],
        [3, 0.1],
        [1, np.nan],
        [-np.inf, 0],
        [0, 0],
        [],
        5,
    ]
    arrays = [
        *map(np.array, boundary_cases + other_cases),
        np.arange(15.0).reshape(3, 5).T,
    ]

    def emit_partial_sums(batches):
        list(batches)
        return enumerate(arrays)

    monkeypatch.setattr(tasks, "COLLECT_BYTES", collect_bytes)
    totals = tasks.sum_over_partitions(
        spark.range(0, 2, 1, 2), emit_partial_sums, 2, 1000
    )
    for key, array in enumerate(arrays):
        np.testing.assert_array_equal(totals[key], 2.0 * array, strict=True)


@pytest.mark.parametrize("node_count", [1, 9, 700])
def test_columnar_histograms_match_row_wise_histograms(rows, node_count):
    rng = np.random.default_rng(2)
    bins = (4 * rows.inputs).astype(np.uint8)
    nodes = rng.integers(node_count + 2, size=(2, len(bins)))
    signal = rng.integers(-512, 513, nodes.shape)
    size = rng.integers(257, size=nodes.shape)
    columnar = splits.DenseSample(bins.T.copy(), nodes, signal, size)
    flattened = (array.ravel() for array in (nodes, signal, size))
    row_wise = splits.TreeSample(bins, np.tile(np.arange(len(bins)), 2), *flattened)
    active_nodes = 1 + np.arange(node_count)
    candidate_features = np.tile(rng.permutation(12)[:10], (node_count, 1))
    np.testing.assert_array_equal(
        columnar.at(active_nodes).sums(candidate_features),
        row_wise.at(active_nodes).sums(candidate_features),
    )
