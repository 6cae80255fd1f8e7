"""Utilities for running NumPy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import math
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, DoubleType

import cohortlens
from cohortlens.operators.frames import collect_and_cleanup
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.storage import Location

Batches = Iterator[pa.RecordBatch]

FAN_IN = 32
COLLECT_BYTES = 64 << 20

# ``filled`` is a bitmask of the non-zero entries; ``values`` stores them as NumPy dtype ``kind``.
_SPARSE_ARRAY_SCHEMA = (
    "key int, shape array<int>, filled binary, kind string, values binary"
)

_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(cohortlens.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_location = (
            Location(spark, ensure_checkpoint_dir(spark))
            / f"cohortlens-{uuid.uuid4().hex}.zip"
        )
        zip_location.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri())
        _shipped_contexts.add(spark.sparkContext)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def byte_matrix_to_binary(matrix: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Pack a byte matrix into an Arrow binary column.

    Value ``i`` holds the bytes of ``matrix[row_offsets[i]:row_offsets[i + 1]]``.
    """
    byte_offsets = (row_offsets * matrix.shape[1]).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def binary_to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """View the bytes of an Arrow binary column as a matrix with ``width`` columns."""
    _, offsets_buffer, data_buffer = values.buffers()
    start, end = np.frombuffer(offsets_buffer, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data_buffer, np.uint8)[start:end].reshape(-1, width)


def with_computed_vector(
    df: DataFrame, name: str, compute_fn: Callable[..., np.ndarray], *input_exprs: str
) -> DataFrame:
    """Add an array column by applying ``compute_fn`` to batches of the SQL ``input_exprs``.

    ``compute_fn`` receives array inputs as matrices and other inputs as vectors, and must return a
    matrix with one row per input row.
    """

    def compute_batch(*columns: pa.Array) -> pa.Array:
        values = [
            (
                to_matrix(column)
                if pa.types.is_list(column.type)
                else column.to_numpy(zero_copy_only=False)
            )
            for column in columns
        ]
        return from_matrix(compute_fn(*values))

    ship_package(df.sparkSession)
    # Catalyst would inline a deterministic UDF into downstream filters and evaluate it twice.
    vector_udf = arrow_udf(compute_batch, ArrayType(DoubleType())).asNondeterministic()
    return df.withColumn(name, vector_udf(*map(expr, input_exprs)))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Batches], Iterable[tuple[int, np.ndarray]]],
    num_partitions: int,
    bytes_per_partition: int,
    finalise_fn: Callable[[int, np.ndarray], np.ndarray] = lambda key, total: total,
) -> dict[int, np.ndarray]:
    """Sum by key, as doubles, the arrays that ``partition_fn`` yields once per key and partition.

    Only non-zero entries are serialised, downcast losslessly where possible. Partial sums are
    merged by tree aggregation, about ``FAN_IN`` at a time, and ``finalise_fn`` is applied to each
    total where its last merge runs. If the partial sums are few and small, they are merged on the
    driver without a shuffle.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        return (
            _to_sparse_batch(key, np.asarray(array))
            for key, array in partition_fn(batches)
        )

    ship_package(df.sparkSession)
    partials_df = df.mapInArrow(compute_partial_sums, _SPARSE_ARRAY_SCHEMA)
    if (
        num_partitions <= FAN_IN
        and num_partitions * bytes_per_partition <= COLLECT_BYTES
    ):
        totals = _sum_by_key(partials_df.toArrow().to_batches())
        return {key: finalise_fn(key, total) for key, total in totals.items()}
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = _merge_partial_sums(
            partials_df, num_partitions, lambda key, total: total
        )
    return _sum_by_key(
        collect_and_cleanup(
            _merge_partial_sums(partials_df, 1, finalise_fn)
        ).to_batches()
    )


def _merge_partial_sums(
    partials_df: DataFrame,
    num_salt_buckets: int,
    finalise_fn: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, total in _sum_by_key(batches).items():
            yield _to_sparse_batch(key, finalise_fn(key, total))

    salted_df = partials_df.selectExpr(
        "*", f"spark_partition_id() % {num_salt_buckets} AS branch"
    )
    return salted_df.groupBy("key", "branch").applyInArrow(
        merge_group, _SPARSE_ARRAY_SCHEMA
    )


def _to_sparse_batch(key: int, array: np.ndarray) -> pa.RecordBatch:
    nonzero_mask = np.ravel(array != 0)
    values = _downcast_lossless(array.take(np.flatnonzero(nonzero_mask)).astype(float))
    columns = {
        "key": pa.array([key], pa.int32()),
        "shape": pa.array([array.shape], pa.list_(pa.int32())),
        "filled": [np.packbits(nonzero_mask).tobytes()],
        "kind": [values.dtype.str],
        "values": [values.tobytes()],
    }
    return pa.record_batch(columns)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast doubles to the smallest integer dtype that represents them exactly, if any."""
    max_abs = np.abs(values).max(initial=0)
    for dtype in (np.int8, np.int16, np.int32):
        if max_abs <= np.iinfo(dtype).max:
            int_values = values.astype(dtype)
            return int_values if np.array_equal(int_values, values) else values
    return values


def _sum_by_key(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in zip(
            *(batch[name] for name in ("key", "shape", "filled", "kind", "values"))
        ):
            key, shape, bitmask, dtype, values = (scalar.as_py() for scalar in row)
            if key not in totals:
                totals[key] = np.zeros(shape)
            nonzero_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmask, np.uint8)).view(bool)
            )
            totals[key].ravel()[nonzero_indices] += np.frombuffer(values, dtype)
    return totals
