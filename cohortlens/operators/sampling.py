"""Deterministic splits, folds and samples based on a seeded hash of each row's ID."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortlens.fields import SEED
from cohortlens.operators.ordering import rank_within_groups
from cohortlens.operators.tasks import to_matrix

NUM_FOLDS = 5
TEST_PERCENT = 20
PILOT_SAMPLE_SIZE = 2048

_MAX_SLICE_BITS = 18


def seeded_hash_sql(key: str, salt: str, seed: int = SEED) -> str:
    """Return SQL that hashes ``key`` to a bigint. Different salts give independent hashes."""
    return f"xxhash64('{salt}', {seed}L, {key})"


def with_random_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    key: str,
    output_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based pseudo-random rank per group, and the group size as ``<output_col>_total``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hashes are uniformly distributed, so their leading bits split any group into even slices.
    slice_bits = min((8 * num_partitions).bit_length(), _MAX_SLICE_BITS)
    hashed_df = rows.selectExpr(
        "*", f"{seeded_hash_sql(key, 'shuffle', seed)} AS _ticket"
    )
    slice_expr = f"shiftright(_ticket, {64 - slice_bits})"
    return rank_within_groups(
        hashed_df, group_cols, ["_ticket", key], output_col, slice_expr
    ).drop("_ticket")


def stratified_split(
    rows: DataFrame,
    key: str = "student_id",
    label: str = "label",
    test_percent: int = TEST_PERCENT,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` and, for training rows, ``fold_no``; ``key`` must be unique.

    For each label, the test split gets exactly ``test_percent`` percent of the rows, rounded to the
    nearest row, and fold sizes differ by at most one row.
    """
    test_row_count = f"(_place_total * {test_percent} + 50) div 100"
    return with_random_rank(rows, [label], key, "_place", seed).selectExpr(
        *rows.columns,
        f"if(_place <= {test_row_count}, 'test', 'train') AS split_name",
        f"if(_place <= {test_row_count}, NULL, int((_place - {test_row_count} - 1) % {folds})) AS fold_no",
    )


def draw_sample(
    rows: DataFrame, size: int, key: str = "student_id", seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows without replacement, numbered from 1 as ``sample_no``."""
    hashed_df = rows.selectExpr(
        f"{seeded_hash_sql(key, 'sample', seed)} AS _ticket", "*"
    )
    sample_df = hashed_df.orderBy("_ticket", key).limit(size)
    sorted_array_df = sample_df.agg(
        expr("sort_array(collect_list(struct(*))) AS winners")
    )
    numbered_df = sorted_array_df.selectExpr(
        "posexplode(winners) AS (position, winner)"
    )
    return numbered_df.selectExpr("position + 1 AS sample_no", "winner.*").drop(
        "_ticket"
    )


def sample_input_matrix(
    rows: DataFrame, size: int = PILOT_SAMPLE_SIZE, seed: int = SEED
) -> np.ndarray:
    """Collect the ``inputs`` of ``size`` random students as a matrix, e.g. to choose bin edges."""
    row_hash = expr(seeded_hash_sql("student_id", "pilot", seed))
    return to_matrix(
        rows.orderBy(row_hash, "student_id").limit(size).select("inputs").toArrow()[0]
    )
