"""SparkSession setup: recommended settings, checkpoint directory and concurrent job submission."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size; projecting all model inputs can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Let Python workers reuse freed memory instead of mapping new pages for every NumPy temporary.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(64 << 20),
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("cohortlens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if none is set.

    A local session without ``spark.checkpoint.dir`` uses a temporary directory. A cluster must
    configure one, because data on an executor's local disk is lost with the executor.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortlens-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
