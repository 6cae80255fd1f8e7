"""Run streaming queries that write each micro-batch to their sink tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import run_concurrently
from cohortlens.sources.storage import KeyedTable, Location, Table

Sinks = Mapping[Table, Callable[[DataFrame], DataFrame]]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_rocksdb_state_store(spark: SparkSession) -> SparkSession:
    """Return a new session with the same config, using RocksDB unless a state store is set."""
    session = spark.newSession()
    for key, value in (
        {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER} | spark.conf.getAll
    ).items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def unchanged(batch: DataFrame) -> DataFrame:
    """Return the batch as is, for sinks that need no transformation."""
    return batch


def run_stream(
    stream: DataFrame, sinks: Sinks, checkpoint: Location, mode: str = "append"
) -> None:
    """Process all available input, transforming and writing each micro-batch for every sink.

    Offsets and state are stored in ``checkpoint``. Keyed tables are upserted, others appended to.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(partial(write_batch, sinks))
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(sinks: Sinks, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently, skipping tables that committed it before a restart."""
    commit_tag = f"batch-{batch_id}"

    def write_to_table(table: Table) -> None:
        write_fn = table.upsert if isinstance(table, KeyedTable) else table.append
        write_fn(sinks[table](batch), commit_tag)

    pending_tables = [table for table in sinks if not table.has_commit(commit_tag)]
    if not pending_tables:
        # The batch must still be evaluated so that the state store is updated.
        batch.write.format("noop").mode("append").save()
    elif len(pending_tables) == 1:
        write_to_table(pending_tables[0])
    else:
        batch.persist().count()
        try:
            run_concurrently(
                batch.sparkSession,
                *(partial(write_to_table, table) for table in pending_tables),
            )
        finally:
            batch.unpersist()
