"""DataFrame utilities for aggregation, size-checked collects and broadcasts, and checkpointing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.session import ensure_checkpoint_dir

MAX_SUMMARY_ROWS = 100_000
MAX_BROADCAST_ROWS = 500_000


def aggregate(df: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(expr) for expr in alias_expressions(agg_exprs))
    )


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each SQL expression with its key, for use in ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few Python tuples, such as fitted parameters."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def collect_summary(
    df: DataFrame, description: str, limit: int = MAX_SUMMARY_ROWS
) -> list[Row]:
    """Collect a result that should not grow with the data, raising if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit} {description}, but the data holds more."
        )
    return rows


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def cleanup_shuffles(df: DataFrame) -> None:
    """Delete the shuffle files of a DataFrame that was just collected or checkpointed.

    Otherwise they remain until the JVM runs garbage collection, and iterative jobs fill the disks.
    """
    rdd = df.rdd
    # Spark only cleans resolved dependencies; toDebugString() forces it to resolve all of them.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies(blocking=True)


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Force a JVM GC so that Spark's ContextCleaner frees unreferenced checkpoints and broadcasts.

    The cleaner only finds them after an old-generation GC, which a loop of light jobs rarely causes.
    """
    spark._jvm.System.gc()


def collect_and_cleanup(df: DataFrame) -> pa.Table:
    """Collect the small result of a large shuffle as an Arrow table, then delete the shuffle files."""
    table = df.toArrow()
    cleanup_shuffles(df)
    return table


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint the result of large shuffles, then delete the shuffle files immediately."""
    checkpointed_df = checkpoint_dataframe(df)
    cleanup_shuffles(df)
    return checkpointed_df


def join_without_broadcast(
    left_df: DataFrame, right_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that grow with the data, so that neither is broadcast.

    Spark estimates an array's size as one element, so it underestimates large tables of vectors.
    """
    return left_df.join(right_df.hint("merge"), join_key, how)


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint one side of a join, and broadcast it only if it has at most ``limit`` rows."""
    df = checkpoint_dataframe(df)
    return broadcast(df) if df.count() <= limit else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a unique key ahead of work that is expensive relative to the data size.

    Every core gets a partition, whereas adaptive query execution would coalesce a small table into one.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )
