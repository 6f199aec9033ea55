"""Partition sizing that keeps parallelism high for CPU-bound work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_TASK = 64 << 20
MIN_FILE_BYTES = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and is very large if the size is unknown."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_file_scan(df: DataFrame, *steps: str) -> bool:
    """Return whether the optimized plan is a file scan with only the node types in ``steps`` above it."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in steps:
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def get_stored_bytes(df: DataFrame) -> int:
    """Return the estimated on-disk size if ``df`` is a projection of a stored table, otherwise 0."""
    return estimate_size_bytes(df) if _is_file_scan(df, "Project") else 0


def _estimate_task_count(df: DataFrame) -> int:
    return estimate_size_bytes(df) // BYTES_PER_TASK


def choose_partition_count(df: DataFrame) -> int:
    """Return a size-based partition count, capped at the shuffle partition count but at least one per core."""
    spark = df.sparkSession
    return max(
        min(_estimate_task_count(df), get_shuffle_partitions(spark)),
        spark.sparkContext.defaultParallelism,
    )


def partition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into at least one partition per core.

    The count is explicit because adaptive query execution coalesces partitions by size, which
    would leave most cores idle while a few megabytes of text are annotated and ranked.
    """
    return df.repartition(choose_partition_count(df), *keys)


def packed(df: DataFrame) -> DataFrame:
    """Compact partitions to avoid writing many small files. A stored table is coalesced without a shuffle."""
    stored_bytes = get_stored_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not stored_bytes:
        return df.hint("rebalance")
    return df.coalesce(
        max(
            stored_bytes // BYTES_PER_TASK,
            min(stored_bytes // MIN_FILE_BYTES, cores),
            1,
        )
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small batch input across all cores, unless it already has at least one file per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _estimate_task_count(df) >= cores:
        return df
    has_enough_files = (
        _is_file_scan(df, "Project", "Filter") and len(df.inputFiles()) >= cores
    )
    return df if has_enough_files else df.repartition(cores, *keys)
