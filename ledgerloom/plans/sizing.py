"""Broadcast and partitioning heuristics based on source table sizes. None triggers a Spark job."""

import math

from pyspark.sql import DataFrame

# Partition size bounds, measured in compressed bytes of the source tables.
_MIN_PARTITION_BYTES = 2**20
_MAX_PARTITION_BYTES = 32 * 2**20


def has_broadcastable_sources(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return max(_get_source_sizes(df)) <= threshold


def estimate_source_bytes(*dfs: DataFrame) -> int:
    """Estimate the total compressed size of the DataFrames' source tables."""
    return sum(size for df in dfs for size in _get_source_sizes(df))


def estimate_num_partitions(
    *dfs: DataFrame, at_least: int = 2, largest: int = _MAX_PARTITION_BYTES
) -> int:
    """Estimate a partition count for stages that AQE cannot or must not resize.

    Uses all cores when there is enough data, and never exceeds ``spark.sql.shuffle.partitions``.
    """
    spark = dfs[0].sparkSession
    source_bytes = estimate_source_bytes(*dfs)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(source_bytes / _MIN_PARTITION_BYTES),
    )
    num_partitions = max(at_least, parallelism, math.ceil(source_bytes / largest))
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _get_source_sizes(df: DataFrame) -> list[int]:
    """Return Spark's size estimate in bytes for each source; unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())]
