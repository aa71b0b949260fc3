"""Rankings and running totals that never sort a whole table or large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from ledgerloom.plans.scratch import materialize, materialize_counted

# Spark pushes a rank filter below the shuffle only up to this many rows per group.
_MAX_PUSHED_RANK = 1_000

# ``running_total`` never range-partitions a group with at most this many rows.
_MIN_SLICED_ROWS = 100


def top_k(df: DataFrame, order_col: str, tie_breaker: str, k: int) -> DataFrame:
    """Return the top ``k`` rows in descending ``order_col`` order, with a 1-based ``rank``."""
    order_by = [desc(order_col), asc(tie_breaker)]
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_col: str, tie_breaker: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group. Each task emits at most ``k`` rows per group."""
    if k > _MAX_PUSHED_RANK:
        ranked = number_rows(df, "rank", [desc(order_col), tie_breaker], [group_col])
        return ranked.filter(col("rank") <= k).withColumn(
            "rank", col("rank").cast("int")
        )
    window = Window.partitionBy(group_col).orderBy(desc(order_col), tie_breaker)
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value`` per group, including the current row.

    The sum has the type of ``value``. Group keys and values must not be null.

    A group is large if it has more than a quarter of the average rows per task. There are at most
    four large groups per task, so their key hashes are broadcast. Large groups are summed across
    range partitions; the others use a single window.
    """
    if not group_cols:
        return _sliced_running_total(df, output_col, value, order_by, group_cols)
    df, row_count = materialize_counted(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*group_cols)
    threshold = max(_MIN_SLICED_ROWS, row_count / (4 * num_partitions))
    group_sizes = df.groupBy(key_hash.alias("_large")).count()
    large_groups, large_group_count = materialize_counted(
        group_sizes.filter(col("count") > threshold).select("_large")
    )

    def filter_by_large_groups(how: str) -> DataFrame:
        return df.join(broadcast(large_groups), key_hash == col("_large"), how)

    total = (
        F.sum(value)
        .over(_cumulative_window(group_cols, order_by))
        .cast(df.select(value).schema[0].dataType)
    )
    # Repartition first to keep computed sort keys out of the shuffle.
    small_group_totals = (
        filter_by_large_groups("left_anti")
        .repartition(*group_cols)
        .select(*df.columns, total.alias(output_col))
    )
    if not large_group_count:
        return small_group_totals
    return small_group_totals.union(
        _sliced_running_total(
            filter_by_large_groups("left_semi"), output_col, value, order_by, group_cols
        )
    )


def _cumulative_window(
    group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sliced_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute ``running_total`` for groups of any size.

    Rows are split into range partitions of similar size, so a huge group spans many partitions.
    Each partition computes a local running total. Only its last group can continue into the next
    partition, so the carry-over offsets need just one row per partition and are broadcast.
    """
    # Range boundaries are sampled. Materialize so that both consumers see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    last_groups = (
        partitioned.groupBy("_slice", *group_cols)
        .agg(F.sum(value).alias("_subtotal"))
        .groupBy("_slice")
        .agg(F.max(struct(*group_cols, "_subtotal")).alias("last"))
        .select("_slice", "last.*")
    )
    offsets = last_groups.select(
        *group_cols,
        F.sum("_subtotal")
        .over(Window.partitionBy(*group_cols).orderBy("_slice"))
        .alias("_carried"),
        lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
    )
    window = _cumulative_window(["_slice", *group_cols], order_by)
    # Sums widen decimal precision, and adding two maximum-precision decimals would reduce scale.
    value_type = df.select(value).schema[0].dataType
    local_total = F.sum(value).over(window).cast(value_type)
    offset = coalesce("_carried", lit(0)).cast(value_type)
    return partitioned.join(broadcast(offsets), ["_slice", *group_cols], "left").select(
        *df.columns, (offset + local_total).cast(value_type).alias(output_col)
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the exact 1-based row number within each group."""
    return running_total(df, output_col, lit(1).cast("bigint"), order_by, group_cols)
