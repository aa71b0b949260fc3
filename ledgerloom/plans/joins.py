"""Skew-tolerant joins for large tables in which one key may account for a third of all rows.

Use a plain join when the join key is unique on both sides.
"""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from ledgerloom.plans.frames import union_by_name, unique_column_name
from ledgerloom.plans.scratch import (
    materialize,
    materialize_counted,
    materialize_if_expensive,
)
from ledgerloom.plans.sizing import estimate_num_partitions, has_broadcastable_sources

# Maximum keys that ``prefilter_join`` broadcasts. Each is a 64-bit hash, regardless of key length.
MAX_SCREEN_KEYS = 2_000_000

# ``bloom_split`` broadcasts at most this many 64-bit words. At 10 keys per word the false positive
# rate is about 5%; above 32 it is too high for the filter to be worthwhile.
BLOOM_WORDS = 2**20
_MOST_KEYS_PER_WORD = 32

# Approximate number of rows from each side per tile in ``tiled_join``.
TILE_ROWS = 1_000

# ``skew_join_with_duplicates`` tiles keys with more lookup rows than this, using smaller tiles.
MAX_FAN_OUT = 64
_FAN_OUT_TILE_ROWS = 128


def skew_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two tables so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregation on the same
    key, which is the usual case. Adding a hash of the keys to the join condition gives the join
    its own partitioning.
    """
    hash_col = unique_column_name(rows, "digest")
    key_hash = _digest(rows, keys)
    joined = rows.withColumn(hash_col, key_hash).join(
        table.withColumn(hash_col, key_hash), [hash_col, *keys], how
    )
    return joined.drop(hash_col)


def prefilter_join(
    table: DataFrame, selection: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Prefilter a large table for a join with a selection that may match few of its rows.

    The selection is materialized and counted. If it is small, its key hashes are broadcast to drop
    non-matching rows during the table scan, before any shuffle. A larger selection filters the
    table with ``bloom_split``. Returns both sides; the caller performs the exact join.
    """
    if has_broadcastable_sources(table):
        return table, selection
    selection, row_count = materialize_counted(selection)
    if row_count > MAX_SCREEN_KEYS:
        return bloom_split(table, selection, row_count, keys)[0], selection
    key_hash = _digest(table, keys)
    selected_hashes = broadcast(selection.select(key_hash.alias("_wanted")))
    return (
        table.join(selected_hashes, key_hash == col("_wanted"), "left_semi"),
        selection,
    )


def bloom_split(
    table: DataFrame, selection: DataFrame, size: int, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches and definite non-matches without shuffling it.

    ``size`` is the row count of ``selection``. Each selected key sets three bits in one word of a
    fixed-size Bloom filter. The first result contains every match, plus false positives that grow
    as the filter saturates, until it contains the whole table.
    """
    if size > _MOST_KEYS_PER_WORD * BLOOM_WORDS:
        return table, table.limit(0)
    key_hash = _digest(table, keys)
    one = lit(1).cast("long")
    bit_positions = (
        pmod(shiftright(key_hash, shift), lit(64)).cast("int") for shift in (46, 52, 58)
    )
    flags = (call_function("shiftleft", one, position) for position in bit_positions)
    word_index = pmod(key_hash, lit(BLOOM_WORDS))
    key_mask = functools.reduce(lambda mask, flag: mask.bitwiseOR(flag), flags)

    word_col = unique_column_name(table, "word")
    bits_col = unique_column_name(table, "bits")
    bloom_filter = materialize(
        selection.groupBy(word_index.alias(word_col)).agg(
            bit_or(key_mask).alias(bits_col)
        )
    )
    probed = table.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_match = col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(might_match).drop(word_col, bits_col), probed.filter(
        ~might_match
    ).drop(word_col, bits_col)


def merge_duplicates(
    rows: DataFrame, keys: list[str], merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate rows by key using ``merge``.

    ``merge`` must return one row per key and leave rows with a unique key unchanged. Key hashes
    are counted first, so only potential duplicates are shuffled.
    """
    if has_broadcastable_sources(rows):
        return merge(rows)
    hash_col = unique_column_name(rows, "digest")
    hashed = rows.withColumn(hash_col, _digest(rows, keys))
    duplicate_hashes = (
        hashed.groupBy(hash_col).count().filter(col("count") > 1).select(hash_col)
    )
    candidates, unique_rows = bloom_split(
        hashed, *materialize_counted(duplicate_hashes), [hash_col]
    )
    merged = merge(candidates.drop(hash_col))
    return merged.union(unique_rows.select(*merged.columns))


def anti_join(rows: DataFrame, exclusions: DataFrame, keys: list[str]) -> DataFrame:
    """Anti-join two materialized tables, shuffling only the rows of each that may match."""
    exclusions = exclusions.select(*keys)
    if has_broadcastable_sources(rows) or has_broadcastable_sources(exclusions):
        return rows.join(exclusions, keys, "left_anti")
    candidates, unmatched = bloom_split(rows, exclusions, exclusions.count(), keys)
    exclusions, candidates = prefilter_join(exclusions, candidates, keys)
    return union_by_name(candidates.join(exclusions, keys, "left_anti"), unmatched)


def selective_join(
    table: DataFrame, selection: DataFrame, keys: list[str]
) -> DataFrame:
    """Inner-join a large table with a selection using ``prefilter_join`` and ``skew_join``."""
    return skew_join(*prefilter_join(table, selection, keys), keys)


def count_rows_per_side(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the rows per key on each side, as ``left_rows`` and ``right_rows``."""
    tagged_keys = union_by_name(
        left.select(key, lit(True).alias("is_left")),
        right.select(key, lit(False).alias("is_left")),
    )
    return tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )


def compute_tile_grids(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Compute grid dimensions (``_rows``, ``_columns``) for each key that needs multiple tiles.

    A key missing from one side produces no pairs, but its rows are still shuffled, so they must
    be distributed too.
    """
    grid_rows, grid_columns = (
        greatest(ceil(col(count_col) / tile_rows), lit(1)).alias(name)
        for name, count_col in (("_rows", "left_rows"), ("_columns", "right_rows"))
    )
    grids = count_rows_per_side(left, right, key).select(key, grid_rows, grid_columns)
    return grids.filter(col("_rows") * col("_columns") > 1)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join, for results that need every matching pair.

    AQE sees a join's input size but not its output size, so it cannot split a key with thousands
    of rows on both sides. Such a key is partitioned into a grid of tiles instead. Each record is
    hashed along one axis and replicated along the other, so each pair is produced exactly once.
    """
    left, right = materialize_if_expensive(left), materialize_if_expensive(right)
    # Count keys by hash. A collision only results in a larger grid than necessary.
    key_hash = _digest(left, [key])
    hashed_sides = (side.select(key_hash.alias("_grid")) for side in (left, right))
    grids = materialize_if_expensive(
        compute_tile_grids(*hashed_sides, "_grid", tile_rows)
    )
    tile_keys = [key, "_row", "_column"]
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    num_partitions = estimate_num_partitions(left, right, at_least=4 * parallelism)

    def assign_tiles(side: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        salted = skew_join(
            side.withColumn("_grid", key_hash), grids, ["_grid"], "left"
        ).select(
            *side.columns,
            pmod(xxhash64(*side.columns), num_buckets).alias(salt_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )
        # An explicit partition count stops AQE coalescing tiles with small input but large output.
        return salted.repartition(num_partitions, *tile_keys)

    pairs = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), tile_keys
    )
    return pairs.drop("_row", "_column")


def skew_join_with_duplicates(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> DataFrame:
    """Run an inner ``skew_join`` against a table with any number of duplicate keys or rows.

    The table's keys are counted first. Keys with low fan-out use a single join. Hot keys would
    inflate the output of a single task, so they use ``tiled_join``.
    """
    key_hash, table = _digest(rows, keys), table.dropna(subset=keys)
    key_counts = table.groupBy(key_hash.alias("_hot")).count()
    hot_keys, hot_key_count = materialize_counted(
        key_counts.filter(col("count") > MAX_FAN_OUT).select("_hot")
    )
    if not hot_key_count:
        return skew_join(rows, table, keys)

    def filter_by_hot_keys(side: DataFrame, how: str) -> DataFrame:
        return skew_join(
            side.withColumn("_hot", key_hash), hot_keys, ["_hot"], how
        ).drop("_hot")

    composite_key = struct(*keys).cast(rows.select(*keys).schema.toNullable())
    left, right = (
        _number_duplicates(filter_by_hot_keys(side, "left_semi"), name)
        .withColumn("_key", composite_key)
        .drop(*keys)
        for side, name in ((rows, "_left"), (table, "_right"))
    )
    hot_matches = tiled_join(left, right, "_key", _FAN_OUT_TILE_ROWS).select(
        "_key.*", "*"
    )
    regular_matches = skew_join(
        filter_by_hot_keys(rows, "left_anti"),
        filter_by_hot_keys(table, "left_anti"),
        keys,
    )
    return union_by_name(regular_matches, hot_matches.select(*regular_matches.columns))


def _number_duplicates(rows: DataFrame, name: str) -> DataFrame:
    """Number identical rows from 0 so that they hash differently.

    Duplicates are counted, repartitioned in chunks, and exploded back into individual rows.
    """
    chunk_starts = sequence(lit(0), col("_copies") - 1, lit(TILE_ROWS))
    indices = sequence("_first", least(col("_first") + TILE_ROWS, "_copies") - 1)
    return (
        rows.groupBy(*rows.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(chunk_starts))
        .repartition(estimate_num_partitions(rows), "_first", *rows.columns)
        .select(*rows.columns, explode(indices).alias(name))
    )


def _digest(reference_df: DataFrame, keys: list[str]) -> Column:
    """Return a 64-bit key hash that matches on both sides even if their integer widths differ."""
    types = dict(reference_df.dtypes)
    typed_keys = ", ".join(f"try_cast(`{key}` AS {types[key]})" for key in keys)
    return expr(f"xxhash64({typed_keys})")
