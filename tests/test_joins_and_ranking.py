"""Test that joins and rankings return complete results and spread hot keys across tasks."""

import itertools
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sha1, spark_partition_id, when

from ledgerloom.operators import ledger
from ledgerloom.plans import buckets, joins, ranking
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.plans.scratch import materialize, prepare_shuffle_reuse
from ledgerloom.sources.tables import INPUT_SCHEMA, OUTPUT_SCHEMA, TRANSACTION_SCHEMA
from tests.comparison import assert_same_rows, get_partition_sizes

NUM_ROWS = 60_000


@pytest.fixture
def tiny_partitions(large_scale):
    """Scale down partition size thresholds so a hot key with thousands of rows counts as skewed."""
    large_scale.conf.set("spark.sql.shuffle.partitions", "32")
    large_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    large_scale.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    large_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return large_scale


def create_skewed_df(spark):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    payload = sha1(col("id").cast("string"))
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {"key": key, "payload": payload}
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_with_aggregate_splits_hot_key(tiny_partitions, how):
    skewed_df = create_skewed_df(tiny_partitions)
    counts_df = skewed_df.groupBy("key").count()
    assert (
        max(get_partition_sizes(skewed_df.join(counts_df, "key", how))) >= NUM_ROWS / 3
    )
    partition_sizes = get_partition_sizes(
        joins.skew_join(skewed_df, counts_df, ["key"], how)
    )
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 15


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_keys_df = create_literal_df(spark, [[1], [2], [None]], "key int")
    bigint_keys_df = create_literal_df(spark, [[1], [2**40], [None]], "key bigint")
    assert joins.skew_join(int_keys_df, bigint_keys_df, ["key"]).collect() == [(1,)]
    assert joins.skew_join(bigint_keys_df, int_keys_df, ["key"]).collect() == [(1,)]


@pytest.mark.parametrize(("limit", "rows_shuffled"), [(10, 10), (9, 1000)])
def test_prefilter_broadcasts_keys_only_up_to_limit(
    large_scale, monkeypatch, limit, rows_shuffled
):
    monkeypatch.setattr(joins, "MAX_SCREEN_KEYS", limit)
    monkeypatch.setattr(joins, "BLOOM_WORDS", 0)
    df = large_scale.range(1000)
    keys_df = large_scale.range(0, 1000, 100)
    assert joins.prefilter_join(df, keys_df, ["id"])[0].count() == rows_shuffled
    assert_same_rows(joins.selective_join(df, keys_df, ["id"]), keys_df.collect())


def test_prefilter_uses_fixed_size_bloom_filter_above_broadcast_limit(
    large_scale, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SCREEN_KEYS", 100)
    monkeypatch.setattr(joins, "BLOOM_WORDS", 100)
    df = large_scale.range(100_000)
    keys_df = large_scale.range(0, 100_000, 100).select(col("id").cast("int"))
    candidate_count, rejected_count = (
        part.count() for part in joins.bloom_split(df, keys_df, 1_000, ["id"])
    )
    assert (
        candidate_count + rejected_count == 100_000 and 1_000 <= candidate_count < 9_000
    )
    assert joins.prefilter_join(df, keys_df, ["id"])[0].count() == candidate_count
    assert_same_rows(joins.selective_join(df, keys_df, ["id"]), keys_df.collect())


def test_tiled_join_emits_each_pair_once_and_splits_hot_keys(tiny_partitions):
    row_counts = {
        "wide": (200, 150),
        "tall": (90, 1),
        "small": (2, 3),
        "lonely": (70, 0),
    }
    left_rows, right_rows = (
        [
            (key, row_id)
            for key, counts in row_counts.items()
            for row_id in range(counts[side])
        ]
        for side in (0, 1)
    )
    joined_df = joins.tiled_join(
        create_literal_df(tiny_partitions, left_rows, "key string, a int"),
        create_literal_df(tiny_partitions, right_rows, "key string, b int"),
        "key",
        tile_rows=20,
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key == right_key
    ]
    assert_same_rows(joined_df, expected)
    assert max(get_partition_sizes(joined_df)) < len(expected) / 6


@pytest.mark.parametrize("join", ["resolve_inputs", "timestamp_outputs"])
def test_many_to_many_join_spreads_duplicate_keys_across_tasks(spark, join):
    hashes = ["hot"] * 2_000 + ["a", "b", "b"]
    vout = create_literal_df(
        spark, [(tx_hash, None, 0, "{A}") for tx_hash in hashes], OUTPUT_SCHEMA
    )
    vin = create_literal_df(
        spark, [("t", tx_hash, 0) for tx_hash in [*hashes, None]], INPUT_SCHEMA
    )
    transactions = create_literal_df(
        spark, [(tx_hash, "b", 5, 1, 1) for tx_hash in hashes], TRANSACTION_SCHEMA
    )
    if join == "resolve_inputs":
        joined_df = ledger.resolve_inputs(vin, vout).withColumnRenamed(
            "tx_hash", "hash"
        )
    else:
        joined_df = ledger.timestamp_outputs(vout, transactions)
    counts_pdf = (
        joined_df.groupBy("hash", spark_partition_id().alias("task")).count().toPandas()
    )
    assert counts_pdf.groupby("hash")["count"].sum().to_dict() == {
        "hot": 4_000_000,
        "a": 1,
        "b": 4,
    }
    assert counts_pdf.groupby("task")["count"].sum().max() < 1_000_000


def test_small_key_lookup_prunes_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100_000)
    table = buckets.BucketedTable.store(materialize(create_skewed_df(spark)), "id")
    pruned_df = table.near(spark.range(2), "id")
    assert {0, 1} <= (scanned_ids := {row.id for row in pruned_df.collect()}) and len(
        scanned_ids
    ) < NUM_ROWS / 10
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*_bucket", plan)


def test_hot_key_is_tiled_even_when_unmatched(spark):
    right_df = create_literal_df(spark, [[1]], "key bigint")
    assert joins.compute_tile_grids(
        create_skewed_df(spark), right_df, "key", 1000
    ).collect() == [(0, 20, 1)]


def test_reused_dataframe_is_shuffled_once(large_scale):
    aggregated_df = prepare_shuffle_reuse(
        create_skewed_df(large_scale)
        .groupBy("key")
        .agg(F.min("id").alias("a"), F.max("id"))
    )
    union_df = (
        aggregated_df.where("key < 5")
        .select("a")
        .union(aggregated_df.where("key = 7").select("key"))
    )
    assert sorted(row.a for row in union_df.collect()) == [0, 1, 2, 4, 7]
    final_plan = (
        union_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall("- Exchange", final_plan)) == 1


def test_running_total_accumulates_skewed_group_across_partitions(tiny_partitions):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "warm", f"g{rng.randrange(300)}"]), position, amount)
        for position in range(4000)
        for amount in [Decimal(rng.randrange(-(10**15), 10**15)).scaleb(-8)]
    ]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        balance = 0
        expected += [(*row, balance := balance + row[2]) for row in group]
    df = create_literal_df(
        tiny_partitions, rows, "key string, position int, amount decimal(26,8)"
    )
    totals_df = ranking.running_total(
        df, "balance", col("amount"), ["position"], ["key"]
    )
    assert_same_rows(totals_df, expected)
    assert max(get_partition_sizes(totals_df)) < len(rows) / 6


def test_number_rows_is_exact_without_single_partition_sort(tiny_partitions):
    numbered_df = ranking.number_rows(
        create_skewed_df(tiny_partitions), "rank", [desc("key"), "id"]
    )
    rows = sorted(numbered_df.collect(), key=lambda row: (-row.key, row.id))
    assert [row.rank for row in rows] == list(range(1, NUM_ROWS + 1))
    assert max(get_partition_sizes(numbered_df)) < NUM_ROWS / 5


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group_breaks_ties(spark, k):
    df = spark.range(3000).withColumns({"key": col("id") % 2, "score": col("id") % 7})
    expected = [
        (row_id, key, row_id % 7, rank)
        for key in (0, 1)
        for rank, row_id in enumerate(
            sorted(range(key, 3000, 2), key=lambda n: -(n % 7))[:k], 1
        )
    ]
    assert_same_rows(ranking.top_k_per_group(df, "key", "score", "id", k), expected)
