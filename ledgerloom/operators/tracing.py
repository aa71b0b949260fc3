"""Fund tracing across the transaction graph. Duplicate rows are counted once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from ledgerloom.functions.addresses import (
    references_output,
    is_coinbase,
    is_target,
    coalesce_unknown,
)
from ledgerloom.functions.amounts import TOTAL_TYPE, safe_divide, total
from ledgerloom.operators import ledger
from ledgerloom.operators.donors import outputs_to_address
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.plans import graphs
from ledgerloom.plans.joins import skew_join, prefilter_join
from ledgerloom.plans.scratch import materialize


def donation_ancestry(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Return every upstream transaction that funded the target, at any depth.

    ``hops`` is the shortest distance from a payment to the target.
    """
    start_nodes = outputs_to_address(vout, target).select(col("hash").alias("node"))
    parent_edges = vin.filter(references_output()).select(
        col("txid").alias("source"), col("tx_hash").alias("target")
    )
    coinbase_txs = vin.filter(is_coinbase()).select("txid").distinct()
    return (
        graphs.shortest_hops(start_nodes, parent_edges)
        .join(coinbase_txs, col("node") == col("txid"), "left")
        .select(
            col("node").alias("tx_hash"), "hops", isnotnull("txid").alias("is_minting")
        )
    )


def trace_donated_funds(
    vout: DataFrame, vin: DataFrame, target: str, hops: int = 5
) -> DataFrame:
    """Trace the target's funds to the addresses they reach after 1 to ``hops`` spends.

    Each transaction allocates its traced funds to its outputs in proportion to their value. Funds
    that return to the target are dropped, since they are already traced from there.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    positive_outputs = vout.filter(col("value_btc") > 0)
    outputs = ledger.reusable_outputs(
        positive_outputs.withColumn("is_target", is_target(target)),
        "value_btc",
        "is_target",
    )
    tx_totals = (
        ledger.key_outputs_by_txid(outputs)
        .groupBy("txid")
        .agg(F.sum("value_btc").alias("paid_btc"))
    )
    # The value propagated between transactions is the traced amount per BTC of output.
    spend_edges = materialize(
        skew_join(ledger.spent_outputs(vin, outputs), tx_totals, ["txid"]).select(
            col("hash").alias("source"),
            col("txid").alias("target"),
            safe_divide("value_btc", "paid_btc").alias("weight"),
            "is_target",
        )
    )
    first_hop = (
        spend_edges.filter("is_target")
        .groupBy(col("target").alias("node"))
        .agg(F.sum("weight").alias("amount"))
    )
    propagate = partial(graphs.spread, spend_edges.filter(~col("is_target")))
    # One row per transaction, holding at most ``hops`` amounts.
    reached_txs = (
        graphs.unroll(first_hop, propagate, hops - 1)
        .groupBy(col("node").alias("hash"))
        .agg(
            collect_list(struct((col("step") + 1).alias("hop"), "amount")).alias(
                "arrivals"
            )
        )
    )

    recipient_outputs, reached_txs = prefilter_join(
        positive_outputs.filter(~is_target(target)), reached_txs, ["hash"]
    )
    return (
        skew_join(
            ledger.distinct_outputs(recipient_outputs, "address", "value_btc"),
            reached_txs,
            ["hash"],
        )
        .select("address", "value_btc", inline("arrivals"))
        .groupBy("hop", coalesce_unknown("address"))
        .agg(
            count("*").alias("outputs"),
            F.sum(col("amount") * col("value_btc")).alias("traced_btc"),
        )
    )


def peel_chains(vout: DataFrame, vin: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find peel chains, in which each step makes a payment and the next spends the remainder.

    A step is a transaction with one input and two outputs, the larger of which is the remainder.
    """
    steps = materialize(_find_peel_steps(vout, vin))
    metric_columns = ["step_count", "paid_btc", "volume_btc"]
    # If several steps spend the same remainder, use the lowest ``txid`` as the successor.
    successors = steps.groupBy(*OUTPUT_KEY).agg(
        F.min(struct(col("txid").alias("target"), *metric_columns)).alias("follower")
    )
    remainders = steps.select(col("txid").alias("hash"), col("remainder").alias("n"))
    edges = remainders.join(successors, OUTPUT_KEY).select(
        col("hash").alias("source"), "follower.*"
    )
    paths = steps.select(
        col("txid").alias("source"), col("txid").alias("target"), *metric_columns
    )
    return (
        graphs.build_full_chains(paths, edges)
        .filter(col("step_count") >= min_steps)
        .withColumnsRenamed({"source": "first_tx", "target": "last_tx"})
    )


def _find_peel_steps(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """Return each peel step with its spent output ``(hash, n)`` and its ``remainder`` index."""
    output_ref = struct(*OUTPUT_KEY)
    single_input_txs = (
        ledger.input_references(vin)
        .groupBy("txid")
        .agg(F.min(output_ref).alias("spent"), F.max(output_ref).alias("other"))
        .filter(col("spent") == col("other"))
    )
    value = col("value_btc")
    is_tie = F.min(value) == F.max(value)
    two_output_txs = (
        ledger.key_outputs_by_txid(ledger.distinct_outputs(vout, "value_btc"))
        .groupBy("txid")
        .agg(
            ((count("*") == 2) & (count(value) == 2)).alias("qualifies"),
            when(is_tie, F.min("n")).otherwise(max_by("n", value)).alias("remainder"),
            F.min(value).cast(TOTAL_TYPE).alias("paid_btc"),
            total(value).alias("volume_btc"),
        )
        .filter("qualifies")
    )
    initial_step_count = lit(1).cast("bigint").alias("step_count")
    return single_input_txs.join(two_output_txs, "txid").select(
        "txid", "spent.*", "remainder", initial_step_count, "paid_btc", "volume_btc"
    )
