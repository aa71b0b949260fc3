"""Fund flows between senders and receivers across the ledger. Duplicate rows are counted once.

Transactions do not map inputs to outputs, so each sender is assumed to fund each receiver in
proportion to the sender's share of the input value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from ledgerloom.functions.addresses import coalesce_unknown
from ledgerloom.functions.amounts import safe_divide
from ledgerloom.functions.dates import utc_month
from ledgerloom.functions.hashes import pack_hashes
from ledgerloom.operators import ledger
from ledgerloom.operators.labels import get_latest_categories
from ledgerloom.plans.joins import MAX_FAN_OUT, skew_join, merge_duplicates, tiled_join
from ledgerloom.plans.page_rank import build_link_layers, page_rank
from ledgerloom.plans.scratch import (
    materialize,
    prepare_shuffle_reuse,
    materialize_if_expensive,
)


def address_flows(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """Return ``(from_address, to_address, tx_count, flow_btc)`` for each sender-receiver pair."""
    outputs = ledger.packed_outputs(
        ledger.filter_outputs_with_value(vout), "address", "value_btc"
    )
    senders, receivers = _get_senders_and_receivers(outputs, vin, "address")
    return _sum_flows(
        tiled_join(senders, receivers, "txid"), "from_address", "to_address"
    )


def category_flows(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute monthly flows between owner categories, using each address's latest category."""
    outputs = ledger.packed_outputs(
        ledger.filter_outputs_with_value(vout), "address", "value_btc"
    )
    categorised = skew_join(
        outputs, get_latest_categories(labels), ["address"], "left"
    ).drop("address")
    senders, receivers = _get_senders_and_receivers(
        materialize_if_expensive(categorised), vin, "category"
    )
    senders_with_time = ledger.with_tx_time(
        senders, pack_hashes(transactions, "tx_hash")
    )
    senders_with_month = senders_with_time.withColumn("month", utc_month("tx_time"))
    # Each side has one row per transaction and category, so only many categories require tiling.
    if labels.select("category").distinct().count() > MAX_FAN_OUT:
        pairs = tiled_join(senders_with_month.drop("tx_time"), receivers, "txid")
    else:
        pairs = senders_with_month.join(receivers, "txid")
    return _sum_flows(pairs, "month", "from_category", "to_category")


def address_rank(
    vout: DataFrame, vin: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank and link counts of each address in the sender-to-receiver graph."""
    # Build and traverse the graph with numeric node IDs, which sort much faster than addresses.
    addresses = ledger.filter_outputs_with_address(vout).select("address").distinct()
    node_ids = materialize(addresses.withColumn("node", monotonically_increasing_id()))
    outputs = ledger.packed_outputs(ledger.filter_outputs_with_address(vout), "address")
    node_outputs = materialize_if_expensive(
        skew_join(outputs, node_ids, ["address"]).drop("address")
    )

    spent_outputs = skew_join(
        ledger.non_coinbase_inputs(ledger.packed_inputs(vin)),
        node_outputs,
        ledger.OUTPUT_KEY,
    )
    senders = spent_outputs.select("txid", col("node").alias("source")).distinct()
    target_nodes = ledger.key_outputs_by_txid(node_outputs).select(
        "txid", col("node").alias("target")
    )
    receivers = merge_duplicates(
        target_nodes, target_nodes.columns, lambda df: df.distinct()
    )
    ranks = page_rank(
        build_link_layers(senders, receivers, "txid"), iterations, damping
    )
    return node_ids.join(ranks, "node").drop("node")


def _get_senders_and_receivers(
    outputs: DataFrame, vin: DataFrame, group_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return sender ``share`` and receiver ``paid_btc`` per transaction and ``group_column``."""
    sender_totals = prepare_shuffle_reuse(
        ledger.spent_outputs(ledger.packed_inputs(vin), outputs)
        .groupBy("txid", coalesce_unknown(group_column).alias(f"from_{group_column}"))
        .agg(F.sum("value_btc").alias("spent_btc"))
    )
    tx_totals = sender_totals.groupBy("txid").agg(
        F.sum("spent_btc").alias("funding_btc")
    )
    senders = skew_join(
        sender_totals, tx_totals.filter(col("funding_btc") > 0), ["txid"]
    ).select(
        "txid",
        f"from_{group_column}",
        safe_divide("spent_btc", "funding_btc").alias("share"),
    )
    receivers = (
        ledger.key_outputs_by_txid(outputs)
        .groupBy("txid", coalesce_unknown(group_column).alias(f"to_{group_column}"))
        .agg(F.sum("value_btc").cast("double").alias("paid_btc"))
    )
    return senders, receivers


def _sum_flows(pairs: DataFrame, *keys: str) -> DataFrame:
    flow = col("share") * col("paid_btc")
    return pairs.groupBy(*keys).agg(
        count("*").alias("tx_count"), F.sum(flow).alias("flow_btc")
    )
