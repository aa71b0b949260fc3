"""Wallet clustering by common-input ownership: co-spent addresses are assumed to share an owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    trim,
)

from ledgerloom.functions.addresses import is_target
from ledgerloom.functions.amounts import total
from ledgerloom.functions.ordering import first_by
from ledgerloom.operators import ledger
from ledgerloom.operators.donors import donations_by_transaction
from ledgerloom.plans.graphs import connected_components
from ledgerloom.plans.joins import skew_join, selective_join
from ledgerloom.plans.ranking import top_k
from ledgerloom.plans.scratch import (
    materialize,
    release,
    prepare_shuffle_reuse,
    materialize_if_expensive,
)


def wallet_clusters(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """Return ``(address, wallet, wallet_size)`` per address. A wallet's ID is its lowest address."""
    input_addresses = materialize(ledger.spending_addresses(vin, vout).distinct())
    # Use numeric IDs during graph contraction because they are much smaller than addresses.
    node_ids = materialize(
        input_addresses.select("address")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    input_nodes = prepare_shuffle_reuse(
        skew_join(input_addresses, node_ids, ["address"]).select("txid", "node")
    )
    # Linking a transaction's addresses to one of them gives the same components as all pairs would.
    hub_nodes = input_nodes.groupBy("txid").agg(F.min("node").alias("target"))
    edges = skew_join(input_nodes, hub_nodes, ["txid"]).select(
        col("node").alias("source"), "target"
    )
    members = prepare_shuffle_reuse(
        connected_components(edges).join(node_ids, "node").drop("node")
    )
    release(input_addresses)
    wallets = members.groupBy("component").agg(
        F.min("address").alias("wallet"), count("*").alias("wallet_size")
    )
    addresses = ledger.filter_outputs_with_address(vout).select("address").distinct()
    return addresses.join(
        skew_join(members, wallets, ["component"]), "address", "left"
    ).select(
        "address",
        coalesce("wallet", "address").alias("wallet"),
        coalesce("wallet_size", lit(1)).alias("wallet_size"),
    )


def infer_wallet_owners(wallets: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each labelled wallet's most common owner name to all of its addresses.

    ``wallets`` comes from ``wallet_clusters``. Names are trimmed and lowercased before comparison.
    """
    wallets = materialize_if_expensive(wallets.select("address", "wallet"))
    cleaned_labels = (
        labels.select("address", lower(trim("owner_name")).alias("owner_name"))
        .filter(col("owner_name") != "")
        .distinct()
    )
    owners = (
        skew_join(cleaned_labels, wallets, ["address"])
        .groupBy("wallet", "owner_name")
        .agg(count("*").alias("votes"))
        .groupBy("wallet")
        .agg(
            first_by(["owner_name", "votes"], -col("votes"), "owner_name").alias(
                "winner"
            ),
            (count("*") - 1).alias("rival_names"),
        )
    )
    labelled_addresses = (
        cleaned_labels.select("address").distinct().withColumn("has_claim", lit(True))
    )
    return (
        skew_join(wallets, owners, ["wallet"])
        .join(labelled_addresses, "address", "left")
        .select(
            "address",
            "winner.*",
            "rival_names",
            isnotnull("has_claim").alias("is_labelled"),
        )
    )


def top_donor_wallets(
    wallets: DataFrame, vout: DataFrame, vin: DataFrame, target: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` wallets by amount donated to the target, excluding its own change.

    ``wallets`` comes from ``wallet_clusters``.
    """
    # A transaction's input addresses share a wallet, so any of them works as the join key.
    donations = (
        ledger.outputs_spent_by(
            donations_by_transaction(vout, target),
            vin,
            ledger.filter_outputs_with_address(vout),
        )
        .groupBy("txid", "gift_btc")
        .agg(
            F.min("address").alias("funder"),
            bool_or(is_target(target)).alias("is_change"),
        )
        .filter(~col("is_change"))
        .groupBy(col("funder").alias("address"))
        .agg(count("*").alias("donations"), F.sum("gift_btc").alias("gift_btc"))
    )
    totals = (
        selective_join(wallets, donations, ["address"])
        .groupBy("wallet", "wallet_size")
        .agg(
            F.sum("donations").alias("donations"),
            total("gift_btc").alias("donated_btc"),
        )
    )
    return top_k(totals, "donated_btc", "wallet", k)
