"""Heuristics for distinguishing change outputs from payments.

A transaction must spend its inputs in full, so most return the remainder to the payer, often at a
newly generated address. The ledger does not identify that output. These heuristics follow
Meiklejohn et al., "A Fistful of Bitcoins" (2013), and Nick, "Data-Driven De-Anonymization in
Bitcoin" (2015), and favour precision over recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgerloom.functions.addresses import is_coinbase
from ledgerloom.functions.amounts import total, sum_if
from ledgerloom.functions.dates import utc_day
from ledgerloom.operators import ledger
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize, prepare_shuffle_reuse

# Reasons for classifying an output as change, from strongest to weakest evidence.
PAYER_ADDRESS = "payer_address"
ONLY_FRESH = "only_fresh_address"
BELOW_EVERY_INPUT = "below_every_input"
ONLY_NON_ROUND = "only_uneven_amount"

# Payments tend to be round amounts; the change left after the fee has more decimal places.
_PAYMENT_DECIMAL_PLACES = 3


def detect_change_outputs(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each distinct output with ``is_fresh``, ``is_change`` and the change ``evidence``.

    An output is *fresh* if no earlier transaction paid its address. An output to one of its
    transaction's input addresses is change (``payer_address``). If a transaction has no such
    output, but has at least two outputs and a known input, the first of these rules to match
    exactly one output identifies the change:

    1. The output is fresh (``only_fresh_address``).
    2. The output is fresh and smaller than each of multiple inputs, so an input would have been
       unnecessary if it were the payment (``below_every_input``).
    3. The output is fresh and has more than three decimal places (``only_uneven_amount``).

    Coinbase transactions have no payer and therefore no change.
    """
    return _classify_outputs(vout, vin, transactions).select(
        col("txid").alias("hash"),
        "n",
        "address",
        "value_btc",
        "is_fresh",
        isnotnull("evidence").alias("is_change"),
        "evidence",
    )


def daily_payment_volume(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Split daily volume into minted coins, payer-address change, fresh change and payments."""
    evidence = col("evidence")
    is_coinbase_tx = col("mints")
    return (
        _classify_outputs(vout, vin, transactions)
        .filter(col("tx_time").isNotNull())
        .groupBy(utc_day("tx_time").alias("date"))
        .agg(
            total("value_btc").alias("gross_btc"),
            sum_if(is_coinbase_tx, "value_btc").alias("minted_btc"),
            sum_if(evidence == PAYER_ADDRESS, "value_btc").alias("returned_change_btc"),
            sum_if(evidence != PAYER_ADDRESS, "value_btc").alias("fresh_change_btc"),
            sum_if(evidence.isNull() & ~is_coinbase_tx, "value_btc").alias(
                "payment_btc"
            ),
        )
    )


def _classify_outputs(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    enriched_outputs = materialize(_enrich_outputs(vout, vin, transactions))
    evidence = (
        when(col("mints"), None)
        .when(col("is_payer"), PAYER_ADDRESS)
        .when(col("n") == col("guess.n"), col("guess.evidence"))
    )
    return skew_join(
        enriched_outputs, _infer_fresh_change(enriched_outputs), ["txid"], "left"
    ).withColumn("evidence", evidence)


def _enrich_outputs(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add transaction time, input statistics, ``is_fresh`` and ``is_payer`` to each output."""
    outputs = ledger.reusable_outputs(vout, "address", "value_btc")
    payers = prepare_shuffle_reuse(
        ledger.spent_outputs(vin, outputs)
        .groupBy("txid", "address")
        .agg(count("*").alias("inputs"), F.min("value_btc").alias("least_input"))
    )
    tx_records = union_by_name(
        payers,
        vin.filter(is_coinbase()).select("txid", lit(True).alias("mints")),
        transactions.select(col("tx_hash").alias("txid"), "tx_time"),
    )
    tx_stats = tx_records.groupBy("txid").agg(
        F.sum("inputs").alias("inputs"),
        F.min("least_input").alias("least_input"),
        bool_or("mints").alias("mints"),
        F.min("tx_time").alias("tx_time"),
    )
    tx_outputs = prepare_shuffle_reuse(
        skew_join(ledger.key_outputs_by_txid(outputs), tx_stats, ["txid"], "left")
    )
    first_seen = tx_outputs.groupBy("address").agg(
        F.min("tx_time").alias("tx_time"), lit(True).alias("is_fresh")
    )
    payer_addresses = payers.select("txid", "address", lit(True).alias("is_payer"))
    # Including tx_time in the join key spreads a hot address across many tasks, reducing skew.
    with_fresh_flag = skew_join(tx_outputs, first_seen, ["address", "tx_time"], "left")
    with_payer_flag = skew_join(
        with_fresh_flag, payer_addresses, ["txid", "address"], "left"
    )
    return with_payer_flag.fillna(False, ["is_fresh", "is_payer", "mints"])


def _infer_fresh_change(enriched_outputs: DataFrame) -> DataFrame:
    """Return ``(txid, guess)`` with the index ``n`` and ``evidence`` of the likely fresh change."""

    def find_unique_match(condition: Column, evidence: str) -> Column:
        output_index = F.max(when(condition, col("n")))
        candidate = struct(output_index.alias("n"), lit(evidence).alias("evidence"))
        return when(count_if(condition) == 1, candidate)

    is_fresh = col("is_fresh")
    value = col("value_btc")
    is_below_min_input = (col("inputs") > 1) & (value < col("least_input"))
    candidate = coalesce(
        find_unique_match(is_fresh, ONLY_FRESH),
        find_unique_match(is_fresh & is_below_min_input, BELOW_EVERY_INPUT),
        find_unique_match(
            is_fresh & (value != F.round(value, _PAYMENT_DECIMAL_PLACES)),
            ONLY_NON_ROUND,
        ),
    )
    is_eligible = (count("*") > 1) & ~bool_or("is_payer")
    return (
        enriched_outputs.filter(col("inputs") > 0)
        .groupBy("txid")
        .agg(when(is_eligible, candidate).alias("guess"))
        .filter(col("guess").isNotNull())
    )
