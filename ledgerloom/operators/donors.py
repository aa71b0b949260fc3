"""Identify the donors to a target address and measure their contributions in two ways.

The *classic total* credits a donor with the full value of every input of a transaction that pays
the target, once per output to the target and once per duplicate row. It includes change and
fees, so it overstates donations. The *attributed* amount allocates only what the target received,
and counts duplicate rows once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
    stack,
    when,
)

from ledgerloom.functions.addresses import is_target, coalesce_unknown
from ledgerloom.functions.amounts import safe_divide, multiply_amount, total
from ledgerloom.functions.dates import utc_day, utc_month
from ledgerloom.operators import ledger
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.operators.series import join_as_of
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join, selective_join, prefilter_join, tiled_join
from ledgerloom.plans.ranking import number_rows, top_k, top_k_per_group
from ledgerloom.plans.scratch import prepare_shuffle_reuse, materialize_if_expensive


def outputs_to_address(vout: DataFrame, target: str) -> DataFrame:
    """Return the outputs whose address contains ``target`` (case-sensitive)."""
    return vout.filter(is_target(target))


def funding_inputs(target_outputs: DataFrame, vin: DataFrame) -> DataFrame:
    """Return ``(txid, hash, n, pairings)`` for each input of a transaction with target outputs.

    ``pairings`` is the number of those outputs, used as a weight instead of duplicating the row.
    """
    output_counts = (
        ledger.key_outputs_by_txid(target_outputs)
        .groupBy("txid")
        .agg(count("*").alias("pairings"))
    )
    return selective_join(ledger.input_references(vin), output_counts, ["txid"])


def total_by_address(inputs: DataFrame, vout: DataFrame) -> DataFrame:
    """Aggregate the outputs spent by ``funding_inputs`` into ``(address, pairings, total_btc)``."""
    output_weights = inputs.groupBy(*OUTPUT_KEY).agg(
        F.sum("pairings").alias("pairings")
    )
    vout, output_weights = prefilter_join(vout, output_weights, OUTPUT_KEY)
    return (
        skew_join(_aggregate_duplicate_outputs(vout), output_weights, OUTPUT_KEY)
        .groupBy("address")
        .agg(
            F.sum(col("copies") * col("pairings")).alias("pairings"),
            total(multiply_amount("btc", "pairings")).alias("total_btc"),
        )
    )


def donor_totals(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Compute the classic total for each donor. The target can appear as its own donor."""
    return total_by_address(funding_inputs(outputs_to_address(vout, target), vin), vout)


def rank_top_totals(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` as ``(rank, address, total_btc)``; ties go to the lowest address."""
    return top_k(totals.select("address", "total_btc"), "total_btc", "address", k)


def top_donors(vout: DataFrame, vin: DataFrame, target: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` donors by classic total."""
    return rank_top_totals(donor_totals(vout, vin, target), k)


def top_donors_per_recipient(
    vout: DataFrame, vin: DataFrame, recipients: DataFrame, k: int = 10
) -> DataFrame:
    """Return each recipient's ``top_donors`` as ``(recipient, rank, donor, total_btc)``.

    ``recipients`` must contain distinct addresses.
    """
    recipient_txs = materialize_if_expensive(
        selective_join(ledger.key_outputs_by_txid(vout), recipients, ["address"])
        .groupBy("txid", col("address").alias("recipient"))
        .agg(count("*").alias("pairings"))
    )
    inputs = selective_join(
        ledger.non_coinbase_inputs(vin),
        recipient_txs.select("txid").distinct(),
        ["txid"],
    )
    vout, inputs = prefilter_join(vout, inputs, OUTPUT_KEY)
    donor_inputs = (
        skew_join(inputs, _aggregate_duplicate_outputs(vout), OUTPUT_KEY)
        .groupBy("txid", col("address").alias("donor"))
        .agg(total("btc").alias("input_btc"))
    )
    totals = (
        tiled_join(donor_inputs, recipient_txs, "txid")
        .groupBy("recipient", "donor")
        .agg(total(multiply_amount("input_btc", "pairings")).alias("total_btc"))
    )
    ranked = top_k_per_group(totals, "recipient", "total_btc", "donor", k)
    return ranked.select("recipient", "rank", "donor", "total_btc")


def donations_by_transaction(vout: DataFrame, target: str) -> DataFrame:
    """Return ``(txid, gift_btc, target_outputs)`` for each transaction that pays the target."""
    target_outputs = ledger.distinct_outputs(
        outputs_to_address(vout, target), "value_btc"
    )
    return (
        ledger.key_outputs_by_txid(target_outputs)
        .groupBy("txid")
        .agg(total("value_btc").alias("gift_btc"), count("*").alias("target_outputs"))
    )


def attributed_donations(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Allocate each donation to its funding addresses in proportion to their input value."""
    return _build_attribution(vout, vin, target).select(
        "txid", "address", "input_btc", "donated_btc"
    )


def external_donations(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Return ``(txid, address, donated_btc)`` for the shares attributed to known external donors.

    Transactions that spend the target's outputs are excluded as change, even if other addresses
    also fund them. The share of an input without an address is left unattributed.
    """
    donor_inputs = prepare_shuffle_reuse(
        ledger.outputs_spent_by(
            donations_by_transaction(ledger.filter_outputs_with_value(vout), target),
            vin,
            vout,
        )
        .groupBy("txid", "gift_btc", "address")
        .agg(total("value_btc").alias("input_btc"))
    )
    tx_totals = donor_inputs.groupBy("txid").agg(
        total("input_btc").alias("spent_btc"),
        bool_or(is_target(target)).alias("is_own"),
    )
    known_donors = ledger.filter_outputs_with_address(donor_inputs).filter(
        col("input_btc") > 0
    )
    attributed_btc = col("gift_btc").cast("double") * safe_divide(
        "input_btc", "spent_btc"
    )
    return skew_join(known_donors, tx_totals.filter(~col("is_own")), ["txid"]).select(
        "txid", "address", attributed_btc.alias("donated_btc")
    )


def donations_in_fiat(
    donations: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Convert ``attributed_donations`` to GBP using the price and FX rate as of each date.

    Donations with no date, price or rate are kept with a null value.
    """
    with_time = ledger.with_tx_time_for_subset(donations, transactions, "left")
    with_price = join_as_of(
        with_time.withColumn("date", utc_day("tx_time")), prices, "value_usd"
    )
    donated_gbp = (
        col("donated_btc") * col("value_usd") * col("gbp_per_usd").cast("double")
    )
    return join_as_of(with_price, fx_rates, "gbp_per_usd").select(
        "txid",
        "address",
        "date",
        "donated_btc",
        col("value_usd").alias("price_usd"),
        "gbp_per_usd",
        donated_gbp.alias("donated_gbp"),
    )


def top_donors_in_fiat(fiat_donations: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` donors by the total GBP value of their ``donations_in_fiat``."""
    unvalued_btc = when(col("donated_gbp").isNull(), col("donated_btc")).otherwise(0.0)
    totals = fiat_donations.groupBy("address").agg(
        count("*").alias("donations"),
        F.sum("donated_btc").alias("donated_btc"),
        F.sum(unvalued_btc).alias("unvalued_btc"),
        F.sum("donated_gbp").alias("donated_gbp"),
    )
    return top_k(totals, "donated_gbp", "address", k)


def donor_measures(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Return each donor's input, classic and attributed totals and exact ranks by the first two."""
    donors = (
        _build_attribution(vout, vin, target)
        .groupBy("address")
        .agg(
            count("*").alias("donations"),
            total("input_btc").alias("input_btc"),
            total(multiply_amount("input_btc", "target_outputs")).alias("paired_btc"),
            F.sum("donated_btc").alias("attributed_btc"),
        )
    )
    # Unpivot to two rows per donor so that both rankings share one sort, then pivot back.
    stacked_totals = stack(
        lit(2), lit("paired"), "paired_btc", lit("input"), "input_btc"
    )
    unpivoted = donors.select("*", stacked_totals.alias("ranking", "btc"))
    ranked = number_rows(unpivoted, "rank", [desc("btc"), "address"], ["ranking"])
    measure_aggs = [
        first(name).alias(name) for name in donors.columns if name != "address"
    ]
    rank_aggs = [
        F.max(when(col("ranking") == ranking, col("rank"))).alias(f"{ranking}_rank")
        for ranking in ("paired", "input")
    ]
    return ranked.groupBy("address").agg(*measure_aggs, *rank_aggs)


def donor_totals_without_change(
    vout: DataFrame, vin: DataFrame, classified_outputs: DataFrame, target: str
) -> DataFrame:
    """Return each donor's input total, change received and net amount spent on donations.

    ``classified_outputs`` comes from ``change.detect_change_outputs``. A transaction's change is
    allocated to its donors in the same proportions as the donation. Transactions funded by the
    target itself are excluded.
    """
    attribution = prepare_shuffle_reuse(_build_attribution(vout, vin, target))
    donations = attribution.groupBy("txid").agg(
        bool_or(is_target(target)).alias("is_own")
    )
    change_totals = (
        ledger.key_outputs_by_txid(
            classified_outputs.filter(col("is_change") & ~is_target(target))
        )
        .groupBy("txid")
        .agg(F.sum("value_btc").cast("double").alias("returned_btc"))
    )
    with_change = (
        donations.filter(~col("is_own")).join(change_totals, "txid", "left").fillna(0.0)
    )
    return (
        skew_join(attribution, with_change, ["txid"])
        .groupBy("address")
        .agg(
            count("*").alias("donations"),
            total("input_btc").alias("input_btc"),
            F.sum(col("returned_btc") * safe_divide("input_btc", "spent_btc")).alias(
                "change_btc"
            ),
        )
        .withColumn("net_btc", col("input_btc") - col("change_btc"))
    )


def donations_by_month(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame, target: str
) -> DataFrame:
    """Return the target's monthly income, donors and new donors, excluding its own change."""
    donations = materialize_if_expensive(
        ledger.with_tx_time_for_subset(
            donations_by_transaction(vout, target), transactions
        ).select("txid", "gift_btc", utc_month("tx_time").alias("month"))
    )
    spent_outputs = ledger.outputs_spent_by(
        donations, vin, ledger.filter_outputs_with_address(vout)
    )
    input_addresses = materialize_if_expensive(
        spent_outputs.select("txid", "month", "address")
    )
    self_funded_txids = (
        input_addresses.filter(is_target(target)).select("txid").distinct()
    )

    first_month = F.min("month").over(Window.partitionBy("address"))
    donor_months = (
        skew_join(input_addresses, self_funded_txids, ["txid"], "left_anti")
        .select("address", "month")
        .distinct()
        .select("month", (col("month") == first_month).alias("is_new"))
    )
    return (
        union_by_name(
            donations.join(self_funded_txids, "txid", "left_anti"), donor_months
        )
        .groupBy("month")
        .agg(
            count("txid").alias("donations"),
            total("gift_btc").alias("received_btc"),
            count("is_new").alias("donors"),
            count_if("is_new").alias("new_donors"),
        )
    )


def target_outflows(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame, target: str
) -> DataFrame:
    """Return the transaction count, total and date range for each address paid by the target."""
    target_outputs = ledger.distinct_outputs(outputs_to_address(vout, target))
    spending_txids = (
        selective_join(ledger.non_coinbase_inputs(vin), target_outputs, OUTPUT_KEY)
        .select("txid")
        .distinct()
    )
    spending_txs = ledger.with_tx_time_for_subset(spending_txids, transactions, "left")
    payments = selective_join(
        ledger.key_outputs_by_txid(vout.filter(~is_target(target))),
        spending_txs,
        ["txid"],
    )
    return (
        payments.distinct()
        .groupBy(coalesce_unknown("address"))
        .agg(
            count_distinct("txid").alias("tx_count"),
            total("value_btc").alias("paid_btc"),
            F.min(utc_day("tx_time")).alias("first_date"),
            F.max(utc_day("tx_time")).alias("last_date"),
        )
    )


def _aggregate_duplicate_outputs(vout: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and summed value (``btc``) per output and address."""
    return (
        ledger.filter_outputs_with_address(ledger.filter_outputs_with_value(vout))
        .groupBy(*OUTPUT_KEY, "address")
        .agg(count("*").alias("copies"), F.sum("value_btc").alias("btc"))
    )


def _build_attribution(vout: DataFrame, vin: DataFrame, target: str) -> DataFrame:
    """Expand ``donations_by_transaction`` to one row per donation and funding address."""
    vout = ledger.filter_outputs_with_value(vout)
    donor_inputs = prepare_shuffle_reuse(
        ledger.outputs_spent_by(donations_by_transaction(vout, target), vin, vout)
        .groupBy("txid", "gift_btc", "target_outputs", coalesce_unknown("address"))
        .agg(total("value_btc").alias("input_btc"))
    )
    tx_totals = donor_inputs.groupBy("txid").agg(F.sum("input_btc").alias("spent_btc"))
    attributed_btc = col("gift_btc").cast("double") * safe_divide(
        "input_btc", "spent_btc"
    )
    with_totals = skew_join(
        donor_inputs, tx_totals.filter(col("spent_btc") > 0), ["txid"]
    )
    return with_totals.withColumn("donated_btc", attributed_btc)
