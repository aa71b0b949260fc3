"""Ledger volume breakdowns. Each output is counted once, at its earliest timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_add,
)

from ledgerloom.functions.addresses import is_coinbase
from ledgerloom.functions.amounts import coalesce_zero, safe_divide, total, sum_if
from ledgerloom.functions.dates import SECONDS_PER_DAY, format_month, utc_day, utc_month
from ledgerloom.operators import ledger
from ledgerloom.operators.series import join_as_of
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.ranking import top_k_per_group
from ledgerloom.plans.scratch import prepare_shuffle_reuse


def daily_volume_without_change(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame
) -> DataFrame:
    """Split each day's volume into minted, change and transferred amounts.

    Change is the amount a transaction pays back to one of its input addresses.
    """
    outputs = ledger.reusable_outputs(vout, "address", "value_btc")
    spent_outputs = skew_join(
        ledger.non_coinbase_inputs(vin), outputs, ledger.OUTPUT_KEY
    )
    by_address = (
        union_by_name(
            ledger.key_outputs_by_txid(outputs).select(
                "txid", "address", coalesce_zero("value_btc").alias("btc")
            ),
            spent_outputs.select(
                "txid", "address", col("address").isNotNull().alias("is_payer")
            ),
            vin.filter(is_coinbase()).select("txid", lit(True).alias("mints")),
        )
        .groupBy("txid", "address")
        .agg(
            F.sum("btc").alias("paid_btc"),
            (count_if("is_payer") > 0).alias("is_payer"),
            (count_if("mints") > 0).alias("mints"),
        )
    )
    by_transaction = (
        by_address.groupBy("txid")
        .agg(
            sum_if(col("is_payer"), "paid_btc").alias("returned_btc"),
            sum_if(~col("is_payer"), "paid_btc").alias("passed_on_btc"),
            F.sum("paid_btc").alias("paid_btc"),
            bool_or("mints").alias("mints"),
        )
        .filter(col("paid_btc").isNotNull())
    )
    return (
        by_transaction.join(ledger.transaction_times(transactions), "txid")
        .groupBy(utc_day("tx_time").alias("date"))
        .agg(
            total("paid_btc").alias("gross_btc"),
            sum_if(col("mints"), "paid_btc").alias("minted_btc"),
            sum_if(~col("mints"), "returned_btc").alias("change_btc"),
            sum_if(~col("mints"), "passed_on_btc").alias("transferred_btc"),
        )
    )


def monthly_volume_in_fiat(
    transactions: DataFrame, vout: DataFrame, prices: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Compute monthly volume in BTC, USD and GBP using the price and FX rate as of each day."""
    daily_volume = (
        ledger.transaction_volumes(vout)
        .join(ledger.transaction_times(transactions), "txid")
        .groupBy(utc_day("tx_time").alias("date"))
        .agg(total("volume_btc").alias("btc"))
    )
    usd = col("btc").cast("double") * col("value_usd")
    gbp = usd * col("gbp_per_usd").cast("double")
    return (
        join_as_of(
            join_as_of(daily_volume, prices, "value_usd"), fx_rates, "gbp_per_usd"
        )
        .groupBy(format_month(col("date")).alias("month"))
        .agg(
            total("btc").alias("volume_btc"),
            F.sum(usd).alias("volume_usd"),
            F.sum(gbp).alias("volume_gbp"),
            sum_if(gbp.isNull(), "btc").alias("unconverted_btc"),
        )
    )


def monthly_top_receivers(
    transactions: DataFrame, vout: DataFrame, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` addresses by amount received, with their share of volume."""
    outputs = ledger.distinct_outputs(
        ledger.filter_outputs_with_address(ledger.filter_outputs_with_value(vout)),
        "address",
        "value_btc",
    )
    address_totals = prepare_shuffle_reuse(
        ledger.with_tx_time(ledger.key_outputs_by_txid(outputs), transactions)
        .groupBy(utc_month("tx_time").alias("month"), "address")
        .agg(count("*").alias("outputs"), total("value_btc").alias("received_btc"))
    )
    month_totals = address_totals.groupBy("month").agg(
        F.sum("received_btc").alias("month_btc")
    )
    share = safe_divide("received_btc", "month_btc").alias("share")
    return (
        top_k_per_group(address_totals, "month", "received_btc", "address", k)
        .join(month_totals, "month")
        .select("month", "rank", "address", "outputs", "received_btc", share)
    )


def daily_coin_age(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame
) -> DataFrame:
    """Compute daily coin days destroyed (value times age) and the mean age of the spent coins."""
    tx_times = prepare_shuffle_reuse(ledger.transaction_times(transactions), ["txid"])
    outputs = ledger.distinct_outputs(
        ledger.filter_outputs_with_value(vout), "value_btc"
    )
    timestamped_outputs = skew_join(
        outputs, tx_times.toDF("hash", "paid_time"), ["hash"]
    )
    age_seconds = greatest(col("tx_time") - col("paid_time"), lit(0))
    coin_days = F.sum(col("value_btc").cast("double") * age_seconds) / SECONDS_PER_DAY
    return (
        skew_join(ledger.spent_outputs(vin, timestamped_outputs), tx_times, ["txid"])
        .groupBy(utc_day("tx_time").alias("date"))
        .agg(
            count("*").alias("inputs"),
            total("value_btc").alias("spent_btc"),
            coin_days.alias("coin_days"),
        )
        .withColumn("mean_age_days", safe_divide("coin_days", "spent_btc"))
    )


def block_summary(
    blocks: DataFrame, transactions: DataFrame, vout: DataFrame
) -> DataFrame:
    """Return each block's transaction count, volume and time since the previous block height."""
    block_txs = transactions.filter(col("block_hash").isNotNull()).select(
        "block_hash", col("tx_hash").alias("txid")
    )
    block_totals = (
        skew_join(
            block_txs.distinct(), ledger.transaction_volumes(vout), ["txid"], "left"
        )
        .groupBy("block_hash")
        .agg(count("*").alias("tx_count"), F.sum("volume_btc").alias("volume_btc"))
    )
    previous_block_times = blocks.groupBy(
        try_add("height", lit(1)).alias("height")
    ).agg(F.min("block_time").alias("time_below"))
    headers = blocks.select("block_hash", "height", "block_time").dropDuplicates(
        ["block_hash"]
    )
    return skew_join(
        headers.join(block_totals, "block_hash", "left"),
        previous_block_times,
        ["height"],
        "left",
    ).select(
        "block_hash",
        "height",
        "block_time",
        coalesce("tx_count", lit(0)).alias("tx_count"),
        coalesce_zero("volume_btc").alias("volume_btc"),
        (col("block_time") - col("time_below")).alias("gap_seconds"),
    )
