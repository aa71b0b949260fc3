"""Address balances, statements and activity. Duplicate rows are counted once."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, datediff, lit

from ledgerloom.functions.amounts import TOTAL_TYPE, safe_divide, total, sum_if
from ledgerloom.functions.dates import utc_day, utc_month, within_days
from ledgerloom.functions.hashes import pack_hashes, unpack_hash
from ledgerloom.operators import ledger
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.ranking import number_rows, running_total
from ledgerloom.plans.scratch import materialize_counted, prepare_shuffle_reuse


def address_balances(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """Return each address's balance and the count and value of its received and spent outputs."""
    outputs = ledger.distinct_outputs(
        ledger.filter_outputs_with_address(vout), "address", "value_btc"
    )
    spent_keys = (
        ledger.non_coinbase_inputs(vin)
        .select(*OUTPUT_KEY)
        .distinct()
        .withColumn("is_named", lit(True))
    )
    is_spent = col("is_named").isNotNull()
    return (
        outputs.join(spent_keys, OUTPUT_KEY, "left")
        .groupBy("address")
        .agg(
            count("*").alias("outputs"),
            count_if(is_spent).alias("spent_outputs"),
            total("value_btc").alias("received_btc"),
            sum_if(is_spent, "value_btc").alias("spent_btc"),
            sum_if(~is_spent, "value_btc").alias("balance_btc"),
        )
    )


def address_statements(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return credits, debits and the running balance per address and timestamped transaction."""
    valid_outputs = ledger.filter_outputs_with_address(
        ledger.filter_outputs_with_value(vout)
    )
    outputs = ledger.packed_outputs(valid_outputs, "address", "value_btc")
    vin = ledger.packed_inputs(vin)
    transactions = pack_hashes(transactions, "tx_hash")
    credits_and_debits = union_by_name(
        ledger.key_outputs_by_txid(outputs).withColumnRenamed("value_btc", "credit"),
        ledger.spent_outputs(vin, outputs).withColumnRenamed("value_btc", "debit"),
    )
    entries = credits_and_debits.groupBy("address", "txid").agg(
        total("credit").alias("received_btc"), total("debit").alias("spent_btc")
    )
    entries_with_time = ledger.with_tx_time(entries, transactions).select(
        "address", col("txid").alias("tx_hash"), "tx_time", "received_btc", "spent_btc"
    )
    net_btc = col("received_btc") - col("spent_btc")
    tx_hash = unpack_hash(col("tx_hash"))
    statements = running_total(
        entries_with_time,
        "balance_btc",
        net_btc.cast(TOTAL_TYPE),
        ["tx_time", tx_hash],
        ["address"],
    )
    return statements.withColumn("tx_hash", tx_hash)


def unspent_outputs(
    vout: DataFrame, vin: DataFrame, transactions: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the unspent outputs (UTXOs) at the end of a UTC day, with their age in days."""
    txs_to_date = transactions.filter(within_days("tx_time", end=as_of_date))
    tx_times = prepare_shuffle_reuse(ledger.transaction_times(txs_to_date), ["txid"])
    spent_keys = (
        skew_join(ledger.non_coinbase_inputs(vin), tx_times, ["txid"])
        .select(*OUTPUT_KEY)
        .distinct()
    )
    outputs = ledger.distinct_outputs(vout, "address", "value_btc")
    unspent = outputs.join(spent_keys, OUTPUT_KEY, "left_anti")
    return skew_join(
        unspent, tx_times.withColumnRenamed("txid", "hash"), ["hash"]
    ).select(
        *outputs.columns,
        datediff(lit(as_of_date), utc_day("tx_time")).alias("age_days")
    )


def balance_concentration(vout: DataFrame, vin: DataFrame) -> DataFrame:
    """Bucket addresses with a positive balance into exact percentiles, lowest balance first."""
    balances = address_balances(vout, vin).select("address", "balance_btc")
    holders, holder_count = materialize_counted(balances.filter(col("balance_btc") > 0))
    ranked = number_rows(holders, "position", ["balance_btc", "address"])
    percentile = call_function("div", 100 * col("position") - 1, lit(holder_count)) + 1
    buckets = ranked.groupBy(percentile.cast("int").alias("percentile")).agg(
        count("*").alias("addresses"),
        F.min("balance_btc").alias("min_balance_btc"),
        F.max("balance_btc").alias("max_balance_btc"),
        total("balance_btc").alias("total_btc"),
    )
    cumulative_window = Window.orderBy("percentile")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    balance_sum = F.sum("total_btc")
    return buckets.withColumn(
        "cumulative_share",
        safe_divide(
            balance_sum.over(cumulative_window), balance_sum.over(unbounded_window)
        ),
    )


def address_cohorts(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame
) -> DataFrame:
    """Compute monthly retention for cohorts of addresses grouped by their first active month."""
    outputs = ledger.reusable_outputs(
        ledger.filter_outputs_with_address(vout), "address"
    )
    activity = union_by_name(
        ledger.key_outputs_by_txid(outputs),
        skew_join(ledger.non_coinbase_inputs(vin), outputs, OUTPUT_KEY),
    )
    active_months = (
        ledger.with_tx_time(activity, transactions)
        .select("address", utc_month("tx_time").alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per month.
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("address"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("addresses"))
    )
    cohort_size = F.max("addresses").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", safe_divide("addresses", cohort_size))
