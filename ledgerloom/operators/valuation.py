"""Daily realised value (cost basis) and market value of unspent outputs.

The ledger is first aggregated to holding deltas by cost basis and day, so the date range bounds all
later work. Values change only on days with a transaction or a price quote; those days are numbered
sequentially and called *steps*.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from ledgerloom.functions.amounts import coalesce_zero, total, sum_if
from ledgerloom.functions.dates import utc_day
from ledgerloom.operators import ledger
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.operators.series import series_window, join_as_of
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join
from ledgerloom.plans.scratch import materialize_counted, materialize_if_expensive


def daily_realised_value(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame, prices: DataFrame
) -> DataFrame:
    """Value the unspent outputs at the end of each day from the first transaction to the last.

    ``realised_usd`` uses the price as of each output's creation date, or zero if there was none.
    ``market_usd`` uses the price as of the reported date, and ``in_profit_btc`` is the supply with
    a cost basis below that price. These two are null before the first price. Each output with a
    value is counted once. Transactions use their earliest date and are ignored if they have no
    timestamp.
    """
    tx_dates = materialize_if_expensive(
        ledger.transaction_times(transactions).select(
            "txid", utc_day("tx_time").alias("date")
        )
    )
    steps, last_step = materialize_counted(_build_price_intervals(tx_dates, prices))
    # Safe to broadcast: there is at most one row per calendar day.
    step_lookup = broadcast(steps.drop("until"))
    deltas = _compute_holding_deltas(tx_dates.join(step_lookup, "date"), vout, vin)

    price = col("value_usd")
    totals = (
        _accumulate_holdings(deltas, last_step)
        .join(step_lookup, "step")
        .groupBy("step")
        .agg(
            F.sum("outputs").alias("outputs"),
            total("btc").alias("btc"),
            F.sum("cost_usd").alias("cost_usd"),
            sum_if(col("cost") < price, "btc").alias("cheaper_btc"),
        )
    )
    epoch_days = explode(sequence(unix_date("date"), unix_date("until")))
    return (
        steps.join(totals, "step", "left")
        .withColumn("day", epoch_days)
        .select(
            date_from_unix_date("day").alias("date"),
            coalesce("outputs", lit(0)).alias("held_outputs"),
            coalesce_zero("btc").alias("supply_btc"),
            coalesce("cost_usd", lit(0.0)).alias("realised_usd"),
            (coalesce_zero("btc").cast("double") * price).alias("market_usd"),
            when(price.isNotNull(), coalesce_zero("cheaper_btc")).alias(
                "in_profit_btc"
            ),
        )
    )


def _build_price_intervals(tx_dates: DataFrame, prices: DataFrame) -> DataFrame:
    """Build a ``date`` to ``until`` interval priced at ``value_usd`` for each 1-based ``step``."""
    date_window = series_window("date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_days = tx_dates.select("date").distinct().withColumn("is_active", lit(True))
    active_date = when(col("is_active"), col("date"))
    in_ledger_range = col("date").between(
        F.min(active_date).over(unbounded_window),
        F.max(active_date).over(unbounded_window),
    )
    intervals = (
        active_days.join(prices.select("date").distinct(), "date", "full")
        .withColumn("in_span", in_ledger_range)
        .filter("in_span")
        .select(
            "date",
            row_number().over(date_window).alias("step"),
            coalesce(date_sub(lead("date").over(date_window), 1), "date").alias(
                "until"
            ),
        )
    )
    return join_as_of(intervals, prices, "value_usd")


def _compute_holding_deltas(
    tx_steps: DataFrame, vout: DataFrame, vin: DataFrame
) -> DataFrame:
    """Compute the net change in ``outputs`` and ``btc`` per ``cost`` and ``step``."""
    input_refs = ledger.input_references(vin).dropna(subset=OUTPUT_KEY)
    spends = skew_join(
        input_refs, tx_steps.select("txid", col("step").alias("spent")), ["txid"]
    )
    outputs = (
        union_by_name(ledger.filter_outputs_with_value(vout), spends)
        .groupBy(*OUTPUT_KEY)
        .agg(F.max("value_btc").alias("btc"), F.min("spent").alias("spent"))
        .filter(isnotnull("btc"))
    )
    creating_txs = tx_steps.select("txid", "step", coalesce("value_usd", lit(0.0)))
    events = (
        struct(col(step_column).alias("step"), lit(sign).alias("sign"))
        for step_column, sign in (("made", 1), ("spent", -1))
    )
    signed_btc = when(col("sign") > 0, col("btc")).otherwise(-col("btc"))
    return (
        skew_join(outputs, creating_txs.toDF("hash", "made", "cost"), ["hash"])
        .filter(isnull("spent") | (col("spent") > col("made")))
        .select("cost", "btc", inline(array(*events)))
        .filter(isnotnull("step"))
        .groupBy("cost", "step")
        .agg(F.sum("sign").alias("outputs"), F.sum(signed_btc).alias("btc"))
    )


def _accumulate_holdings(deltas: DataFrame, last_step: int) -> DataFrame:
    """Compute cumulative holdings for each ``cost`` at each ``step``.

    BTC amounts are summed exactly before conversion to USD. A running sum in USD would retain
    rounding errors from outputs that have already been spent.
    """
    cost_window = Window.partitionBy("cost").orderBy("step")
    return (
        deltas.select(
            "cost",
            "step",
            F.sum("outputs").over(cost_window).alias("outputs"),
            coalesce_zero(F.sum("btc").over(cost_window)).alias("btc"),
            (lead("step", 1, last_step + 1).over(cost_window) - 1).alias("last"),
        )
        .filter(col("outputs") > 0)
        .withColumn("cost_usd", col("btc").cast("double") * col("cost"))
        .withColumn("step", explode(sequence("step", "last")))
    )
