"""Daily and monthly network activity metrics: counts, volume and difficulty.

Inputs are not deduplicated. Every duplicate row is counted, and duplicates multiply the volume
when outputs are joined to their transactions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    trunc,
)

from ledgerloom.functions.amounts import (
    TOTAL_TYPE,
    coalesce_zero,
    safe_divide,
    multiply_amount,
)
from ledgerloom.functions.dates import format_month, utc_day, within_days, within_months
from ledgerloom.operators.ledger import filter_outputs_with_value
from ledgerloom.operators.series import (
    align_daily,
    build_date_range,
    build_month_range,
    trailing_days_window,
    series_window,
)

# Default period for the activity reports.
FIRST_MONTH = "2009-01"
LAST_MONTH = "2014-12"

DAILY_FEATURE_SCHEMA = (
    "date date, number_transactions bigint, volume_transacted_btc double, "
    "blocks_average_difficulty_per_day double, number_blocks bigint, "
    "combined_block_difficulty_per_day double"
)


def count_by_month(transactions: DataFrame) -> DataFrame:
    """Return ``(month, number_transactions)`` for each UTC month with a transaction.

    Supports batch and streaming input.
    """
    return (
        transactions.filter(within_days("tx_time"))
        .groupBy(trunc(utc_day("tx_time"), "month").alias("first_day"))
        .agg(F.count("*").alias("number_transactions"))
        .select(format_month(col("first_day")).alias("month"), "number_transactions")
    )


def monthly_activity(
    transactions: DataFrame, start: str = FIRST_MONTH, end: str = LAST_MONTH
) -> DataFrame:
    """Apply ``count_by_month`` to an inclusive range of ``yyyy-MM`` months."""
    return count_by_month(transactions.filter(within_months("tx_time", start, end)))


def usage_trend(
    transactions: DataFrame, start: str = FIRST_MONTH, end: str = LAST_MONTH
) -> DataFrame:
    """Return zero-filled monthly counts with month-over-month growth and a running total."""
    months = build_month_range(transactions.sparkSession, start, end)
    counts = months.join(
        monthly_activity(transactions, start, end), "month", "left"
    ).fillna(0)
    count = col("number_transactions")
    month_window = series_window("month")
    previous_count = lag(count).over(month_window)
    return counts.select(
        "*",
        safe_divide(count - previous_count, previous_count).alias("growth"),
        F.sum(count).over(month_window).alias("running_total"),
    )


def daily_transaction_count(transactions: DataFrame) -> DataFrame:
    """Return ``(date, number_transactions)`` for each UTC day with a transaction."""
    return (
        transactions.filter(within_days("tx_time"))
        .groupBy(utc_day("tx_time").alias("date"))
        .agg(F.count("*").alias("number_transactions"))
    )


def daily_volume(transactions: DataFrame, vout: DataFrame) -> DataFrame:
    """``(date, number_transactions, volume_btc)``; the volume is null without valued outputs.

    Both tables are first reduced to one row per hash, or per hash and day. Copies then multiply
    as numbers and not as rows.
    """
    tx_counts = (
        transactions.filter(within_days("tx_time"))
        .groupBy(col("tx_hash").alias("hash"), utc_day("tx_time").alias("date"))
        .agg(F.count("*").alias("copies"))
    )
    output_totals = (
        filter_outputs_with_value(vout)
        .groupBy("hash")
        .agg(F.sum("value_btc").alias("paid_btc"))
    )
    return (
        tx_counts.join(output_totals, "hash", "left")
        .groupBy("date")
        .agg(
            F.sum("copies").alias("number_transactions"),
            F.sum(multiply_amount("paid_btc", "copies"))
            .cast(TOTAL_TYPE)
            .alias("volume_btc"),
        )
    )


def daily_block_stats(blocks: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of non-null block difficulties per UTC day.

    Supports batch and streaming input.
    """
    return (
        blocks.filter(within_days("block_time") & col("difficulty").isNotNull())
        .groupBy(utc_day("block_time").alias("date"))
        .agg(
            F.count("*").alias("number_blocks"),
            F.sum("difficulty").alias("combined_difficulty"),
            _clamped_mean("difficulty").alias("average_difficulty"),
        )
    )


def daily_features(
    transactions: DataFrame,
    blocks: DataFrame,
    vout: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the five price model features for days with a transaction, an output and a block."""
    daily_df = align_daily(*_build_daily_series(transactions, blocks, vout, start, end))
    return daily_df.filter(col("volume_btc").isNotNull()).select(
        "date",
        "number_transactions",
        col("volume_btc").cast("double").alias("volume_transacted_btc"),
        col("average_difficulty").alias("blocks_average_difficulty_per_day"),
        "number_blocks",
        col("combined_difficulty").alias("combined_block_difficulty_per_day"),
    )


def daily_features_calendar(
    transactions: DataFrame, blocks: DataFrame, vout: DataFrame, start: date, end: date
) -> DataFrame:
    """Return daily metrics for every date in a range; ``is_feature_day`` flags complete days."""
    calendar = build_date_range(transactions.sparkSession, start, end)
    daily_df = align_daily(
        calendar,
        *_build_daily_series(transactions, blocks, vout, start, end),
        how="left"
    )
    is_complete = col("volume_btc").isNotNull() & col("average_difficulty").isNotNull()
    filled_df = daily_df.fillna(0, ["number_transactions", "number_blocks"])
    return filled_df.withColumn("is_feature_day", is_complete)


def lagged_features(
    transactions: DataFrame, vout: DataFrame, prices: DataFrame
) -> DataFrame:
    """Build lag and rolling-mean features per active day, with its price and next-day price label.

    Days without transactions count as zero in lags and rolling means.
    """

    def trailing_tx_count(max_lag: int, min_lag: int) -> Column:
        return coalesce(
            F.sum("number_transactions").over(trailing_days_window(max_lag, min_lag)),
            lit(0),
        )

    volume = coalesce_zero("volume_btc")
    features_df = daily_volume(transactions, vout).select(
        "date",
        "number_transactions",
        volume.alias("volume_btc"),
        trailing_tx_count(1, 1).alias("transactions_lag_1"),
        trailing_tx_count(7, 7).alias("transactions_lag_7"),
        (trailing_tx_count(6, 0) / 7).alias("transactions_mean_7"),
        (F.sum(volume).over(trailing_days_window(29)).cast("double") / 30).alias(
            "volume_mean_30"
        ),
    )
    next_prices = prices.select(
        date_sub("date", 1).alias("date"), col("value_usd").alias("next_value_usd")
    )
    return align_daily(
        features_df, prices.select("date", "value_usd"), next_prices, how="left"
    )


def _build_daily_series(
    transactions: DataFrame,
    blocks: DataFrame,
    vout: DataFrame,
    start: date | None,
    end: date | None,
) -> tuple[DataFrame, DataFrame]:
    return (
        daily_volume(transactions.filter(within_days("tx_time", start, end)), vout),
        daily_block_stats(blocks.filter(within_days("block_time", start, end))),
    )


def _clamped_mean(column: str) -> Column:
    """Compute the mean, clamped to the column's minimum and maximum.

    This keeps the mean of a constant exact, so a model cannot mistake rounding error for signal.
    """
    return least(greatest(avg(column), F.min(column)), F.max(column))
