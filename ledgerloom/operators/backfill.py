"""Reconcile the loaded ledger with a newer export, where later lines override earlier ones.

Arguments named ``new_*`` hold the valid rows of an export, including their ``line_no``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from ledgerloom.functions.amounts import coalesce_zero, total
from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.ordering import first_by
from ledgerloom.operators import ledger
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import prefilter_join
from ledgerloom.plans.scratch import materialize_if_expensive

_DETAIL_COLUMNS = ["block_hash", "tx_time", "input_count", "output_count"]

# Sentinel that sorts values from previous backfills before every line of a new backfill.
_MIN_LINE_NO = -(2**63)


def earliest_listings(transactions: DataFrame) -> DataFrame:
    """Deduplicate by ``tx_hash``, keeping the earliest row; ties go to the lowest block hash."""
    earliest = first_by(
        _DETAIL_COLUMNS, "tx_time", "block_hash", "input_count", "output_count"
    )
    return (
        transactions.groupBy("tx_hash")
        .agg(earliest.alias("row"))
        .select("tx_hash", "row.*")
    )


def last_lines(new_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``line_no``."""
    value_columns = [
        name for name in new_rows.columns if name not in [*keys, "line_no"]
    ]
    if not value_columns:
        return new_rows.select(*keys).distinct()
    latest_row = max_by(struct(*value_columns), "line_no")
    return new_rows.groupBy(*keys).agg(latest_row.alias("row")).select(*keys, "row.*")


def get_latest_transactions(new_transactions: DataFrame) -> DataFrame:
    """Return the row with the highest ``line_no`` for each ``tx_hash``."""
    return last_lines(
        new_transactions.select("line_no", "tx_hash", *_DETAIL_COLUMNS), ["tx_hash"]
    )


def get_latest_output_values(new_outputs: DataFrame) -> DataFrame:
    """Return the ``value_btc`` with the highest ``line_no`` for each output."""
    latest_value = max_by("value_btc", "line_no").alias("value_btc")
    return new_outputs.groupBy(*ledger.OUTPUT_KEY).agg(latest_value)


def classify_merge_actions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Tag each incoming row with its merge ``action``: ``inserted``, ``updated`` or ``unchanged``.

    Both tables must have one row per ``tx_hash``. Only ``block_hash`` and ``tx_time`` are compared.
    """
    existing, incoming = prefilter_join(existing, incoming, ["tx_hash"])
    existing_values = existing.select(
        "tx_hash", struct("block_hash", "tx_time").alias("before")
    )
    same_block = col("before.block_hash") == col("block_hash")
    same_time = col("before.tx_time") == col("tx_time")
    action = (
        when(col("before").isNull(), "inserted")
        .when(same_block & same_time, "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(existing_values, "tx_hash", "left")
    return joined.select(*incoming.columns, action.alias("action"))


def distinct_daily_volume(transactions: DataFrame, vout: DataFrame) -> DataFrame:
    """``(date, number_transactions, volume_btc)``, counting each transaction and output once."""
    tx_dates = ledger.transaction_times(transactions).withColumn(
        "date", utc_day("tx_time")
    )
    return _aggregate_daily_volume(tx_dates, ledger.transaction_volumes(vout))


def recompute_backfilled_days(
    transactions: DataFrame,
    vout: DataFrame,
    previous_transactions: DataFrame,
    previous_values: DataFrame,
    new_transactions: DataFrame,
    new_outputs: DataFrame,
) -> DataFrame:
    """Recompute ``distinct_daily_volume`` for only the dates affected by a backfill.

    The affected dates are the old and new date of each transaction in the backfill. They are
    fully recomputed rather than incremented, so applying the result is idempotent. A date with no
    remaining transactions has a count of zero.

    The ``previous_*`` tables hold the results of ``get_latest_transactions`` and
    ``get_latest_output_values`` for previous backfills.
    """
    tx_records = union_by_name(
        transactions.select(col("tx_hash").alias("txid"), "tx_time"),
        previous_transactions.select("tx_hash", "tx_time").toDF("txid", "earlier_time"),
        new_transactions.select(
            col("tx_hash").alias("txid"), col("tx_time").alias("new_time"), "line_no"
        ),
        ledger.key_outputs_by_txid(new_outputs).select(
            "txid", lit(True).alias("has_new_output")
        ),
    )
    tx_dates = materialize_if_expensive(
        tx_records.groupBy("txid")
        .agg(
            coalesce(F.min(utc_day("earlier_time")), F.min(utc_day("tx_time"))).alias(
                "old_date"
            ),
            max_by(utc_day("new_time"), "line_no").alias("new_date"),
            bool_or("has_new_output").alias("has_new_output"),
        )
        .withColumn("date", coalesce("new_date", "old_date"))
    )
    affected_dates = (
        tx_dates.filter(col("new_date").isNotNull() | col("has_new_output"))
        .select(explode(array_compact(array("old_date", "new_date"))).alias("date"))
        .distinct()
    )
    # Safe to broadcast: there is at most one row per calendar day.
    affected_txs = tx_dates.select("txid", "date").join(
        broadcast(affected_dates), "date", "left_semi"
    )

    previous_values = previous_values.withColumn("line_no", lit(_MIN_LINE_NO))
    output_versions = ledger.key_outputs_by_txid(
        union_by_name(vout, previous_values, new_outputs)
    )
    output_versions, affected_txs = prefilter_join(
        output_versions, affected_txs, ["txid"]
    )
    tx_volumes = (
        output_versions.groupBy("txid", "n")
        .agg(_latest_value_agg("value_btc").alias("value_btc"))
        .groupBy("txid")
        .agg(F.sum("value_btc").alias("volume_btc"))
    )
    return affected_dates.join(
        _aggregate_daily_volume(affected_txs, tx_volumes), "date", "left"
    ).select(
        "date",
        coalesce("number_transactions", lit(0)).alias("number_transactions"),
        coalesce_zero("volume_btc").alias("volume_btc"),
    )


def _latest_value_agg(column: str) -> Column:
    """Aggregate to the latest backfilled value, falling back to the maximum loaded value."""
    return coalesce(max_by(column, "line_no"), F.max(column))


def _aggregate_daily_volume(tx_dates: DataFrame, tx_volumes: DataFrame) -> DataFrame:
    return (
        tx_dates.join(tx_volumes, "txid", "left")
        .groupBy("date")
        .agg(
            count("*").alias("number_transactions"),
            total("volume_btc").alias("volume_btc"),
        )
    )
