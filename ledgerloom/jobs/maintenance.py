"""Incrementally update stored tables from new exports.

Each update is one atomic commit to a ``KeyedTable``. An interrupted job leaves either the old or
the new version of the table and can be completed by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.amounts import AMOUNT_TYPE
from ledgerloom.operators import backfill
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.plans.scratch import materialize, materialize_if_expensive
from ledgerloom.sources.exports import (
    OUTPUTS,
    TRANSACTIONS,
    Layout,
    classify_numbered_lines,
    valid_rows,
)
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import TRANSACTION_SCHEMA

_VALUE_SCHEMA = f"hash string, n int, value_btc {AMOUNT_TYPE}"


def transaction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the transaction table, keyed by transaction hash."""
    return KeyedTable(spark, path, TRANSACTION_SCHEMA, ["tx_hash"])


def daily_volume_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct transaction counts and volume, keyed by date."""
    schema = "date date, number_transactions bigint, volume_btc decimal(26,8)"
    return KeyedTable(spark, path, schema, ["date"])


def merge_transaction_export(
    table: KeyedTable, transactions: DataFrame, transaction_lines: DataFrame
) -> DataFrame:
    """Upsert an export of numbered lines, and return its rows with the ``action`` taken on each.

    If the table does not exist, it is first initialized from ``transactions``.
    """
    if not table.exists():
        table.upsert(backfill.earliest_listings(transactions))
    incoming = backfill.get_latest_transactions(
        _parse_valid_rows(transaction_lines, TRANSACTIONS)
    )
    actions = materialize(backfill.classify_merge_actions(table.read(), incoming))
    table.upsert(actions)
    return actions


def refresh_daily_volume(
    table: KeyedTable,
    transactions: DataFrame,
    vout: DataFrame,
    transaction_lines: DataFrame,
    output_lines: DataFrame,
) -> None:
    """Insert, update or delete the daily rows affected by a backfill of numbered lines.

    ``transactions`` and ``vout`` are the base ledger and initialize the table if it does not exist.
    Each backfill's overrides are stored alongside the table, so backfills are cumulative.
    """
    spark = table.spark
    tx_overrides = transaction_table(spark, f"{table.path}/backfilled-transactions")
    value_overrides = KeyedTable(
        spark, f"{table.path}/backfilled-outputs", _VALUE_SCHEMA, OUTPUT_KEY
    )
    if not table.exists():
        table.upsert(backfill.distinct_daily_volume(transactions, vout))
    new_transactions = materialize_if_expensive(
        _parse_valid_rows(transaction_lines, TRANSACTIONS)
    )
    new_outputs = materialize_if_expensive(
        _parse_valid_rows(output_lines, OUTPUTS).drop("address")
    )
    daily_updates = backfill.recompute_backfilled_days(
        transactions,
        vout,
        tx_overrides.read(),
        value_overrides.read(),
        new_transactions,
        new_outputs,
    )
    # Commit the daily rows first: once a transaction's new date is stored, a rerun can no longer
    # determine its previous date.
    table.upsert(daily_updates, delete_where=col("number_transactions") == 0)
    tx_overrides.upsert(backfill.get_latest_transactions(new_transactions))
    value_overrides.upsert(backfill.get_latest_output_values(new_outputs))


def _parse_valid_rows(numbered_lines: DataFrame, layout: Layout) -> DataFrame:
    return valid_rows(classify_numbered_lines(numbered_lines, layout))
