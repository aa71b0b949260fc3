"""Build reports from the raw exports and save them as tuple text. Malformed lines are skipped."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import activity, donors, ledger
from ledgerloom.plans.files import validate_output_path
from ledgerloom.sources.exports import (
    BLOCKS,
    INPUTS,
    OUTPUTS,
    TRANSACTIONS,
    CountedExport,
    LineCounts,
)
from ledgerloom.sources.tuple_text import read_tuple_text, write_tuple_text

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """The saved report rows and the line counts for each source export."""

    rows: DataFrame
    line_counts: dict[str, LineCounts]


def save_monthly_activity(
    spark: SparkSession,
    transactions_path: str,
    output: str,
    start: str = activity.FIRST_MONTH,
    end: str = activity.LAST_MONTH,
    mode: str = "error",
) -> Report:
    """Save ``(month, count)`` for each UTC month in an inclusive range, sorted by month."""
    validate_output_path(spark, output, mode)
    export = CountedExport(spark, transactions_path, TRANSACTIONS)
    monthly_counts = activity.monthly_activity(export.rows, start, end)
    return _save_report(monthly_counts.orderBy("month"), [export], output, mode)


def save_top_donors(
    spark: SparkSession,
    vout_path: str,
    vin_path: str,
    output: str,
    target: str,
    k: int = 10,
    mode: str = "error",
) -> Report:
    """Save ``(address, total)`` for the target's top ``k`` donors, by descending total."""
    validate_output_path(spark, output, mode)
    outputs = CountedExport(spark, vout_path, OUTPUTS)
    inputs = CountedExport(spark, vin_path, INPUTS)
    donations = donors.outputs_to_address(outputs.rows_containing(target), target)
    totals = donors.total_by_address(
        donors.funding_inputs(donations, inputs.rows), outputs.rows
    )
    return _save_report(
        donors.rank_top_totals(totals, k).drop("rank"), [outputs, inputs], output, mode
    )


def save_daily_features(
    spark: SparkSession,
    transactions_path: str,
    blocks_path: str,
    vout_path: str,
    output: str,
    start: date | None = None,
    end: date | None = None,
    mode: str = "error",
) -> Report:
    """Save the date and five network features for each complete day, sorted by date."""
    validate_output_path(spark, output, mode)
    exports = [
        CountedExport(spark, transactions_path, TRANSACTIONS),
        CountedExport(spark, blocks_path, BLOCKS),
        CountedExport(spark, vout_path, OUTPUTS),
    ]
    daily_features = activity.daily_features(
        *(export.rows for export in exports), start, end
    )
    return _save_report(daily_features.orderBy("date"), exports, output, mode)


def save_dated_output_values(
    spark: SparkSession,
    transactions_path: str,
    vout_path: str,
    output: str,
    mode: str = "error",
) -> Report:
    """Join outputs to transaction records and save ``(date, value)`` for every matching pair."""
    validate_output_path(spark, output, mode)
    transactions = CountedExport(spark, transactions_path, TRANSACTIONS)
    outputs = CountedExport(spark, vout_path, OUTPUTS)
    dated_outputs = ledger.timestamp_outputs(outputs.rows, transactions.rows)
    return _save_report(
        dated_outputs.select("date", "value_btc"), [transactions, outputs], output, mode
    )


def _save_report(
    df: DataFrame, exports: Sequence[CountedExport], output: str, mode: str
) -> Report:
    write_tuple_text(df, output, mode)
    line_counts = {export.layout.name: export.line_counts() for export in exports}
    for name, counts in line_counts.items():
        logger.info("%s: %d lines used, %d rejected", name, counts.ok, counts.rejected)
    return Report(read_tuple_text(df.sparkSession, output, df.schema), line_counts)
