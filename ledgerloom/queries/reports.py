"""End-to-end reports that read the raw exports and write their results to files."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import modelling, reports
from ledgerloom.plans.ranking import top_k
from ledgerloom.plans.scratch import scratch_path
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import TARGET_ADDRESS, unpack_exports
from ledgerloom.sources.exports import BLOCKS, INPUTS, OUTPUTS, PRICES, TRANSACTIONS

_EXPORT_FEATURES = f"""{sql.TX_ROWS_CTE}, {sql.VOUT_ROWS_CTE}, {sql.BLOCK_ROWS_CTE},
{sql.daily_features_cte("tx_rows", "vout_rows", "block_rows")}"""


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw export's transactions per UTC month from 2009 through 2014."""
    export_paths = unpack_exports(spark, data_dir, TRANSACTIONS)
    return reports.save_monthly_activity(
        spark, *export_paths, scratch_path(spark, "months")
    ).rows


MONTHLY_ACTIVITY_SQL = f"""
WITH {sql.TX_ROWS_CTE}
SELECT {sql.month("tx_time")} AS month, count(*) AS number_transactions
FROM tx_rows WHERE month BETWEEN '2009-01' AND '2014-12' GROUP BY ALL
"""


def top_donors(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` addresses by input value in exported transactions paying ``target``."""
    export_paths = unpack_exports(spark, data_dir, OUTPUTS, INPUTS)
    report = reports.save_top_donors(
        spark, *export_paths, scratch_path(spark, "donors"), target, k
    )
    return top_k(report.rows, "total_btc", "address", k)


TOP_DONORS_SQL = f"""
WITH {sql.VOUT_ROWS_CTE}, {sql.VIN_ROWS_CTE}, {sql.donor_totals_cte("vout_rows", "vin_rows")}
SELECT row_number() OVER (ORDER BY total_btc DESC, address)::INT AS rank, address, total_btc
FROM donors QUALIFY rank <= 10
"""


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five daily network features from the raw exports."""
    export_paths = unpack_exports(spark, data_dir, TRANSACTIONS, BLOCKS, OUTPUTS)
    return reports.save_daily_features(
        spark, *export_paths, scratch_path(spark, "features")
    ).rows


DAILY_FEATURES_SQL = f"WITH {_EXPORT_FEATURES} SELECT * FROM features"


def dated_output_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and value of every output in the raw exports."""
    export_paths = unpack_exports(spark, data_dir, TRANSACTIONS, OUTPUTS)
    return reports.save_dated_output_values(
        spark, *export_paths, scratch_path(spark, "values")
    ).rows


DATED_OUTPUT_VALUES_SQL = f"""
WITH {sql.TX_ROWS_CTE}, {sql.VOUT_ROWS_CTE}
SELECT {sql.day("tx_time")} AS date, value_btc FROM vout_rows JOIN tx_rows ON hash = tx_hash
"""


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the saved daily features from the price file, write them to CSV and reload them."""
    input_paths = _save_features_and_prices(spark, data_dir)
    return modelling.save_model_table(
        spark, *input_paths, scratch_path(spark, "examples")
    )


MODEL_TABLE_SQL = f"""
WITH {_EXPORT_FEATURES}, {sql.PRICE_ROWS_CTE}
SELECT features.*, value_usd FROM features JOIN price_rows USING (date)
"""


def price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both price models' predictions for every labelled day, with test rows flagged."""
    input_paths = _save_features_and_prices(spark, data_dir)
    output_path = scratch_path(spark, "predictions")
    return modelling.evaluate_price_models(spark, *input_paths, output_path).predictions


def _save_features_and_prices(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    *ledger_paths, prices_path = unpack_exports(
        spark, data_dir, TRANSACTIONS, BLOCKS, OUTPUTS, PRICES
    )
    features_path = scratch_path(spark, "features")
    reports.save_daily_features(spark, *ledger_paths, features_path)
    return features_path, prices_path
