"""Queries that replay stored data through each streaming job and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.labels import CHARITY, get_addresses_in_category
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import TARGET_ADDRESS
from ledgerloom.sources.exports import OUTPUTS, TRANSACTIONS
from ledgerloom.sources.tables import Tables
from ledgerloom.streaming import tables as live
from ledgerloom.streaming.replay import replay


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly transaction counts from a stream of export files."""
    lines = Tables(spark, data_dir).lines(TRANSACTIONS.name)
    return replay(live.monthly_activity, lines.select("raw_line"))


STREAM_MONTHLY_ACTIVITY_SQL = f"""
WITH lines AS (SELECT string_split(raw_line, ',') AS f FROM tx_lines),
times AS (SELECT {sql.parse_number("f[3]", "DOUBLE")} AS time FROM lines WHERE len(f) = 5)
SELECT {sql.month("floor(time)::BIGINT")} AS month, count(*) AS number_transactions
FROM times WHERE time >= epoch(DATE '2009-01-01') AND time < epoch(DATE '2015-01-01') GROUP BY ALL
"""


def stream_load_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate outputs from a stream of export files."""
    lines = Tables(spark, data_dir).lines(OUTPUTS.name)
    return replay(live.load_outputs, lines.select("raw_line"))


STREAM_LOAD_OUTPUTS_SQL = (
    f"WITH {sql.VOUT_ROWS_CTE} SELECT DISTINCT * EXCLUDE (line_no) FROM vout_rows"
)


def stream_daily_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily block counts and difficulty from a stream of blocks."""
    return replay(live.daily_block_stats, Tables(spark, data_dir).blocks)


STREAM_DAILY_BLOCK_STATS_SQL = f"""
WITH {sql.daily_blocks_cte("(SELECT DISTINCT * FROM ledger_blocks)")} FROM block_days
"""


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily volume from separate streams of transactions and outputs."""
    tables = Tables(spark, data_dir)
    return replay(live.daily_volume, tables.transactions, tables.vout)


STREAM_DAILY_VOLUME_SQL = f"WITH {sql.daily_volumes_cte()} FROM volumes"


def stream_donor_totals(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Maintain donor totals for ``target`` from a stream of inputs, using classic attribution."""
    tables = Tables(spark, data_dir)
    return replay(
        partial(live.donor_totals, stored_vout=tables.vout, target=target), tables.vin
    )


STREAM_DONOR_TOTALS_SQL = f"WITH {sql.donor_totals_cte()} FROM donors"


def stream_donation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each streamed output that pays at least 1 BTC to a known charity."""
    tables = Tables(spark, data_dir)
    job = partial(
        live.donation_alerts,
        watched=get_addresses_in_category(tables.labels, CHARITY),
        stored_transactions=tables.transactions,
        prices=tables.prices,
    )
    return replay(job, tables.vout)


STREAM_DONATION_ALERTS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.QUOTES_CTE},
alerts AS (
  SELECT hash, n, address, value_btc, {sql.day("tx_time")} AS date
  FROM outputs LEFT JOIN times ON txid = hash
  WHERE value_btc >= 1
    AND address IN (SELECT address FROM wallet_labels WHERE category = 'charity'))
SELECT alerts.*, value_btc * quotes.value_usd AS value_usd
FROM alerts ASOF LEFT JOIN quotes USING (date)
"""


def stream_unspent_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each address's unspent (UTXO) balance from streams of outputs and inputs."""
    tables = Tables(spark, data_dir)
    return replay(live.unspent_balances, tables.vout, tables.vin)


STREAM_UNSPENT_BALANCES_SQL = f"""
WITH {sql.OUTPUTS_CTE}
SELECT address, count(*) AS unspent_outputs, {sql.btc_total("sum(value_btc)")} AS balance_btc
FROM outputs ANTI JOIN ledger_vin ON tx_hash = hash AND vout = n
WHERE address IS NOT NULL GROUP BY address
"""


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed transactions over sliding seven-day windows."""
    return replay(live.weekly_activity, Tables(spark, data_dir).transactions)


STREAM_WEEKLY_ACTIVITY_SQL = f"""
SELECT start_date, start_date + 6 AS end_date, count(*) AS number_transactions
FROM (
  SELECT {sql.day("tx_time")} - unnest(range(7))::INT AS start_date
  FROM (SELECT DISTINCT tx_hash, tx_time FROM ledger_tx WHERE tx_time IS NOT NULL))
GROUP BY start_date
"""
