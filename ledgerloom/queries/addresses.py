"""Address balance and behaviour queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import addresses
from ledgerloom.models.forecasts import CUTOFF
from ledgerloom.operators import balances, change, volume
from ledgerloom.plans.scratch import materialize
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import Tables


def address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total received, total spent and balance for each address."""
    tables = Tables(spark, data_dir)
    return balances.address_balances(tables.vout, tables.vin)


ADDRESS_BALANCES_SQL = f"""
WITH {sql.OUTPUTS_CTE},
coins AS (
  SELECT *, EXISTS (FROM ledger_vin WHERE tx_hash = hash AND vout = n) AS is_spent FROM outputs)
SELECT address, count(*) AS outputs, count(*) FILTER (is_spent) AS spent_outputs,
       {sql.btc_total("sum(value_btc)")} AS received_btc,
       {sql.btc_total("sum(value_btc) FILTER (is_spent)")} AS spent_btc,
       {sql.btc_total("received_btc - spent_btc")} AS balance_btc
FROM coins WHERE address IS NOT NULL GROUP BY address
"""


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's transaction history with a running balance."""
    tables = Tables(spark, data_dir)
    return balances.address_statements(tables.vout, tables.vin, tables.transactions)


ADDRESS_STATEMENTS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
moves AS (
  SELECT address, hash AS txid, value_btc, true AS is_credit FROM outputs
  UNION ALL SELECT address, txid, value_btc, false FROM spent),
entries AS (
  SELECT address, txid AS tx_hash, tx_time,
         {sql.btc_total("sum(value_btc) FILTER (is_credit)")} AS received_btc,
         {sql.btc_total("sum(value_btc) FILTER (NOT is_credit)")} AS spent_btc
  FROM moves JOIN times USING (txid)
  WHERE address IS NOT NULL AND value_btc IS NOT NULL GROUP BY ALL)
SELECT *, {sql.btc_total("sum(received_btc - spent_btc) OVER w")} AS balance_btc
FROM entries WINDOW w AS (PARTITION BY address ORDER BY tx_time, tx_hash)
"""


def unspent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a snapshot of the UTXO set as of the end of September 2013."""
    tables = Tables(spark, data_dir)
    snapshot = balances.unspent_outputs(
        tables.vout, tables.vin, tables.transactions, CUTOFF
    )
    return materialize(snapshot)


UNSPENT_OUTPUTS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE},
ages AS (
  SELECT txid, (DATE '{CUTOFF}' - {sql.day("tx_time")})::INT AS age_days
  FROM times WHERE age_days >= 0)
SELECT hash, n, address, value_btc, age_days
FROM outputs JOIN ages ON txid = hash
WHERE NOT EXISTS (FROM ledger_vin JOIN ages USING (txid) WHERE tx_hash = hash AND vout = n)
"""


def balance_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure balance concentration by bucketing positive-balance addresses into percentiles."""
    tables = Tables(spark, data_dir)
    return balances.balance_concentration(tables.vout, tables.vin)


BALANCE_CONCENTRATION_SQL = f"""
WITH ranked AS (
  SELECT balance_btc,
         ceil(100 * row_number() OVER (ORDER BY balance_btc) / count(*) OVER ())::INT AS percentile
  FROM ({ADDRESS_BALANCES_SQL}) WHERE balance_btc > 0),
groups AS (
  SELECT percentile, count(*) AS addresses, min(balance_btc) AS min_balance_btc,
         max(balance_btc) AS max_balance_btc, {sql.btc_total("sum(balance_btc)")} AS total_btc
  FROM ranked GROUP BY percentile)
SELECT *, (sum(total_btc) OVER (ORDER BY percentile))::DOUBLE / sum(total_btc) OVER ()
            AS cumulative_share
FROM groups
"""


def address_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts of addresses grouped by first active month."""
    tables = Tables(spark, data_dir)
    return balances.address_cohorts(tables.transactions, tables.vout, tables.vin)


ADDRESS_COHORTS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
active AS (
  SELECT DISTINCT address, {sql.month("tx_time")} AS month
  FROM (SELECT address, hash AS txid FROM outputs UNION ALL SELECT address, txid FROM spent)
  JOIN times USING (txid) WHERE address IS NOT NULL),
members AS (
  SELECT address, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size
  FROM active GROUP BY address)
SELECT cohort_month, month, count(*) AS addresses, count(*) / min(size) AS retention
FROM active JOIN members USING (address) GROUP BY ALL
"""


def monthly_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten addresses by amount received, with their share of volume."""
    tables = Tables(spark, data_dir)
    return volume.monthly_top_receivers(tables.transactions, tables.vout)


MONTHLY_TOP_RECEIVERS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE},
received AS (
  SELECT {sql.month("tx_time")} AS month, address, count(*) AS outputs,
         {sql.btc_total("sum(value_btc)")} AS received_btc
  FROM outputs JOIN times ON txid = hash
  WHERE address IS NOT NULL AND value_btc IS NOT NULL GROUP BY ALL)
SELECT month,
       row_number() OVER (PARTITION BY month ORDER BY received_btc DESC, address)::INT AS rank,
       address, outputs, received_btc,
       received_btc::DOUBLE / nullif(sum(received_btc) OVER (PARTITION BY month), 0) AS share
FROM received QUALIFY rank <= 10
"""


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each address's owner category from the behaviour of labelled addresses."""
    tables = Tables(spark, data_dir)
    return addresses.classify_addresses(
        tables.vout, tables.vin, tables.transactions, tables.labels
    )


def detect_change_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each output is change returned to the sender, with the supporting evidence."""
    tables = Tables(spark, data_dir)
    return change.detect_change_outputs(tables.vout, tables.vin, tables.transactions)
