"""Joins and data integrity checks across the ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import audit, ledger, volume
from ledgerloom.queries import sql_parts as sql
from ledgerloom.sources.tables import Tables


def resolve_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each input to the output it spends to get its address and value."""
    tables = Tables(spark, data_dir)
    return ledger.resolve_inputs(tables.vin, tables.vout)


RESOLVE_INPUTS_SQL = """
SELECT ledger_vin.*, address, value_btc
FROM ledger_vin JOIN ledger_vout ON hash = tx_hash AND n = vout
"""


def timestamp_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the transaction time and date to each output, one row per matching transaction row."""
    tables = Tables(spark, data_dir)
    return ledger.timestamp_outputs(tables.vout, tables.transactions)


TIMESTAMP_OUTPUTS_SQL = f"""
SELECT ledger_vout.*, tx_time, {sql.day("tx_time")} AS date
FROM ledger_vout JOIN ledger_tx ON hash = tx_hash WHERE tx_time IS NOT NULL
"""


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and broken references that would silently fan out or drop rows in joins."""
    tables = Tables(spark, data_dir)
    return audit.integrity_audit(
        tables.transactions, tables.vout, tables.vin, tables.blocks
    )


LEDGER_INTEGRITY_AUDIT_SQL = """
SELECT 'repeated_tx' AS check_name, count(*) - count(DISTINCT tx_hash) AS violations FROM ledger_tx
UNION ALL SELECT 'repeated_outputs', count(*) - count(DISTINCT ledger_vout) FROM ledger_vout
UNION ALL SELECT 'repeated_inputs', count(*) - count(DISTINCT ledger_vin) FROM ledger_vin
UNION ALL SELECT 'repeated_blocks', count(*) - count(DISTINCT ledger_blocks) FROM ledger_blocks
UNION ALL SELECT 'untimed_tx', count(*)
  FROM (SELECT 1 FROM ledger_tx GROUP BY tx_hash HAVING count(tx_time) = 0)
UNION ALL SELECT 'conflicting_times', count(*)
  FROM (SELECT 1 FROM ledger_tx GROUP BY tx_hash HAVING count(DISTINCT tx_time) > 1)
UNION ALL SELECT 'unknown_blocks', count(DISTINCT block_hash)
  FROM ledger_tx ANTI JOIN ledger_blocks USING (block_hash)
UNION ALL SELECT 'contested_heights', count(*)
  FROM (SELECT 1 FROM ledger_blocks GROUP BY height HAVING count(DISTINCT block_hash) > 1)
UNION ALL SELECT 'orphan_outputs', count(DISTINCT ledger_vout)
  FROM ledger_vout ANTI JOIN ledger_tx ON hash = tx_hash
UNION ALL SELECT 'unresolved_inputs', count(DISTINCT ledger_vin)
  FROM ledger_vin ANTI JOIN ledger_vout ON hash = tx_hash AND n = vout
  WHERE vout IS DISTINCT FROM -1
"""


def double_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inputs of different transactions that spend the same output, flagging the earliest."""
    tables = Tables(spark, data_dir)
    return audit.double_spends(tables.vin, tables.vout, tables.transactions)


DOUBLE_SPENDS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}
SELECT tx_hash, vout, txid, tx_time AS spend_time,
       row_number() OVER (PARTITION BY tx_hash, vout ORDER BY tx_time, txid) = 1 AS is_first,
       value_btc
FROM (SELECT DISTINCT * FROM ledger_vin WHERE tx_hash IS NOT NULL AND vout >= 0)
LEFT JOIN times USING (txid)
LEFT JOIN outputs ON hash = tx_hash AND n = vout
QUALIFY count(*) OVER (PARTITION BY tx_hash, vout) > 1
"""


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output totals per transaction, and the fee where both are complete."""
    tables = Tables(spark, data_dir)
    return audit.transaction_fees(tables.vin, tables.vout)


TRANSACTION_FEES_SQL = f"""
WITH {sql.OUTPUTS_CTE},
ins AS (
  SELECT txid, bool_or(vout = -1) AS mints, bool_or(value_btc IS NULL) AS has_gap,
         {sql.btc_total("sum(value_btc)")} AS input_btc
  FROM (SELECT DISTINCT * FROM ledger_vin) LEFT JOIN outputs ON hash = tx_hash AND n = vout
  GROUP BY txid),
outs AS (
  SELECT hash AS txid, bool_or(value_btc IS NULL) AS has_gap, sum(value_btc) AS paid
  FROM outputs GROUP BY hash)
SELECT txid,
       CASE WHEN mints THEN 'minting'
            WHEN ins.has_gap OR coalesce(outs.has_gap, true) THEN 'incomplete'
            ELSE 'complete' END AS status,
       input_btc, {sql.btc_total("paid")} AS output_btc,
       if(status = 'complete', input_btc - paid, NULL)::DECIMAL(26,8) AS fee_btc
FROM ins LEFT JOIN outs USING (txid)
"""


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's transaction count, volume and time since the previous block."""
    tables = Tables(spark, data_dir)
    return volume.block_summary(tables.blocks, tables.transactions, tables.vout)


BLOCK_SUMMARY_SQL = f"""
WITH {sql.OUTPUTS_CTE},
headers AS (
  SELECT DISTINCT block_hash, height, block_time, block_time - (
    SELECT min(block_time) FROM ledger_blocks WHERE height::HUGEINT + 1 = above.height
  ) AS gap_seconds
  FROM ledger_blocks AS above)
SELECT block_hash, height, block_time, count(DISTINCT tx_hash) AS tx_count,
       {sql.btc_total("sum(value_btc)")} AS volume_btc, gap_seconds
FROM headers
LEFT JOIN (SELECT DISTINCT block_hash, tx_hash FROM ledger_tx) USING (block_hash)
LEFT JOIN outputs ON hash = tx_hash
GROUP BY ALL
"""
