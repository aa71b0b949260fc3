"""Queries that load raw exports into typed tables and merge them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import consolidation, maintenance
from ledgerloom.jobs.loading import load_export
from ledgerloom.operators import export_quality, ledger
from ledgerloom.plans.scratch import scratch_path
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import unpack_exports
from ledgerloom.sources.exports import (
    BLOCKS,
    INPUTS,
    OUTPUTS,
    PRICES,
    TRANSACTIONS,
    Layout,
)
from ledgerloom.sources.tables import Tables

_LAYOUTS = (TRANSACTIONS, OUTPUTS, INPUTS, BLOCKS, PRICES)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction export into a typed table with a UTC month column."""
    return _load_archived_export(spark, data_dir, TRANSACTIONS)


LOAD_TRANSACTIONS_SQL = f"""
WITH {sql.TX_ROWS_CTE} SELECT * EXCLUDE (line_no), {sql.month("tx_time")} AS month FROM tx_rows
"""


def load_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the output export into a typed table with exact decimal amounts."""
    return _load_archived_export(spark, data_dir, OUTPUTS)


LOAD_OUTPUTS_SQL = f"WITH {sql.VOUT_ROWS_CTE} SELECT * EXCLUDE (line_no) FROM vout_rows"


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input export into a typed table."""
    return _load_archived_export(spark, data_dir, INPUTS)


LOAD_INPUTS_SQL = f"WITH {sql.VIN_ROWS_CTE} SELECT * EXCLUDE (line_no) FROM vin_rows"


def load_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the block export into a typed table."""
    return _load_archived_export(spark, data_dir, BLOCKS)


LOAD_BLOCKS_SQL = (
    f"WITH {sql.BLOCK_ROWS_CTE} SELECT * EXCLUDE (line_no) FROM block_rows"
)


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price file into a typed table of dates and adjusted closing prices."""
    return _load_archived_export(spark, data_dir, PRICES)


LOAD_PRICES_SQL = (
    f"WITH {sql.PRICE_ROWS_CTE} SELECT * EXCLUDE (line_no) FROM price_rows"
)


def export_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each raw export by validation outcome."""
    tables = Tables(spark, data_dir)
    return export_quality.reject_report(
        {layout: tables.lines(layout.name) for layout in _LAYOUTS}
    )


EXPORT_REJECT_REPORT_SQL = f"""
WITH {sql.TX_ROWS_CTE}, {sql.VOUT_ROWS_CTE}, {sql.VIN_ROWS_CTE}, {sql.BLOCK_ROWS_CTE}, {sql.PRICE_ROWS_CTE},
forms (source, has_header, fewest, most) AS (
  VALUES ('tx_lines', true, 5, 5), ('vout_lines', false, 4, 4), ('vin_lines', false, 3, 3),
         ('block_lines', true, 4, 4), ('price_lines', true, 7, NULL)),
lines (source, line_no, raw_line, is_valid) AS (
  SELECT 'tx_lines', *, line_no IN (SELECT line_no FROM tx_rows) FROM tx_lines
  UNION ALL SELECT 'vout_lines', *, line_no IN (SELECT line_no FROM vout_rows) FROM vout_lines
  UNION ALL SELECT 'vin_lines', *, line_no IN (SELECT line_no FROM vin_rows) FROM vin_lines
  UNION ALL SELECT 'block_lines', *, line_no IN (SELECT line_no FROM block_rows) FROM block_lines
  UNION ALL SELECT 'price_lines', *, line_no IN (SELECT line_no FROM price_rows) FROM price_lines),
judged AS (
  SELECT source, line_no, CASE
    WHEN has_header AND raw_line = arg_min(raw_line, line_no) OVER (PARTITION BY source)
      THEN 'header'
    WHEN len(string_split(raw_line, ',')) NOT BETWEEN fewest AND most THEN 'field_count'
    WHEN is_valid THEN 'ok' ELSE 'bad_value' END AS outcome
  FROM lines JOIN forms USING (source))
SELECT source, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM judged GROUP BY ALL
"""


def recover_joint_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover member addresses from joint-address outputs rejected by the field-count check."""
    return export_quality.recover_joint_outputs(
        Tables(spark, data_dir).lines(OUTPUTS.name)
    )


RECOVER_JOINT_OUTPUTS_SQL = f"""
WITH parts AS (
  SELECT line_no, f[1] AS hash, {sql.parse_number("f[2]", "DECIMAL(16,8)")} AS value_btc,
         {sql.parse_integer("f[3]")} AS n, trim(array_to_string(f[4:], ','), ' ') AS rest,
         if(rest LIKE '"%"', rest[2:-2], rest) AS joint, string_split(joint[2:-2], ',') AS members
  FROM (SELECT line_no, string_split(raw_line, ',') AS f FROM vout_lines))
SELECT line_no, unnest(range(len(members)))::INT AS member_index, hash, n, value_btc,
       '{{' || unnest(members) || '}}' AS member_address, len(members)::INT AS member_count
FROM parts
WHERE value_btc IS NOT NULL AND n IS NOT NULL
  AND regexp_full_match(joint, '[{{][0-9A-Za-z]+(,[0-9A-Za-z]+)+[}}]')
"""


def merge_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the stored transactions and return each row with its merge action."""
    tables = Tables(spark, data_dir)
    table = maintenance.transaction_table(spark, scratch_path(spark, "transactions"))
    lines = tables.lines(TRANSACTIONS.name)
    actions = maintenance.merge_transaction_export(table, tables.transactions, lines)
    return (
        table.read()
        .join(actions.select("tx_hash", "action"), "tx_hash", "left")
        .select("tx_hash", "block_hash", "tx_time", "action")
        .fillna("kept", ["action"])
    )


MERGE_TRANSACTION_EXPORT_SQL = f"""
WITH {sql.TX_ROWS_CTE},
old AS (
  FROM ledger_tx
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY tx_time, block_hash) = 1),
new AS (FROM tx_rows QUALIFY line_no = max(line_no) OVER (PARTITION BY tx_hash))
SELECT tx_hash, coalesce(new.block_hash, old.block_hash) AS block_hash,
       coalesce(new.tx_time, old.tx_time) AS tx_time,
       CASE WHEN old.tx_hash IS NULL THEN 'inserted'
            WHEN new.tx_hash IS NULL THEN 'kept'
            WHEN new.block_hash = old.block_hash AND new.tx_time = old.tx_time THEN 'unchanged'
            ELSE 'updated' END AS action
FROM old FULL JOIN new USING (tx_hash)
"""


def refresh_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored daily transaction counts and volume without double counting."""
    tables = Tables(spark, data_dir)
    table = maintenance.daily_volume_table(spark, scratch_path(spark, "volume"))
    backfill = tables.lines(TRANSACTIONS.name), tables.lines(OUTPUTS.name)
    maintenance.refresh_daily_volume(table, tables.transactions, tables.vout, *backfill)
    return table.read()


REFRESH_DAILY_VOLUME_SQL = f"""
WITH {sql.TX_ROWS_CTE}, {sql.VOUT_ROWS_CTE}, {sql.TIMES_CTE}, {sql.OUTPUTS_CTE},
new_times AS (SELECT tx_hash AS txid, arg_max(tx_time, line_no) AS new FROM tx_rows GROUP BY ALL),
new_values AS (SELECT hash, n, arg_max(value_btc, line_no) AS new FROM vout_rows GROUP BY ALL),
timed AS (SELECT txid, coalesce(new, tx_time) AS time FROM times FULL JOIN new_times USING (txid)),
paid AS (
  SELECT hash, coalesce(new, value_btc) AS value FROM outputs FULL JOIN new_values USING (hash, n))
SELECT {sql.day("time")} AS date, count(DISTINCT txid) AS number_transactions,
       {sql.btc_total("sum(value)")} AS volume_btc
FROM timed LEFT JOIN paid ON hash = txid GROUP BY ALL
"""


def consolidate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all four exports into the ledger and return outputs with block, time and spender."""
    export_paths = unpack_exports(
        spark, data_dir, TRANSACTIONS, OUTPUTS, INPUTS, BLOCKS, in_order=True
    )
    tables = Tables(spark, data_dir)
    ledger_path = scratch_path(spark, "ledger")
    merged = consolidation.consolidate_ledger(tables, ledger_path, *export_paths)
    return ledger.coin_histories(
        merged.transactions, merged.vout, merged.vin, merged.blocks
    )


CONSOLIDATE_LEDGER_SQL = f"""
WITH {sql.TX_ROWS_CTE}, {sql.VOUT_ROWS_CTE}, {sql.VIN_ROWS_CTE}, {sql.BLOCK_ROWS_CTE},
listings AS (
  FROM (FROM tx_rows UNION ALL BY NAME FROM ledger_tx)
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY line_no DESC, tx_time, block_hash) = 1),
coins AS (
  FROM (FROM vout_rows UNION ALL BY NAME FROM ledger_vout)
  QUALIFY row_number() OVER (PARTITION BY hash, n ORDER BY line_no DESC) = 1),
blocks AS (
  FROM (FROM block_rows UNION ALL BY NAME FROM ledger_blocks)
  QUALIFY row_number() OVER (PARTITION BY block_hash ORDER BY line_no DESC) = 1),
inputs (txid, hash, n) AS (
  SELECT txid, tx_hash, vout FROM vin_rows UNION SELECT txid, tx_hash, vout FROM ledger_vin),
spenders AS (
  SELECT hash, n, txid AS spent_by, tx_time AS spent_time,
         count(*) OVER (PARTITION BY hash, n) AS claims
  FROM inputs LEFT JOIN listings ON tx_hash = txid
  QUALIFY row_number() OVER (PARTITION BY hash, n ORDER BY tx_time, txid) = 1)
SELECT hash, n, address, value_btc, tx_time, height, coalesce(claims, 0) AS claims, spent_by,
       spent_time
FROM coins LEFT JOIN spenders USING (hash, n) LEFT JOIN listings ON tx_hash = hash
LEFT JOIN blocks USING (block_hash)
"""


def _load_archived_export(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    [export_path] = unpack_exports(spark, data_dir, layout)
    return load_export(spark, export_path, scratch_path(spark, "loaded"), layout).rows
