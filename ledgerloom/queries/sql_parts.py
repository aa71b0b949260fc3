"""Shared DuckDB expressions and CTEs used to build each query's SQL."""

from ledgerloom.queries.common import TARGET_ADDRESS

IS_TARGET = f"coalesce(contains(address, '{TARGET_ADDRESS}'), false)"


def day(epoch: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({epoch} // 86400)::INT)"


def month(epoch: str) -> str:
    """Return SQL that formats epoch seconds as a UTC month (``YYYY-MM``)."""
    return f"strftime({day(epoch)}, '%Y-%m')"


def btc_total(amount: str) -> str:
    """Return SQL that casts a BTC total to a decimal, replacing null with zero."""
    return f"coalesce({amount}, 0)::DECIMAL(26,8)"


def parse_number(expr: str, sql_type: str) -> str:
    """Return SQL that parses a string as a number, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST(trim({expr}) AS {sql_type}), NULL)"


def parse_integer(expr: str, sql_type: str = "INT") -> str:
    """Return SQL that parses a string as an integer, yielding null if it is invalid."""
    pattern = " *[+-]?[0-9]+ *"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST(trim({expr}) AS {sql_type}), NULL)"


def _split_fields(table: str, has_header: bool = False) -> str:
    header = f"(SELECT arg_min(raw_line, line_no) FROM {table})"
    predicate = f"raw_line <> {header}" if has_header else "true"
    return f"(SELECT line_no, string_split(raw_line, ',') AS f FROM {table} WHERE {predicate})"


_EPOCH = f"TRY_CAST(floor({parse_number('f[3]', 'DOUBLE')}) AS UINTEGER)::BIGINT"

# CTEs that parse each export and keep only its valid rows.
TX_ROWS_CTE = f"""tx_rows AS (
  SELECT line_no, f[1] AS tx_hash, f[2] AS block_hash, {_EPOCH} AS tx_time,
         {parse_integer("f[4]")} AS input_count, {parse_integer("f[5]")} AS output_count
  FROM {_split_fields("tx_lines", has_header=True)}
  WHERE len(f) = 5 AND tx_time IS NOT NULL)"""

VOUT_ROWS_CTE = f"""vout_rows AS (
  SELECT line_no, f[1] AS hash, {parse_number("f[2]", "DECIMAL(16,8)")} AS value_btc,
         {parse_integer("f[3]")} AS n, f[4] AS address
  FROM {_split_fields("vout_lines")}
  WHERE len(f) = 4 AND value_btc IS NOT NULL AND n IS NOT NULL)"""

VIN_ROWS_CTE = f"""vin_rows AS (
  SELECT line_no, f[1] AS txid, f[2] AS tx_hash, {parse_integer("f[3]")} AS vout
  FROM {_split_fields("vin_lines")}
  WHERE len(f) = 3 AND vout IS NOT NULL)"""

BLOCK_ROWS_CTE = f"""block_rows AS (
  SELECT line_no, {parse_integer("f[1]", "BIGINT")} AS height, f[2] AS block_hash,
         {_EPOCH} AS block_time, {parse_number("f[4]", "DOUBLE")} AS difficulty
  FROM {_split_fields("block_lines", has_header=True)}
  WHERE len(f) = 4 AND height IS NOT NULL AND block_time IS NOT NULL AND isfinite(difficulty))"""

PRICE_ROWS_CTE = f"""price_rows AS (
  SELECT line_no, TRY_CAST(f[1] AS DATE) AS date, {parse_number("f[6]", "DOUBLE")} AS value_usd
  FROM {_split_fields("price_lines", has_header=True)}
  WHERE len(f) >= 7 AND regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND year(date) > 0 AND isfinite(value_usd))"""

# CTEs that deduplicate the loaded ledger. SPENT_CTE depends on OUTPUTS_CTE.
TIMES_CTE = """times AS (
  SELECT tx_hash AS txid, min(tx_time) AS tx_time
  FROM ledger_tx WHERE tx_time IS NOT NULL GROUP BY tx_hash)"""

OUTPUTS_CTE = "outputs AS (SELECT DISTINCT * FROM ledger_vout)"

SPENT_CTE = """spent AS (
  SELECT txid, outputs.*
  FROM (SELECT DISTINCT * FROM ledger_vin) JOIN outputs ON hash = tx_hash AND n = vout)"""

QUOTES_CTE = """quotes AS (
  SELECT price_date AS date, adj_close_usd AS value_usd
  FROM prices WHERE adj_close_usd IS NOT NULL)"""

RATES_CTE = """rates AS (
  SELECT rate_date AS date, gbp_per_usd FROM fx_rates WHERE gbp_per_usd IS NOT NULL)"""


def daily_counts_cte(transactions: str = "ledger_tx") -> str:
    """Build the ``counts`` CTE: the number of transaction rows per day."""
    return f"""counts AS (
      SELECT {day("tx_time")} AS date, count(*) AS number_transactions
      FROM {transactions} WHERE tx_time IS NOT NULL GROUP BY ALL)"""


def daily_volumes_cte(
    transactions: str = "ledger_tx", vout: str = "ledger_vout"
) -> str:
    """Build the ``volumes`` CTE: daily row count and value of transactions joined to outputs."""
    return f"""volumes AS (
      SELECT {day("tx_time")} AS date, count(*) AS outputs, {btc_total("sum(value_btc)")} AS volume_btc
      FROM {transactions} JOIN {vout} ON hash = tx_hash
      WHERE tx_time IS NOT NULL AND value_btc IS NOT NULL GROUP BY ALL)"""


def daily_blocks_cte(blocks: str = "ledger_blocks") -> str:
    """Build the ``block_days`` CTE: daily block row count with total and average difficulty."""
    return f"""block_days AS (
      SELECT {day("block_time")} AS date, count(*) AS number_blocks,
             sum(difficulty) AS combined_difficulty, avg(difficulty) AS average_difficulty
      FROM {blocks} WHERE block_time IS NOT NULL AND difficulty IS NOT NULL GROUP BY ALL)"""


def daily_features_cte(
    transactions: str = "ledger_tx",
    vout: str = "ledger_vout",
    blocks: str = "ledger_blocks",
) -> str:
    """Build the ``features`` CTE and its dependencies, keeping days that have all five features."""
    return f"""{daily_counts_cte(transactions)}, {daily_volumes_cte(transactions, vout)},
    {daily_blocks_cte(blocks)},
    features AS (
      SELECT date, number_transactions, volume_btc::DOUBLE AS volume_transacted_btc,
             average_difficulty AS blocks_average_difficulty_per_day, number_blocks,
             combined_difficulty AS combined_block_difficulty_per_day
      FROM counts JOIN volumes USING (date) JOIN block_days USING (date))"""


def donor_totals_cte(vout: str = "ledger_vout", vin: str = "ledger_vin") -> str:
    """Build the ``donors`` CTE: target outputs joined to their transaction's inputs, by donor."""
    return f"""donors AS (
      SELECT source.address, count(*) AS pairings, {btc_total("sum(source.value_btc)")} AS total_btc
      FROM (SELECT hash FROM {vout} WHERE {IS_TARGET}) AS gift
      JOIN {vin} AS input ON input.txid = gift.hash
      JOIN {vout} AS source ON source.hash = input.tx_hash AND source.n = input.vout
      WHERE source.address IS NOT NULL AND source.value_btc IS NOT NULL GROUP BY ALL)"""
