"""Daily and monthly time series queries over the ledger tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import first_day_of_month, last_day_of_month
from ledgerloom.operators import activity, change, valuation, volume
from ledgerloom.operators.series import add_external_features
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import build_ledger_features
from ledgerloom.sources.tables import Tables


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction rows per UTC month across the whole ledger."""
    return activity.count_by_month(Tables(spark, data_dir).transactions)


COUNT_BY_MONTH_SQL = f"""
SELECT {sql.month("tx_time")} AS month, count(*) AS number_transactions
FROM ledger_tx WHERE tx_time IS NOT NULL GROUP BY ALL
"""


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly transaction counts with growth rate and running total."""
    return activity.usage_trend(Tables(spark, data_dir).transactions)


USAGE_TREND_SQL = f"""
WITH months AS (
  SELECT strftime(DATE '2009-01-01' + to_months(range::INT), '%Y-%m') AS month FROM range(72)),
filled AS (
  SELECT month, coalesce(number_transactions, 0) AS n
  FROM months LEFT JOIN ({COUNT_BY_MONTH_SQL}) USING (month))
SELECT month, n AS number_transactions, (n - lag(n) OVER w) / nullif(lag(n) OVER w, 0) AS growth,
       (sum(n) OVER w)::BIGINT AS running_total
FROM filled WINDOW w AS (ORDER BY month)
"""


def daily_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction rows per UTC day."""
    return activity.daily_transaction_count(Tables(spark, data_dir).transactions)


DAILY_TRANSACTION_COUNT_SQL = f"WITH {sql.daily_counts_cte()} FROM counts"


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily transaction row count and total output value, including change."""
    tables = Tables(spark, data_dir)
    return activity.daily_volume(tables.transactions, tables.vout)


DAILY_VOLUME_SQL = f"""
WITH {sql.daily_counts_cte()}, {sql.daily_volumes_cte()}
SELECT date, number_transactions, volume_btc FROM counts LEFT JOIN volumes USING (date)
"""


def daily_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily block row count with total and mean difficulty."""
    return activity.daily_block_stats(Tables(spark, data_dir).blocks)


DAILY_BLOCK_STATS_SQL = f"WITH {sql.daily_blocks_cte()} FROM block_days"


def daily_features_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily series to a 2009-2014 date spine to show days missing from the features."""
    tables = Tables(spark, data_dir)
    bounds = first_day_of_month(activity.FIRST_MONTH), last_day_of_month(
        activity.LAST_MONTH
    )
    return activity.daily_features_calendar(
        tables.transactions, tables.blocks, tables.vout, *bounds
    )


DAILY_FEATURES_CALENDAR_SQL = f"""
WITH {sql.daily_features_cte()}
SELECT date, coalesce(number_transactions, 0) AS number_transactions, volume_btc,
       coalesce(number_blocks, 0) AS number_blocks, combined_difficulty, average_difficulty,
       date IN (SELECT date FROM features) AS is_feature_day
FROM (SELECT DATE '2009-01-01' + range::INT AS date FROM range(2191))
LEFT JOIN counts USING (date) LEFT JOIN volumes USING (date) LEFT JOIN block_days USING (date)
"""


def external_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily features to the same day's price, trading volume and exchange rate."""
    tables = Tables(spark, data_dir)
    return add_external_features(
        build_ledger_features(tables), tables.prices, tables.fx_rates
    )


EXTERNAL_FEATURES_SQL = f"""
WITH {sql.daily_features_cte()}
SELECT features.*, adj_close_usd AS value_usd, volume_usd AS market_volume_usd, gbp_per_usd,
       adj_close_usd IS NOT NULL AND volume_usd IS NOT NULL AND gbp_per_usd IS NOT NULL
         AS is_complete
FROM features LEFT JOIN prices ON price_date = date LEFT JOIN fx_rates ON rate_date = date
"""


def lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily lag and rolling mean features, with the next day's price as the label."""
    tables = Tables(spark, data_dir)
    return activity.lagged_features(tables.transactions, tables.vout, tables.prices)


LAGGED_FEATURES_SQL = f"""
WITH {sql.daily_counts_cte()}, {sql.daily_volumes_cte()}, {sql.QUOTES_CTE}
SELECT date, number_transactions, {sql.btc_total("volume_btc")} AS volume_btc,
  coalesce((SELECT number_transactions FROM counts WHERE date = d.date - 1), 0)
    AS transactions_lag_1,
  coalesce((SELECT number_transactions FROM counts WHERE date = d.date - 7), 0)
    AS transactions_lag_7,
  (SELECT sum(number_transactions) / 7 FROM counts WHERE date BETWEEN d.date - 6 AND d.date)
    AS transactions_mean_7,
  coalesce((SELECT sum(volume_btc) FROM volumes WHERE date BETWEEN d.date - 29 AND d.date), 0)
    ::DOUBLE / 30 AS volume_mean_30,
  (SELECT value_usd FROM quotes WHERE date = d.date) AS value_usd,
  (SELECT value_usd FROM quotes WHERE date = d.date + 1) AS next_value_usd
FROM counts AS d LEFT JOIN volumes USING (date)
"""


def daily_volume_without_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split daily volume into minted, change and transferred amounts."""
    tables = Tables(spark, data_dir)
    return volume.daily_volume_without_change(
        tables.transactions, tables.vout, tables.vin
    )


DAILY_VOLUME_WITHOUT_CHANGE_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
kinds AS (
  SELECT tx_time, value_btc, CASE
    WHEN hash IN (SELECT txid FROM ledger_vin WHERE vout = -1) THEN 'minted'
    WHEN EXISTS (FROM spent WHERE spent.txid = paid.hash AND spent.address = paid.address)
      THEN 'change'
    ELSE 'transferred' END AS kind
  FROM outputs AS paid JOIN times ON txid = hash)
SELECT {sql.day("tx_time")} AS date, {sql.btc_total("sum(value_btc)")} AS gross_btc,
       {sql.btc_total("sum(value_btc) FILTER (kind = 'minted')")} AS minted_btc,
       {sql.btc_total("sum(value_btc) FILTER (kind = 'change')")} AS change_btc,
       {sql.btc_total("sum(value_btc) FILTER (kind = 'transferred')")} AS transferred_btc
FROM kinds GROUP BY ALL
"""


def daily_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment volume, excluding coinbase outputs and all detected change."""
    tables = Tables(spark, data_dir)
    return change.daily_payment_volume(tables.vout, tables.vin, tables.transactions)


def monthly_volume_in_fiat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume in USD and GBP, converted at daily prices and exchange rates."""
    tables = Tables(spark, data_dir)
    return volume.monthly_volume_in_fiat(
        tables.transactions, tables.vout, tables.prices, tables.fx_rates
    )


MONTHLY_VOLUME_IN_FIAT_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.QUOTES_CTE}, {sql.RATES_CTE},
dated AS (
  SELECT {sql.day("tx_time")} AS date, value_btc
  FROM outputs JOIN times ON txid = hash WHERE value_btc IS NOT NULL)
SELECT strftime(date, '%Y-%m') AS month, {sql.btc_total("sum(value_btc)")} AS volume_btc,
       sum(value_btc * value_usd) AS volume_usd,
       sum(value_btc * value_usd * gbp_per_usd) AS volume_gbp,
       {sql.btc_total("sum(value_btc) FILTER (value_usd * gbp_per_usd IS NULL)")} AS unconverted_btc
FROM dated ASOF LEFT JOIN quotes USING (date) ASOF LEFT JOIN rates USING (date) GROUP BY ALL
"""


def daily_coin_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coin days destroyed and the value-weighted mean age of spent outputs."""
    tables = Tables(spark, data_dir)
    return volume.daily_coin_age(tables.transactions, tables.vout, tables.vin)


DAILY_COIN_AGE_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE}
SELECT {sql.day("later.tx_time")} AS date, count(*) AS inputs,
       {sql.btc_total("sum(value_btc)")} AS spent_btc,
       sum(value_btc * (greatest(later.tx_time - earlier.tx_time, 0) / 86400)) AS coin_days,
       coin_days / nullif(spent_btc, 0) AS mean_age_days
FROM spent JOIN times AS later USING (txid) JOIN times AS earlier ON earlier.txid = hash
WHERE value_btc IS NOT NULL GROUP BY 1
"""


def daily_realised_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each day's UTXO set at cost basis (realised value) and at that day's market price."""
    tables = Tables(spark, data_dir)
    return valuation.daily_realised_value(
        tables.transactions, tables.vout, tables.vin, tables.prices
    )


DAILY_REALISED_VALUE_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.QUOTES_CTE},
days AS (SELECT txid, {sql.day("tx_time")} AS date FROM times),
calendar AS (
  FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM days)
  ASOF LEFT JOIN quotes USING (date)),
spends AS (
  SELECT tx_hash AS hash, vout AS n, min(date) AS spent
  FROM ledger_vin JOIN days USING (txid) GROUP BY ALL),
coins AS (
  SELECT value_btc, date AS made, coalesce(spent, DATE '9999-01-01') AS spent,
         coalesce(value_usd, 0) AS cost
  FROM outputs JOIN days ON txid = hash JOIN calendar USING (date) LEFT JOIN spends USING (hash, n)
  WHERE value_btc IS NOT NULL)
SELECT date, count(value_btc) AS held_outputs, {sql.btc_total("sum(value_btc)")} AS supply_btc,
       coalesce(sum(value_btc * cost), 0) AS realised_usd, supply_btc * value_usd AS market_usd,
       if(value_usd IS NULL, NULL, {sql.btc_total("sum(value_btc) FILTER (cost < value_usd)")})
         AS in_profit_btc
FROM calendar LEFT JOIN coins ON made <= date AND date < spent GROUP BY date, value_usd
"""
