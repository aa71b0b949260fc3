"""Queries for donations to the target address and known charities, and the target's outflows."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import change, donors, labels
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import TARGET_ADDRESS
from ledgerloom.sources.tables import Tables

_SHARES = f"""{sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
gifts AS (
  SELECT hash AS txid, sum(value_btc) AS gift, count(*) AS target_outputs
  FROM outputs WHERE {sql.IS_TARGET} AND value_btc IS NOT NULL GROUP BY ALL),
funds AS (
  SELECT txid, coalesce(address, 'unknown') AS address, {sql.btc_total("sum(value_btc)")} AS input_btc
  FROM spent WHERE value_btc IS NOT NULL GROUP BY 1, 2),
shares AS (
  SELECT *, gift::DOUBLE * input_btc / sum(input_btc) OVER (PARTITION BY txid) AS donated_btc
  FROM funds JOIN gifts USING (txid) QUALIFY sum(input_btc) OVER (PARTITION BY txid) > 0)"""


def outputs_to_address(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Return all output rows that pay the target address."""
    return donors.outputs_to_address(Tables(spark, data_dir).vout, target)


OUTPUTS_TO_ADDRESS_SQL = f"SELECT * FROM ledger_vout WHERE {sql.IS_TARGET}"


def funding_inputs(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Return the inputs of each transaction paying the target, with its count of target outputs."""
    vin = Tables(spark, data_dir).vin
    return donors.funding_inputs(outputs_to_address(spark, data_dir, target), vin)


FUNDING_INPUTS_SQL = f"""
SELECT txid, tx_hash AS hash, vout AS n, pairings
FROM ledger_vin
JOIN (SELECT hash AS txid, count(*) AS pairings FROM ({OUTPUTS_TO_ADDRESS_SQL}) GROUP BY ALL)
USING (txid)
"""


def total_by_address(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Sum input value per donor, counting each input once per output that pays the target."""
    tables = Tables(spark, data_dir)
    return donors.donor_totals(tables.vout, tables.vin, target)


TOTAL_BY_ADDRESS_SQL = f"WITH {sql.donor_totals_cte()} FROM donors"


def labelled_top_donors(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS, k: int = 10
) -> DataFrame:
    """Return the target's top ``k`` donors, with owner labels where available."""
    tables = Tables(spark, data_dir)
    top_donors = donors.top_donors(tables.vout, tables.vin, target, k)
    return labels.label_wallets(top_donors, tables.labels)


LABELLED_TOP_DONORS_SQL = f"""
WITH {sql.donor_totals_cte()},
owners AS (
  FROM wallet_labels WHERE owner_name IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY address ORDER BY noted_on DESC NULLS LAST, owner_name, category) = 1)
SELECT row_number() OVER (ORDER BY total_btc DESC, address)::INT AS rank,
       address, total_btc, owner_name, category
FROM donors LEFT JOIN owners USING (address) QUALIFY rank <= 10
"""


def top_donors_per_charity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten donors for each address labelled as a charity."""
    tables = Tables(spark, data_dir)
    charities = labels.get_addresses_in_category(tables.labels, labels.CHARITY)
    ranked_donors = donors.top_donors_per_recipient(tables.vout, tables.vin, charities)
    return ranked_donors.withColumnRenamed("recipient", "charity")


TOP_DONORS_PER_CHARITY_SQL = f"""
WITH totals AS (
  SELECT gift.address AS charity, source.address AS donor,
         {sql.btc_total("sum(source.value_btc)")} AS total_btc
  FROM ledger_vout AS gift
  JOIN ledger_vin ON txid = gift.hash
  JOIN ledger_vout AS source ON source.hash = tx_hash AND source.n = vout
  WHERE gift.address IN (SELECT address FROM wallet_labels WHERE category = 'charity')
    AND source.address IS NOT NULL AND source.value_btc IS NOT NULL
  GROUP BY ALL)
SELECT charity,
       row_number() OVER (PARTITION BY charity ORDER BY total_btc DESC, donor)::INT AS rank,
       donor, total_btc
FROM totals QUALIFY rank <= 10
"""


def attributed_donations(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Allocate each transaction's payment to the target pro rata across its input addresses."""
    tables = Tables(spark, data_dir)
    return donors.attributed_donations(tables.vout, tables.vin, target)


ATTRIBUTED_DONATIONS_SQL = f"""
WITH {_SHARES} SELECT txid, address, input_btc, donated_btc FROM shares
"""


def donations_in_pounds(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Convert each attributed donation to GBP using the price and exchange rate as of its date."""
    tables = Tables(spark, data_dir)
    donations = attributed_donations(spark, data_dir, target)
    return donors.donations_in_fiat(
        donations, tables.transactions, tables.prices, tables.fx_rates
    )


DONATIONS_IN_POUNDS_SQL = f"""
WITH {_SHARES}, {sql.TIMES_CTE}, {sql.QUOTES_CTE}, {sql.RATES_CTE}
SELECT txid, address, date, donated_btc, value_usd AS price_usd, gbp_per_usd,
       donated_btc * value_usd * gbp_per_usd AS donated_gbp
FROM (SELECT *, {sql.day("tx_time")} AS date FROM shares LEFT JOIN times USING (txid))
ASOF LEFT JOIN quotes USING (date) ASOF LEFT JOIN rates USING (date)
"""


def top_donors_in_pounds(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` donors by GBP total, valuing each donation as of its date."""
    tables = Tables(spark, data_dir)
    donations = donors.external_donations(tables.vout, tables.vin, target)
    market_data = tables.prices, tables.fx_rates
    return donors.top_donors_in_fiat(
        donors.donations_in_fiat(donations, tables.transactions, *market_data), k
    )


TOP_DONORS_IN_POUNDS_SQL = f"""
WITH {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
known AS (
  SELECT txid, address, sum(value_btc)::DOUBLE / sum(sum(value_btc)) OVER named AS part
  FROM spent WHERE value_btc > 0 AND txid NOT IN (SELECT txid FROM spent WHERE {sql.IS_TARGET})
  GROUP BY txid, address WINDOW named AS (PARTITION BY txid, coalesce(address, 'unknown'))),
totals AS (
  SELECT address, count(*) AS donations, sum(d.donated_btc * part) AS donated_btc,
         sum(if(d.donated_gbp IS NULL, d.donated_btc * part, 0)) AS unvalued_btc,
         sum(d.donated_gbp * part) AS donated_gbp
  FROM ({DONATIONS_IN_POUNDS_SQL}) AS d JOIN known USING (txid, address) GROUP BY address)
SELECT row_number() OVER (ORDER BY donated_gbp DESC NULLS LAST, address)::INT AS rank, *
FROM totals QUALIFY rank <= 10
"""


def donor_measures(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Compare each donor's input-based totals, which overstate donations, to the pro rata total."""
    tables = Tables(spark, data_dir)
    return donors.donor_measures(tables.vout, tables.vin, target)


DONOR_MEASURES_SQL = f"""
WITH {_SHARES},
totals AS (
  SELECT address, count(*) AS donations, {sql.btc_total("sum(shares.input_btc)")} AS input_btc,
         {sql.btc_total("sum(shares.input_btc * target_outputs::INT)")} AS paired_btc,
         sum(donated_btc) AS attributed_btc
  FROM shares GROUP BY address)
SELECT *, row_number() OVER (ORDER BY paired_btc DESC, address) AS paired_rank,
       row_number() OVER (ORDER BY input_btc DESC, address) AS input_rank
FROM totals
"""


def donor_totals_without_change(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Return the total each donor spent in donation transactions, net of detected change."""
    tables = Tables(spark, data_dir)
    classified_outputs = change.detect_change_outputs(
        tables.vout, tables.vin, tables.transactions
    )
    return donors.donor_totals_without_change(
        tables.vout, tables.vin, classified_outputs, target
    )


def donations_by_month(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Aggregate donations, donors and new donors by month, excluding the target's own change."""
    tables = Tables(spark, data_dir)
    return donors.donations_by_month(
        tables.vout, tables.vin, tables.transactions, target
    )


DONATIONS_BY_MONTH_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
gifts AS (
  SELECT txid, {sql.month("tx_time")} AS month, sum(value_btc) AS gift
  FROM outputs JOIN times ON txid = hash
  WHERE {sql.IS_TARGET} AND hash NOT IN (SELECT txid FROM spent WHERE {sql.IS_TARGET})
  GROUP BY ALL),
givers AS (
  SELECT address, month, month = min(month) OVER (PARTITION BY address) AS is_new
  FROM gifts JOIN spent USING (txid))
SELECT month, count(*) AS donations, {sql.btc_total("sum(gift)")} AS received_btc,
  (SELECT count(DISTINCT address) FROM givers WHERE month = gifts.month) AS donors,
  (SELECT count(DISTINCT address) FROM givers WHERE month = gifts.month AND is_new) AS new_donors
FROM gifts GROUP BY month
"""


def target_outflows(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Aggregate the target's outgoing payments by recipient address."""
    tables = Tables(spark, data_dir)
    return donors.target_outflows(tables.vout, tables.vin, tables.transactions, target)


TARGET_OUTFLOWS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE}, {sql.SPENT_CTE}
SELECT coalesce(address, 'unknown') AS address, count(DISTINCT hash) AS tx_count,
       {sql.btc_total("sum(value_btc)")} AS paid_btc,
       min({sql.day("tx_time")}) AS first_date, max({sql.day("tx_time")}) AS last_date
FROM outputs LEFT JOIN times ON txid = hash
WHERE NOT {sql.IS_TARGET} AND hash IN (SELECT txid FROM spent WHERE {sql.IS_TARGET})
GROUP BY 1
"""
