"""Graph queries over the ledger: value flows, wallet clustering and fund tracing."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import flows, tracing, wallets
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import TARGET_ADDRESS
from ledgerloom.sources.tables import Tables

# Defines ``flows``. Requires a ``coins`` CTE of distinct outputs with a party and a non-null value.
_FLOWS = """senders AS (
  SELECT txid, party, sum(value_btc) AS spent,
         sum(sum(value_btc)) OVER (PARTITION BY txid) AS funding
  FROM (SELECT DISTINCT * FROM ledger_vin) JOIN coins ON hash = tx_hash AND n = vout
  GROUP BY txid, party),
receivers AS (SELECT hash AS txid, party, sum(value_btc) AS paid FROM coins GROUP BY ALL),
flows AS (
  SELECT txid, senders.party AS sender, receivers.party AS receiver,
         paid::DOUBLE * spent / funding AS flow
  FROM senders JOIN receivers USING (txid) WHERE funding > 0)"""

_WALLETS = f"""RECURSIVE {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
together AS (
  SELECT DISTINCT a.address AS a, b.address AS b
  FROM spent AS a JOIN spent AS b USING (txid) WHERE a.address <> b.address),
reach (address, origin) AS (
  SELECT address, address FROM outputs
  WHERE address IS NOT NULL AND address NOT IN (SELECT a FROM together WHERE b < a)
  UNION SELECT b, origin FROM reach JOIN together ON a = address WHERE b > origin),
wallets AS (
  SELECT address, min(origin) AS wallet, count(*) OVER (PARTITION BY min(origin)) AS wallet_size
  FROM reach GROUP BY address)"""


def address_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all edges of the address payment graph, weighted by value transferred."""
    tables = Tables(spark, data_dir)
    return flows.address_flows(tables.vout, tables.vin)


ADDRESS_FLOWS_SQL = f"""
WITH coins AS (
  SELECT DISTINCT *, coalesce(address, 'unknown') AS party
  FROM ledger_vout WHERE value_btc IS NOT NULL),
{_FLOWS}
SELECT sender AS from_address, receiver AS to_address, count(*) AS tx_count, sum(flow) AS flow_btc
FROM flows GROUP BY ALL
"""


def category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly BTC flows between owner categories."""
    tables = Tables(spark, data_dir)
    return flows.category_flows(
        tables.vout, tables.vin, tables.transactions, tables.labels
    )


CATEGORY_FLOWS_SQL = f"""
WITH {sql.TIMES_CTE}, {sql.OUTPUTS_CTE},
categories AS (
  SELECT address, first(category ORDER BY noted_on DESC NULLS LAST, category) AS category
  FROM wallet_labels WHERE category IS NOT NULL GROUP BY address),
coins AS (
  SELECT *, coalesce(category, 'unknown') AS party
  FROM outputs LEFT JOIN categories USING (address) WHERE value_btc IS NOT NULL),
{_FLOWS}
SELECT {sql.month("tx_time")} AS month, sender AS from_category, receiver AS to_category,
       count(*) AS tx_count, sum(flow) AS flow_btc
FROM flows JOIN times USING (txid) GROUP BY ALL
"""


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each address in the payment graph."""
    tables = Tables(spark, data_dir)
    return flows.address_rank(tables.vout, tables.vin)


ADDRESS_RANK_SQL = f"""
WITH RECURSIVE {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
links AS (
  SELECT DISTINCT spent.address AS a, outputs.address AS b
  FROM spent JOIN outputs ON outputs.hash = txid WHERE a <> b),
nodes AS (
  SELECT address, count(*) FILTER (NOT leaves) AS in_links, count(*) FILTER (leaves) AS out_links,
         count(*) OVER () AS size
  FROM (SELECT a AS address, true AS leaves FROM links UNION ALL SELECT b, false FROM links)
  GROUP BY address),
scores (iteration, address, score) AS (
  SELECT 0, address, 1 / size FROM nodes
  UNION ALL (
    WITH held AS (FROM scores JOIN nodes USING (address) WHERE iteration < 10),
    inflows AS (
      SELECT b AS address, sum(score / out_links) AS inflow
      FROM held JOIN links ON a = address GROUP BY b)
    SELECT iteration + 1, address, 0.15 / size + 0.85 * (
      coalesce(inflow, 0) + sum(if(out_links = 0, score, 0)) OVER () / size)
    FROM held LEFT JOIN inflows USING (address)))
SELECT address, score, in_links, out_links
FROM scores JOIN nodes USING (address) WHERE iteration = 10
"""


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into wallets using the common-input-ownership heuristic."""
    tables = Tables(spark, data_dir)
    return wallets.wallet_clusters(tables.vout, tables.vin)


WALLET_CLUSTERS_SQL = f"WITH {_WALLETS} FROM wallets"


def infer_wallet_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known owner names to the other addresses in the same wallet."""
    labels = Tables(spark, data_dir).labels
    return wallets.infer_wallet_owners(wallet_clusters(spark, data_dir), labels)


INFER_WALLET_OWNERS_SQL = f"""
WITH {_WALLETS},
claims AS (
  SELECT DISTINCT address, wallet, lower(trim(owner_name, ' ')) AS name
  FROM wallet_labels JOIN wallets USING (address) WHERE name <> ''),
owners AS (
  SELECT wallet, name, count(*) AS votes, count(*) OVER (PARTITION BY wallet) - 1 AS rival_names
  FROM claims GROUP BY wallet, name
  QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY votes DESC, name) = 1)
SELECT address, name AS owner_name, votes, rival_names,
       address IN (SELECT address FROM claims) AS is_labelled
FROM wallets JOIN owners USING (wallet)
"""


def top_donor_wallets(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS, k: int = 10
) -> DataFrame:
    """Return the target's top ``k`` donors, treating all addresses in a wallet as one donor."""
    tables = Tables(spark, data_dir)
    clusters = wallet_clusters(spark, data_dir)
    return wallets.top_donor_wallets(clusters, tables.vout, tables.vin, target, k)


TOP_DONOR_WALLETS_SQL = f"""
WITH {_WALLETS},
totals AS (
  SELECT wallet, wallet_size, count(DISTINCT txid) AS donations,
         {sql.btc_total("sum(value_btc)")} AS donated_btc
  FROM (SELECT DISTINCT txid, wallet, wallet_size FROM spent JOIN wallets USING (address))
  JOIN outputs ON hash = txid
  WHERE {sql.IS_TARGET} AND txid NOT IN (SELECT txid FROM spent WHERE {sql.IS_TARGET})
  GROUP BY ALL)
SELECT row_number() OVER (ORDER BY donated_btc DESC, wallet)::INT AS rank, *
FROM totals QUALIFY rank <= 10
"""


def donation_ancestry(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Trace payments to the target back through all ancestors to their coinbase transactions."""
    tables = Tables(spark, data_dir)
    return tracing.donation_ancestry(tables.vout, tables.vin, target)


DONATION_ANCESTRY_SQL = f"""
WITH RECURSIVE reached (node, hops) USING KEY (node) AS (
  SELECT DISTINCT hash, 0 FROM ledger_vout WHERE {sql.IS_TARGET}
  UNION ALL
  SELECT DISTINCT tx_hash, hops + 1 FROM reached JOIN ledger_vin ON txid = node
  WHERE vout >= 0 AND tx_hash NOT IN (SELECT node FROM recurring.reached))
SELECT node AS tx_hash, hops, node IN (SELECT txid FROM ledger_vin WHERE vout = -1) AS is_minting
FROM reached
"""


def trace_donated_funds(
    spark: SparkSession, data_dir: str, target: str = TARGET_ADDRESS
) -> DataFrame:
    """Trace the target's funds to recipients within five hops, allocating pro rata at each hop."""
    tables = Tables(spark, data_dir)
    return tracing.trace_donated_funds(tables.vout, tables.vin, target)


TRACE_DONATED_FUNDS_SQL = f"""
WITH RECURSIVE coins AS (
  SELECT *, value_btc::DOUBLE / sum(value_btc) OVER (PARTITION BY hash) AS share
  FROM (SELECT DISTINCT * FROM ledger_vout WHERE value_btc > 0)),
carried (hop, hash, n, address, amount) AS (
  SELECT 0, hash, n, address, value_btc::DOUBLE FROM coins WHERE {sql.IS_TARGET}
  UNION ALL
  SELECT hop + 1, hash, n, address, collected * share
  FROM (
    SELECT hop, txid, sum(amount) AS collected
    FROM carried JOIN (SELECT DISTINCT * FROM ledger_vin) ON tx_hash = hash AND vout = n
    WHERE hop < 5 GROUP BY ALL)
  JOIN coins ON hash = txid WHERE NOT {sql.IS_TARGET})
SELECT hop, coalesce(address, 'unknown') AS address, count(*) AS outputs, sum(amount) AS traced_btc
FROM carried WHERE hop > 0 GROUP BY 1, 2
"""


def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect peel chains: runs of small payments that respend a large remainder, inflating volume."""
    tables = Tables(spark, data_dir)
    return tracing.peel_chains(tables.vout, tables.vin)


PEEL_CHAINS_SQL = f"""
WITH RECURSIVE {sql.OUTPUTS_CTE},
steps AS (
  FROM (FROM (SELECT DISTINCT * FROM ledger_vin) QUALIFY count(*) OVER (PARTITION BY txid) = 1)
  JOIN (
    SELECT hash AS txid, first(n ORDER BY value_btc DESC, n) AS remainder,
           {sql.btc_total("min(value_btc)")} AS paid, {sql.btc_total("sum(value_btc)")} AS volume
    FROM outputs GROUP BY hash HAVING count(*) = 2 AND count(value_btc) = 2) USING (txid)),
links AS (
  SELECT a.txid AS before, min(b.txid) AS follower
  FROM steps AS a JOIN steps AS b ON b.tx_hash = a.txid AND b.vout = a.remainder GROUP BY ALL),
chains (first_tx, txid, position) AS (
  SELECT txid, txid, 1 FROM steps WHERE txid NOT IN (SELECT follower FROM links)
  UNION ALL SELECT first_tx, follower, position + 1 FROM chains JOIN links ON before = txid)
SELECT first_tx, arg_max(txid, position) AS last_tx, count(*) AS step_count,
       {sql.btc_total("sum(paid)")} AS paid_btc, {sql.btc_total("sum(volume)")} AS volume_btc
FROM chains JOIN steps USING (txid) GROUP BY first_tx HAVING count(*) >= 3
"""
