"""Tests that full-ledger jobs limit shuffle size and avoid key collisions, on synthetic ledgers."""

import hashlib
from decimal import Decimal

import pytest

from ledgerloom.queries import addresses, graphs, loading
from tests.comparison import assert_matches_sql
from tests.ledgers import write_tables

NUM_TRANSACTIONS = 4_000

# Valid hashes mixed with IDs that resemble a hash or have the same length as a packed one.
EDGE_CASE_NAMES = [
    "61" * 32,
    "a" * 32,
    "a" * 32 + "\0",
    "A" * 64,
    "a" * 64,
    "a" * 64 + "\n",
    "é",
    "",
]


def digest(text):
    return hashlib.sha256(str(text).encode()).hexdigest()


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a ledger in which each transaction spends an output of the previous one.

    The transactions with edge-case IDs also double-spend outputs, all at the same timestamp.
    """
    txids = [*EDGE_CASE_NAMES, *map(digest, range(NUM_TRANSACTIONS))]
    double_spends = [
        (txid, txids[-1 - k], 1)
        for k in range(7)
        for txid in EDGE_CASE_NAMES[k : k + 2]
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        ledger_tx=[
            (txid, digest(k // 10), k // 10, 1, 2) for k, txid in enumerate(txids)
        ],
        ledger_vout=[
            (txid, Decimal(k + 1), n, digest((k // 8, n))[:34])
            for k, txid in enumerate(txids)
            for n in (0, 1)
        ],
        ledger_vin=[
            *zip(txids[1:], txids, [0] * len(txids)),
            *double_spends,
            *double_spends,
        ],
        vout_lines=[
            (k, f"{digest(k)},1,0,{{new}}") for k in range(0, NUM_TRANSACTIONS, 50)
        ],
    )


def measure_shuffle_bytes_per_transaction(spark, query, reference_sql, data_dir):
    """Check a query against its reference SQL and return shuffle bytes written per transaction."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    baseline_bytes = get_total_shuffle_bytes()
    assert_matches_sql(query(spark, data_dir), reference_sql, data_dir)
    return (get_total_shuffle_bytes() - baseline_bytes) / NUM_TRANSACTIONS


def test_consolidation_stays_within_shuffle_budget(large_scale, chain_dir):
    job = loading.consolidate_ledger, loading.CONSOLIDATE_LEDGER_SQL
    assert 0 < measure_shuffle_bytes_per_transaction(large_scale, *job, chain_dir) < 900


def test_address_statements_stay_within_shuffle_budget(large_scale, chain_dir):
    job = addresses.address_statements, addresses.ADDRESS_STATEMENTS_SQL
    assert (
        0 < measure_shuffle_bytes_per_transaction(large_scale, *job, chain_dir) < 1_200
    )


def test_address_rank_stays_within_shuffle_budget(large_scale, chain_dir):
    job = graphs.address_rank, graphs.ADDRESS_RANK_SQL
    assert (
        0 < measure_shuffle_bytes_per_transaction(large_scale, *job, chain_dir) < 1_150
    )


def test_address_flows_stay_within_shuffle_budget(large_scale, chain_dir):
    job = graphs.address_flows, graphs.ADDRESS_FLOWS_SQL
    assert (
        0 < measure_shuffle_bytes_per_transaction(large_scale, *job, chain_dir) < 1_500
    )
