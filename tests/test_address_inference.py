"""Tests for change detection and address classification, using manual cases and held-out labels."""

from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom.functions.addresses import COINBASE_HASH
from ledgerloom.operators import change
from ledgerloom.queries import activity, addresses, donors
from ledgerloom.queries import sql_parts as sql
from ledgerloom.queries.common import TARGET_ADDRESS
from tests.comparison import assert_same_rows, fetch
from tests.ledgers import write_tables

# Synthetic transactions: (number of 10-coin inputs from {payer}, outputs, expected change output).
CASES = {
    "returned": (
        1,
        [("{new}", "3.12345"), ("{payer}", "6")],
        (1, change.PAYER_ADDRESS),
    ),
    "one fresh": (1, [("{shop}", "3.12345"), ("{new}", "6")], (1, change.ONLY_FRESH)),
    "needless input": (
        2,
        [("{new}", "2"), ("{new}", "17.12345")],
        (0, change.BELOW_EVERY_INPUT),
    ),
    "uneven": (1, [("{new}", "2.5"), ("{new}", "7.4999")], (1, change.ONLY_NON_ROUND)),
    "ambiguous": (1, [("{new}", "2.12345"), ("{new}", "7.12345")], None),
    "none fresh": (1, [("{shop}", "2"), (None, "7.12345")], None),
    "sweep": (1, [("{new}", "9.9999")], None),
    "minting": (0, [("{shop}", "25"), ("{new}", "25.12345")], None),
}


def test_each_change_heuristic(spark, tmp_path):
    transactions = [("start", "b", 0, 1, 1)]
    vout = [("start", Decimal(1), 0, "{shop}")]
    vin = []
    for txid, (num_inputs, outputs, _) in CASES.items():
        transactions.append((txid, "b", 100, num_inputs, len(outputs)))
        vout += [
            (f"before {txid}", Decimal(10), n, "{payer}") for n in range(num_inputs)
        ]
        vin += [(txid, f"before {txid}", n) for n in range(num_inputs)] or [
            (txid, COINBASE_HASH, -1)
        ]
        for n, (address, value) in enumerate(outputs):
            vout.append(
                (
                    txid,
                    Decimal(value),
                    n,
                    f"{txid} {n}" if address == "{new}" else address,
                )
            )
    write_tables(
        tmp_path, ledger_tx=transactions, ledger_vout=vout * 2, ledger_vin=vin * 2
    )

    rows = addresses.detect_change_outputs(spark, str(tmp_path)).collect()
    assert len(rows) == len(vout)
    assert_same_rows(
        [(row.hash, row.n, row.evidence) for row in rows if row.is_change],
        [(txid, *expected) for txid, (_, _, expected) in CASES.items() if expected],
    )


def test_fresh_change_addresses_belong_to_payer(spark, larger_sample_dir):
    same_owner_sql = f"""
        WITH {sql.OUTPUTS_CTE}, {sql.SPENT_CTE},
        owners AS (
          SELECT address, min(lower(trim(owner_name))) AS owner
          FROM wallet_labels WHERE owner_name IS NOT NULL GROUP BY address),
        payers AS (
          SELECT txid, mode(owner) AS payer FROM spent JOIN owners USING (address) GROUP BY 1)
        SELECT hash, n, owner = payer
        FROM outputs JOIN owners USING (address) JOIN payers ON txid = hash"""
    labels = {
        (tx_hash, n): same_owner
        for tx_hash, n, same_owner in fetch(same_owner_sql, larger_sample_dir)
    }
    fresh_outputs = (
        addresses.detect_change_outputs(spark, larger_sample_dir)
        .where("is_fresh")
        .collect()
    )
    confusion = Counter(
        (row.is_change, labels[row[:2]]) for row in fresh_outputs if row[:2] in labels
    )
    precision = confusion[True, True] / (confusion[True, True] + confusion[True, False])
    recall = confusion[True, True] / (confusion[True, True] + confusion[False, True])
    assert precision > 0.85 and recall > 0.7


def test_payment_volume_reconciles_with_volume_without_change(spark, odd_dir):
    days = activity.daily_payment_volume(spark, odd_dir).collect()
    assert any(day.fresh_change_btc for day in days)
    assert_same_rows(
        [(*day[:4], day.fresh_change_btc + day.payment_btc) for day in days],
        fetch(activity.DAILY_VOLUME_WITHOUT_CHANGE_SQL, odd_dir),
    )


def test_change_is_allocated_to_donors_pro_rata(spark, tmp_path):
    funding_outputs = [(6, "{A}"), (2, "{B}"), (1, TARGET_ADDRESS)]
    outputs_by_tx = {
        "start": funding_outputs,
        "gift": [(3, TARGET_ADDRESS), (4, "{new}")],
        "own": [(1, TARGET_ADDRESS)],
    }
    data_dir = write_tables(
        tmp_path,
        ledger_tx=[(txid, "b", time, 1, 1) for time, txid in enumerate(outputs_by_tx)],
        ledger_vout=[
            (txid, Decimal(value), n, address)
            for txid, outputs in outputs_by_tx.items()
            for n, (value, address) in enumerate(outputs)
        ],
        ledger_vin=[("gift", "start", 0), ("gift", "start", 1), ("own", "start", 2)],
    )
    totals_df = donors.donor_totals_without_change(spark, data_dir)
    assert_same_rows(totals_df, [("{A}", 1, 6, 3.0, 3.0), ("{B}", 1, 2, 1.0, 1.0)])


def test_single_known_category_is_predicted_for_all_addresses(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ledger_vout=[("t", None, n, f"{{a{n}}}") for n in range(5)],
        wallet_labels=[(f"{{a{n}}}", None, "", None) for n in range(3)],
    )
    rows = addresses.classify_addresses(spark, data_dir).collect()
    assert [row.predicted_category for row in rows] == [""] * 5


@pytest.mark.parametrize(
    ("tables", "margin"), [("sample_dir", 0.05), ("larger_sample_dir", 0.2)]
)
def test_classifier_beats_majority_class_baseline_on_held_out_addresses(
    spark, request, tables, margin
):
    results = addresses.classify_addresses(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    train = results[results.known_category.notna() & ~results.is_test]
    test = results[results.is_test]
    assert 0.1 < len(test) / (len(test) + len(train)) < 0.3
    assert set(results.predicted_category) <= set(train.known_category)
    accuracy = (test.predicted_category == test.known_category).mean()
    assert (
        accuracy
        > (test.known_category == train.known_category.mode()[0]).mean() + margin
    )


def test_known_category_excludes_conflicting_labels(spark, odd_dir):
    known_category_sql = """
        SELECT address, if(count(DISTINCT category) = 1, min(category), NULL)
        FROM ledger_vout LEFT JOIN wallet_labels USING (address)
        WHERE address IS NOT NULL GROUP BY address"""
    rows = addresses.classify_addresses(spark, odd_dir).collect()
    assert_same_rows([row[:2] for row in rows], fetch(known_category_sql, odd_dir))
    assert all(
        row.predicted_category and (row.known_category or not row.is_test)
        for row in rows
    )
