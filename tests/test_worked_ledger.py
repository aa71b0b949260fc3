"""Tests for queries on a shared synthetic ledger with hand-calculated expected results.

``mint`` pays {A}, {B}, {C}, an unknown address and {E}. {A} and {C} donate in ``d1``, which has two
outputs to the target and appears three times in the transaction table. {B} and the unknown address
donate in ``d2``. In ``own``, the target co-spends with {D} and receives change. ``d3`` has no
timestamp and double-spends the output owned by {B}.
"""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.functions.addresses import COINBASE_HASH
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.queries.common import TARGET_ADDRESS as W
from tests.comparison import assert_same_rows
from tests.ledgers import to_epoch_seconds, write_tables

A, B, C, D, E, F = (f"{{{name}}}" for name in "ABCDEF")
JAN1, JAN2, JAN3, FEB1, FEB2, FEB3 = (
    date(2013, m, day) for m in (1, 2) for day in (1, 2, 3)
)
JAN, FEB, DAY = "2013-01", "2013-02", 86_400

TX_OUTPUTS = {
    "mint": [(10, A), (4, B), (6, C), (2, None), (None, E)],
    "d1": [(2, W), (6, W), (8, A)],
    "d2": [(3, W), (3, D)],
    "own": [(4, W), (1, None)],
    "d3": [(4, W)],
    "unlisted": [(8, F)],
}
TX_INPUTS = {
    "mint": [(COINBASE_HASH, -1)],
    "d1": [("mint", 0), ("mint", 0), ("mint", 2)],
    "d2": [("mint", 1), ("mint", 3)],
    "own": [("d1", 0), ("d2", 1)],
    "d3": [("mint", 1), ("missing", 0)],
}
TRANSACTION_ROWS = [
    ("mint", "b1", JAN1),
    ("d1", "b2", JAN3),
    ("d1", "b2", JAN3),
    ("d1", "b3", FEB1),
]
TRANSACTION_ROWS += [("d2", "b3", FEB1), ("own", "lost", FEB2), ("d3", None, None)]
BLOCKS = [*[(1, "b1", JAN1, 1.0)] * 2, (2, "b2", JAN3, 2.0), (2, "b3", FEB1, 4.0)]
BLOCKS += [(3, "b4", None, None)]
PRICES = {
    date(2012, 12, 20): 40,
    JAN1: 10,
    JAN2: 20,
    JAN3: None,
    FEB1: 40,
    FEB2: 50,
    FEB3: 60,
}
LABELS = [
    (A, " Ann ", "personal", JAN1),
    (A, "Zed", "exchange", FEB1),
    (A, "Bob", "mining", FEB1),
]
LABELS += [
    (C, "ANN", None, None),
    (B, None, "mining", None),
    *[(W, "Fund", "charity", None)] * 2,
]

# Direction of change for each feature from January 1 to February 1, while the price rises.
TRENDS = dict(
    transactions=1, volume=1, average_difficulty=1, combined_difficulty=1, blocks=-1
)
SINGLE_VIOLATIONS = (
    """repeated_outputs repeated_inputs repeated_blocks untimed_tx conflicting_times
    unknown_blocks contested_heights orphan_outputs unresolved_inputs""".split()
)

EXPECTED_RESULTS = {
    "labelled_top_donors": [
        (1, A, 40, "Bob", "mining"),
        (2, C, 12, "ANN", None),
        (3, B, 8, None, None),
        (4, D, 3, None, None),
        (5, W, 2, "Fund", "charity"),
    ],
    "donations_in_pounds": [
        ("d1", A, JAN3, 5.0, 20.0, 0.5, 50.0),
        ("d1", C, JAN3, 3.0, 20.0, 0.5, 30.0),
        ("d2", B, FEB1, 2.0, 40.0, 0.5, 40.0),
        ("d2", "unknown", FEB1, 1.0, 40.0, 0.5, 20.0),
        ("own", W, FEB2, 1.6, 50.0, 0.5, 40.0),
        ("own", D, FEB2, 2.4, 50.0, 0.5, 60.0),
        ("d3", B, None, 4.0, None, None, None),
    ],
    "top_donors_in_pounds": [
        (1, A, 1, 5.0, 0.0, 50.0),
        (2, B, 2, 6.0, 4.0, 40.0),
        (3, C, 1, 3.0, 0.0, 30.0),
    ],
    "top_donors_per_charity": [
        (W, rank, *donor)
        for rank, donor in enumerate([(A, 40), (C, 12), (B, 8), (D, 3), (W, 2)], 1)
    ],
    "donor_measures": [
        (A, 1, 10, 20, 5.0, 1, 1),
        (B, 2, 8, 8, 6.0, 3, 2),
        (C, 1, 6, 12, 3.0, 2, 3),
        (D, 1, 3, 3, 2.4, 4, 4),
        ("unknown", 1, 2, 2, 1.0, 5, 5),
        (W, 1, 2, 2, 1.6, 6, 6),
    ],
    "donations_by_month": [(JAN, 1, 8, 2, 2), (FEB, 1, 3, 1, 1)],
    "target_outflows": [("unknown", 1, 1, FEB2, FEB2)],
    "address_balances": [
        (A, 2, 1, 18, 10, 8),
        (B, 1, 1, 4, 4, 0),
        (C, 1, 1, 6, 6, 0),
        (D, 1, 1, 3, 3, 0),
        (E, 1, 0, 0, 0, 0),
        (F, 1, 0, 8, 0, 8),
        (W, 5, 1, 19, 2, 17),
    ],
    "balance_concentration": [
        (34, 1, 8, 8, 8, 8 / 33),
        (67, 1, 8, 8, 8, 16 / 33),
        (100, 1, 17, 17, 17, 1.0),
    ],
    "address_cohorts": [(JAN, JAN, 5, 1.0), (JAN, FEB, 2, 0.4), (FEB, FEB, 1, 1.0)],
    "monthly_top_receivers": [
        (JAN, 1, A, 2, 18, 18 / 36),
        (JAN, 2, W, 2, 8, 8 / 36),
        (JAN, 3, C, 1, 6, 6 / 36),
        (JAN, 4, B, 1, 4, 4 / 36),
        (FEB, 1, W, 2, 7, 0.7),
        (FEB, 2, D, 1, 3, 0.3),
    ],
    "category_flows": [
        (JAN, "exchange", "charity", 1, 5.0),
        (JAN, "exchange", "exchange", 1, 5.0),
        (JAN, "unknown", "charity", 1, 3.0),
        (JAN, "unknown", "exchange", 1, 3.0),
        (FEB, "mining", "charity", 1, 2.0),
        (FEB, "mining", "unknown", 1, 2.0),
        (FEB, "charity", "charity", 1, 1.6),
        (FEB, "charity", "unknown", 1, 0.4),
        (FEB, "unknown", "charity", 2, 1 + 2.4),
        (FEB, "unknown", "unknown", 2, 1 + 0.6),
    ],
    "infer_wallet_owners": [
        (A, "ann", 2, 2, True),
        (C, "ann", 2, 2, True),
        (W, "fund", 1, 0, True),
        (D, "fund", 1, 0, False),
    ],
    "top_donor_wallets": [(1, A, 2, 1, 8), (2, B, 1, 2, 7)],
    "double_spends": [
        ("mint", 1, "d2", to_epoch_seconds(FEB1), True, 4),
        ("mint", 1, "d3", None, False, 4),
    ],
    "ledger_integrity_audit": [
        ("repeated_tx", 2),
        *((name, 1) for name in SINGLE_VIOLATIONS),
    ],
    "block_summary": [
        ("b1", 1, to_epoch_seconds(JAN1), 1, 22, None),
        ("b2", 2, to_epoch_seconds(JAN3), 1, 16, 2 * DAY),
        ("b3", 2, to_epoch_seconds(FEB1), 2, 16 + 6, 31 * DAY),
        ("b4", 3, None, 0, 0, None),
    ],
    "daily_coin_age": [
        (JAN3, 2, 16, 16 * 2.0, 2.0),
        (FEB1, 2, 6, 6 * 31.0, 31.0),
        (FEB2, 2, 5, 2 * 30.0 + 3, 63 / 5),
    ],
    "monthly_volume_in_fiat": [(JAN, 38, 540.0, 160.0, 22), (FEB, 11, 490.0, 245.0, 0)],
    "lagged_features": [
        (JAN1, 1, 22, 0, 0, 1 / 7, 22 / 30, 10.0, 20.0),
        (JAN3, 2, 48, 0, 0, 3 / 7, 70 / 30, None, None),
        (FEB1, 2, 30, 0, 0, 2 / 7, 78 / 30, 40.0, 50.0),
        (FEB2, 1, 5, 2, 0, 3 / 7, 35 / 30, 50.0, 60.0),
    ],
    "feature_price_correlations": [
        (feature, *lag_stats)
        for feature, trend in TRENDS.items()
        for lag_stats in [
            (0, 2, 1.0 * trend),
            (1, 2, 1.0 * trend),
            (7, 0, None),
            (30, 1, None),
        ]
    ],
    "baseline_forecast_errors": [
        (model, 2013, 3, sse / 3, 1 - sse / (2600 / 3))
        for model, sse in [
            ("previous_day", 300),
            ("week_mean", 425),
            ("month_mean", 350),
        ]
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    output_rows = [
        (txid, value and Decimal(value), n, address)
        for txid, outputs in TX_OUTPUTS.items()
        for n, (value, address) in enumerate(outputs)
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ledger_tx=[
            (txid, block, day and to_epoch_seconds(day), 1, 1)
            for txid, block, day in TRANSACTION_ROWS
        ],
        ledger_vout=[*output_rows, ("d1", Decimal(8), 2, A)],
        ledger_vin=[
            (txid, *outpoint)
            for txid, inputs in TX_INPUTS.items()
            for outpoint in inputs
        ],
        ledger_blocks=[
            (*block, day and to_epoch_seconds(day), difficulty)
            for *block, day, difficulty in BLOCKS
        ],
        prices=[(day, price, None) for day, price in PRICES.items()],
        fx_rates=[(JAN2, Decimal("0.5"))],
        wallet_labels=LABELS,
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(QUERIES[name](spark, folder), EXPECTED_RESULTS[name])


def test_category_flows_are_unchanged_by_tiling_on_high_fan_out(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("ledgerloom.operators.flows.MAX_FAN_OUT", 2)
    assert_same_rows(
        QUERIES["category_flows"](spark, folder), EXPECTED_RESULTS["category_flows"]
    )


def test_calendar_flags_days_with_complete_features(spark, folder):
    calendar_df = QUERIES["daily_features_calendar"](spark, folder)
    features_by_date = {row.date: row[1:] for row in calendar_df.collect()}
    assert features_by_date.pop(JAN1) == (1, 22, 2, 2.0, 1.0, True)
    assert features_by_date.pop(JAN3) == (2, 48, 1, 2.0, 2.0, True)
    assert features_by_date.pop(FEB1) == (2, 30, 1, 4.0, 4.0, True)
    assert features_by_date.pop(FEB2) == (1, 5, 0, None, None, False)
    assert list(features_by_date.values()) == [(0, None, 0, None, None, False)] * 2_187
