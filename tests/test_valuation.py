"""Tests for daily UTXO valuation on a synthetic ledger with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from ledgerloom.queries.activity import daily_realised_value
from tests.comparison import assert_same_rows
from tests.ledgers import to_epoch_seconds, write_tables

DAY = {number: date(2013, 3, 7 + number) for number in range(8)}


def make_transaction_rows(*transactions):
    return [
        (txid, None, day and to_epoch_seconds(DAY[day]), 1, 1)
        for txid, day in transactions
    ]


def test_outputs_are_counted_from_creation_until_first_spend(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ledger_tx=make_transaction_rows(
            ("a", 1), ("b", 2), ("b", 5), ("c", 4), ("d", 6), ("untimed", None)
        ),
        ledger_vout=[
            *[("a", Decimal(5), 0, None)] * 2,
            ("a", None, 1, "{A}"),
            ("b", Decimal(3), 0, "{B}"),
            ("c", Decimal(2), 0, "{C}"),
            ("d", Decimal(7), 0, "{D}"),
            ("untimed", Decimal(9), 0, "{E}"),
        ],
        # Output 0 of "a" is double-spent, and output 0 of "d" is spent before it is created.
        ledger_vin=[("c", "a", 0), ("d", "a", 0), ("untimed", "b", 0), ("c", "d", 0)],
        prices=[
            (DAY[2], 10.0, 1),
            (DAY[4], 20.0, 1),
            (DAY[5], None, 1),
            (DAY[6], 4.0, 1),
        ]
        + [(DAY[7], 99.0, 1)],
    )
    assert_same_rows(
        daily_realised_value(spark, data_dir),
        [
            (DAY[1], 1, 5, 0.0, None, None),
            (DAY[2], 2, 8, 30.0, 80.0, 5),
            (DAY[3], 2, 8, 30.0, 80.0, 5),
            (DAY[4], 2, 5, 70.0, 100.0, 3),
            (DAY[5], 2, 5, 70.0, 100.0, 3),
            (DAY[6], 2, 5, 70.0, 20.0, 0),
        ],
    )


def test_spending_large_output_leaves_no_rounding_error(spark, tmp_path):
    dust = Decimal("0.00000001")
    data_dir = write_tables(
        tmp_path,
        ledger_tx=make_transaction_rows(("a", 1), ("b", 2), ("c", 3)),
        ledger_vout=[
            ("a", Decimal("99999999.12345678"), 0, None),
            ("a", dust, 1, None),
        ],
        ledger_vin=[("b", "a", 0), ("c", "a", 1)],
        prices=[(DAY[0], 1000.1, 1)],
    )
    assert_same_rows(
        sorted(daily_realised_value(spark, data_dir).collect())[1:],
        [(DAY[2], 1, dust, 1000.1e-8, 1000.1e-8, 0), (DAY[3], 0, 0, 0.0, 0.0, 0)],
    )
