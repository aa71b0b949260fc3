"""Test operators on synthetic ledgers small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from ledgerloom.operators import activity, audit, balances, donors, flows, tracing
from ledgerloom.operators.series import join_as_of
from ledgerloom.plans.frames import create_literal_df
from ledgerloom.sources.tables import Tables
from tests.comparison import assert_same_rows
from tests.ledgers import to_epoch_seconds, write_tables

NUM_COPIES = 100_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """{A} and {C} pay {W} twice in t3, with change to {A}; {B} pays {W} in t4; {W} spends in t5."""
    outputs_by_txid = {
        "t1": [(10, "{A}"), (4, "{B}")],
        "t2": [(6, "{C}")],
        "t3": [(2, "{W}"), (3, "{W}"), (10, "{A}")],
        "t4": [(4, "{W}")],
        "t5": [(1, "{D}"), (3, "{W}")],
    }
    dates_by_txid = {
        "t1": "2009-01-01",
        "t2": "2009-01-02",
        "t3": "2009-02-01",
        "t4": "2009-04-01",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("ledger"),
        ledger_tx=[
            (txid, "b", to_epoch_seconds(day), 1, 1)
            for txid, day in dates_by_txid.items()
        ],
        ledger_vout=[
            (txid, Decimal(value), n, address)
            for txid, outputs in outputs_by_txid.items()
            for n, (value, address) in enumerate(outputs)
        ],
        ledger_vin=[("t3", "t1", 0), ("t3", "t2", 0), ("t4", "t1", 1), ("t5", "t4", 0)],
    )
    return Tables(spark, data_dir)


def many_times(rows):
    return rows.withColumn("copy", explode(sequence(lit(1), lit(NUM_COPIES)))).drop(
        "copy"
    )


def test_donations_are_attributed_in_proportion_to_input_value(tables):
    assert_same_rows(
        donors.attributed_donations(tables.vout, tables.vin, "{W}"),
        [
            ("t3", "{A}", 10, 3.125),
            ("t3", "{C}", 6, 1.875),
            ("t4", "{B}", 4, 4.0),
            ("t5", "{W}", 4, 3.0),
        ],
    )


def test_flows_sum_to_outputs_of_funded_transactions(tables):
    rows = flows.address_flows(tables.vout, tables.vin).collect()
    assert sum(row.flow_btc for row in rows) == pytest.approx(15 + 4 + 4)
    assert ("{C}", "{A}", 1, 3.75) in rows


def test_fee_equals_inputs_minus_outputs(tables):
    fees_df = audit.transaction_fees(tables.vin, tables.vout).select("txid", "fee_btc")
    assert_same_rows(fees_df, [("t3", 1), ("t4", 0), ("t5", 0)])


def test_tracing_excludes_funds_returned_to_target(tables):
    traced_df = tracing.trace_donated_funds(tables.vout, tables.vin, "{W}", hops=1)
    assert traced_df.collect() == [(1, "{D}", 1, 1.0)]


def test_usage_trend_fills_missing_months(tables):
    assert_same_rows(
        activity.usage_trend(tables.transactions, "2009-01", "2009-04"),
        [
            ("2009-01", 2, None, 2),
            ("2009-02", 1, -0.5, 3),
            ("2009-03", 0, -1.0, 3),
            ("2009-04", 1, None, 4),
        ],
    )


def test_month_range_filter_is_pushed_down_to_scan(tables, capsys):
    activity.monthly_activity(tables.transactions).explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThanOrEqual(tx_time,{to_epoch_seconds('2009-01-01')})" in plan
    assert "ReadSchema: struct<tx_time:bigint>" in plan


def test_join_as_of_forward_fills_quotes_regardless_of_age(spark):
    quotes = [
        (date(1900, 1, 1), 1),
        (date(2013, 1, 2), None),
        (date(2013, 1, 3), 2),
        (date.max, 3),
    ]
    expected = [
        (date(1970, 1, 1), 1),
        (date(2013, 1, 2), 1),
        (date(2106, 2, 7), 2),
        (None, None),
    ]
    days_df = create_literal_df(spark, [[day] for day, _ in expected], "date date")
    quotes_df = create_literal_df(spark, quotes, "date date, price int")
    assert_same_rows(join_as_of(days_df, quotes_df, "price"), expected)


def test_duplicates_scale_totals_without_join_explosion(tables):
    transactions, vout, vin = map(
        many_times, (tables.transactions, tables.vout, tables.vin)
    )
    daily_volumes = activity.daily_volume(transactions, vout).collect()
    assert (date(2009, 2, 1), NUM_COPIES, 15 * NUM_COPIES**2) in daily_volumes
    assert donors.top_donors(vout, vin, "{W}", k=1).collect() == [
        (1, "{A}", 20 * NUM_COPIES**3)
    ]


def test_address_statements_ignore_duplicates(tables):
    statements_df = balances.address_statements(
        *map(many_times, (tables.vout, tables.vin, tables.transactions))
    )
    address_a_df = statements_df.filter("address = '{A}'").drop("address", "tx_time")
    assert_same_rows(address_a_df, [("t1", 10, 0, 10), ("t3", 10, 10, 10)])
