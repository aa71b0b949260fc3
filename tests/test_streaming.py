"""Tests for streaming jobs with late, duplicate and out-of-order data, and mid-batch failures.

All rows and malformed lines are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans.frames import create_literal_df
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import (
    BLOCK_SCHEMA,
    INPUT_SCHEMA,
    OUTPUT_SCHEMA,
    TRANSACTION_SCHEMA,
)
from ledgerloom.streaming import tables as live
from ledgerloom.streaming.arrivals import FileStreamSource
from ledgerloom.streaming.live_table import STATE_DEFAULTS
from tests.comparison import assert_same_rows
from tests.ledgers import to_epoch_seconds

EARLY, LATE = date(2009, 1, 1), date(2014, 6, 1)


class StreamingJobHarness:
    """Test harness that rebuilds a streaming job for each delivery to simulate a restart."""

    def __init__(self, spark, folder, job, *schemas, **settings):
        self.spark = spark
        self.folder = str(folder)
        self.job = job
        self.settings = settings
        self.inboxes = [
            FileStreamSource(f"{folder}/in-{n}", schema)
            for n, schema in enumerate(schemas)
        ]

    def deliver(self, *batches):
        for source, rows in zip(self.inboxes, batches, strict=True):
            source.deliver(
                create_literal_df(self.spark, rows, source.schema or "raw_line string")
            )
        return self.resume()

    def resume(self):
        streams = (source.read(self.spark) for source in self.inboxes)
        table = self.job(*streams, folder=self.folder, **self.settings)
        table.run()
        return table.read()


def make_transaction_row(tx_hash, day):
    return (tx_hash, "b", day and to_epoch_seconds(day), 1, 1)


def output(tx_hash, value, n=0, address="{A}"):
    return (tx_hash, value and Decimal(value), n, address)


def test_daily_volume_joins_rows_regardless_of_arrival_order(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, live.daily_volume, TRANSACTION_SCHEMA, OUTPUT_SCHEMA
    )
    assert_same_rows(
        harness.deliver(
            [make_transaction_row("a", LATE)], [output("b", 5), output("b", None, 1)]
        ),
        [],
    )
    result_df = harness.deliver(
        [make_transaction_row("b", EARLY), make_transaction_row("b", None)],
        [output("a", 2)],
    )
    assert_same_rows(result_df, [(EARLY, 1, 5), (LATE, 1, 2)])
    result_df = harness.deliver(
        [make_transaction_row("b", EARLY), make_transaction_row("b", LATE)],
        [output("b", 5)],
    )
    assert_same_rows(result_df, [(EARLY, 4, 20), (LATE, 3, 12)])


def test_daily_volume_avoids_join_explosion_on_hot_key(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, live.daily_volume, TRANSACTION_SCHEMA, OUTPUT_SCHEMA
    )
    result_df = harness.deliver(
        [make_transaction_row("a", LATE)] * 100_000,
        [output("a", "0.00000003")] * 100_000,
    )
    assert_same_rows(result_df, [(LATE, 10**10, 300)])


def test_unspent_balances_exclude_spent_outputs_even_if_redelivered(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, live.unspent_balances, OUTPUT_SCHEMA, INPUT_SCHEMA
    )
    outputs = [output("a", 1), output("b", 2, address="{B}"), output("b", None, 1)]
    assert_same_rows(
        harness.deliver(outputs, [("early", "c", 0)]), [("{A}", 2, 1), ("{B}", 1, 2)]
    )
    assert_same_rows(
        harness.deliver([output("c", 4)], [("x", "b", 0)]), [("{A}", 2, 1)]
    )
    assert_same_rows(harness.deliver(outputs, [("rival", "b", 0)]), [("{A}", 2, 1)])


@pytest.mark.parametrize("table_was_written", [False, True])
def test_restart_after_mid_batch_failure_applies_rows_exactly_once(
    spark, tmp_path, monkeypatch, table_was_written
):
    harness = StreamingJobHarness(
        spark, tmp_path, live.unspent_balances, OUTPUT_SCHEMA, INPUT_SCHEMA
    )
    harness.deliver([output("a", 1), output("b", 2)], [])
    original_add = KeyedTable.add

    def failing_add(*args):
        if table_was_written:
            original_add(*args)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "add", failing_add)
        harness.deliver([output("c", 4), output("d", 8)], [("x", "a", 0)])
    assert_same_rows(harness.resume(), [("{A}", 3, 14)])


def test_load_outputs_deduplicates_rows_and_quarantines_malformed_lines(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, live.load_outputs, None)
    harness.deliver([["hash,value,n,address"], ["a,1.5,1,{A}"]])
    result_df = harness.deliver([["a,15e-1,01,{A}"], ["a,1.5,1,"], ["cut"]])
    assert_same_rows(result_df, [output("a", "1.5", 1), output("a", "1.5", 1, "")])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [("hash,value,n,address", "bad_value"), ("cut", "field_count")],
    )


def test_late_blocks_are_counted_once_on_their_event_date(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, live.daily_block_stats, BLOCK_SCHEMA)
    first_block = (1, "a", to_epoch_seconds(EARLY), 1.0)
    harness.deliver([first_block, (9, "z", to_epoch_seconds(LATE), 8.0)])
    result_df = harness.deliver(
        [first_block, (1, "rival", to_epoch_seconds(EARLY), 2.0), (2, "b", None, 5.0)]
    )
    assert_same_rows(result_df, [(EARLY, 2, 3.0, 1.5), (LATE, 1, 8.0, 8.0)])
    assert not [key for key in STATE_DEFAULTS if spark.conf.get(key, None)]


def test_donation_alerts_emit_once_per_output_even_without_a_date(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        live.donation_alerts,
        OUTPUT_SCHEMA,
        watched=create_literal_df(spark, [["{A}"]], "address string"),
        stored_transactions=create_literal_df(
            spark, [make_transaction_row("a", LATE)], TRANSACTION_SCHEMA
        ),
        prices=create_literal_df(
            spark, [(EARLY, 10.0), (LATE, None)], "date date, value_usd double"
        ),
    )
    harness.deliver(
        [output("a", 2), output("a", "0.99999999", 1), output("a", 9, 2, "{B}")]
    )
    result_df = harness.deliver([output("a", 2), output("b", 1)])
    assert_same_rows(
        result_df, [("a", 0, "{A}", 2, LATE, 20.0), ("b", 0, "{A}", 1, None, None)]
    )


def test_donation_alerts_shuffle_only_distinct_rows_for_skewed_input(
    large_scale, tmp_path
):
    def get_shuffle_write_bytes():
        spark_context = large_scale.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    source = FileStreamSource(f"{tmp_path}/in", OUTPUT_SCHEMA)
    index_expr = "int(if(id < 100, id, id % 2)) AS n"
    columns = (
        "'a' AS hash",
        "cast(2 AS decimal(16,8)) AS value_btc",
        index_expr,
        "'{A}' AS address",
    )
    source.deliver(large_scale.range(2_000_000).selectExpr(*columns))
    alerts = live.donation_alerts(
        source.read(large_scale),
        str(tmp_path),
        create_literal_df(large_scale, [["{A}"]], "address string"),
        create_literal_df(
            large_scale, [make_transaction_row("a", LATE)], TRANSACTION_SCHEMA
        ),
        create_literal_df(large_scale, [], "date date, value_usd double"),
    )
    baseline_bytes = get_shuffle_write_bytes()
    alerts.run()
    assert get_shuffle_write_bytes() - baseline_bytes < 100_000
    assert_same_rows(
        alerts.read(), [("a", n, "{A}", 2, LATE, None) for n in range(100)]
    )
