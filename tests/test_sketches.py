"""Test sketch-based estimates against exact results."""

import bisect

import pytest
from pyspark.sql.functions import col, when

from ledgerloom.operators.sketches import approx_frequent_addresses
from ledgerloom.queries import sketches
from ledgerloom.queries import sql_parts as sql
from tests.comparison import fetch


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, exact_counts):
    assert len(estimates) == len(exact_counts)
    estimates = dict(estimates)
    for key, count in exact_counts:
        assert abs(estimates[key] - count) <= 0.03 * count, key


def test_active_addresses(spark, data_dir):
    exact_sql = f"""
        SELECT period, count(DISTINCT address) FROM (
          SELECT address, {sql.month("tx_time")} AS m, unnest([m, m[:4], 'all']) AS period
          FROM ledger_vout JOIN ledger_tx ON hash = tx_hash
          WHERE address IS NOT NULL AND tx_time IS NOT NULL)
        GROUP BY period"""
    estimates = sketches.approx_active_addresses(spark, data_dir).collect()
    assert_close_counts(estimates, fetch(exact_sql, data_dir))


def test_empty_ledger_has_no_active_addresses(spark, empty_dir):
    assert sketches.approx_active_addresses(spark, empty_dir).collect() == [("all", 0)]


def test_donor_counts(spark, data_dir):
    exact_sql = f"""
        WITH {sql.OUTPUTS_CTE}, {sql.SPENT_CTE}
        SELECT known.address, count(DISTINCT spent.address)
        FROM (SELECT DISTINCT address FROM wallet_labels) AS known
        LEFT JOIN outputs ON outputs.address = known.address
        LEFT JOIN spent ON spent.txid = outputs.hash AND spent.address <> known.address
        GROUP BY ALL"""
    estimates = sketches.approx_donor_counts(spark, data_dir).collect()
    assert_close_counts(estimates, fetch(exact_sql, data_dir))


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {sql.OUTPUTS_CTE}, {sql.TIMES_CTE}
        SELECT {sql.month("tx_time")}, list(value_btc ORDER BY value_btc)
        FROM outputs JOIN times ON txid = hash WHERE value_btc IS NOT NULL GROUP BY 1 ORDER BY 1"""
    estimates = sorted(sketches.approx_output_quantiles(spark, data_dir).collect())
    for row, (month, values) in zip(estimates, fetch(exact_sql, data_dir), strict=True):
        assert (row.month, row.outputs) == (month, len(values))
        rank_tolerance = 0.001 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = values.index(estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_frequent_addresses(spark, data_dir):
    exact_sql = "SELECT address, count(*) FROM ledger_vout WHERE address IS NOT NULL GROUP BY ALL"
    counts = dict(fetch(exact_sql, data_dir))
    total = sum(counts.values())
    rows = sketches.approx_frequent_addresses(spark, data_dir).collect()
    assert {row.address for row in rows} >= {
        a for a, n in counts.items() if n >= 0.002 * total
    }
    for address, output_count, total_outputs in rows:
        assert total_outputs == total and counts[address] >= 0.001 * total
        assert abs(output_count - counts[address]) <= 0.0005 * total


def test_detects_address_at_frequency_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    address = (
        when(row_id % 500 == 0, "{frequent}")
        .when(row_id % 1002 == 1, "{not quite}")
        .otherwise(row_id.cast("string"))
    )
    [row] = approx_frequent_addresses(
        spark.range(10**6).select(address.alias("address"))
    ).collect()
    assert row.address == "{frequent}" and abs(row.outputs - 2000) <= 500
