"""Approximate aggregations using mergeable sketches, which stay small regardless of group size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from ledgerloom.functions.amounts import AMOUNT_TYPE, from_units, to_units
from ledgerloom.functions.dates import utc_month
from ledgerloom.operators import ledger
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join, prefilter_join
from ledgerloom.plans.scratch import prepare_shuffle_reuse, materialize_if_expensive

# Distinct counts use 2^14 buckets: a standard error of 0.8%, and nearly exact for small sets.
_LOG2_BUCKETS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50_btc": 0.5, "p90_btc": 0.9, "p99_btc": 0.99}

# The quantile sketch uses doubles. Centring integer amounts on the midpoint of their range keeps
# their magnitude below 2^53, so no precision is lost.
_MIDPOINT_UNITS = 5 * 10**15

# Merge per-partition frequent-item sketches in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def approx_active_addresses(transactions: DataFrame, vout: DataFrame) -> DataFrame:
    """Estimate distinct receiving addresses per month, per year and overall (``all``).

    Outputs are scanned once into monthly sketches, which are merged for the longer periods.
    """
    tx_months = transactions.filter(col("tx_time").isNotNull()).select(
        col("tx_hash").alias("txid"), utc_month("tx_time").alias("month")
    )
    monthly_sketches = (
        skew_join(
            ledger.paid_addresses(vout).distinct(), tx_months.distinct(), ["txid"]
        )
        .groupBy("month")
        .agg(_address_sketch().alias("sketch"))
    )
    periods = array("month", substring("month", 1, len("yyyy")), lit("all"))
    default_total_row = vout.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    return (
        union_by_name(
            monthly_sketches.select(explode(periods).alias("period"), "sketch"),
            default_total_row,
        )
        .groupBy("period")
        .agg(_merged_estimate().alias("addresses"))
    )


def approx_output_quantiles(transactions: DataFrame, vout: DataFrame) -> DataFrame:
    """Return each month's distinct output count and approximate p50, p90 and p99 values."""
    outputs = ledger.key_outputs_by_txid(
        ledger.distinct_outputs(ledger.filter_outputs_with_value(vout), "value_btc")
    )
    centred_units = to_units(col("value_btc")).cast("bigint") - _MIDPOINT_UNITS
    sketch = percentile_approx(
        centred_units, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = (
        from_units(col("quantiles")[index] + _MIDPOINT_UNITS)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return (
        ledger.with_tx_time(outputs, transactions)
        .groupBy(utc_month("tx_time").alias("month"))
        .agg(count("*").alias("outputs"), sketch.alias("quantiles"))
        .select("month", "outputs", *quantiles)
    )


def approx_frequent_addresses(vout: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all addresses in at least ``min_share`` of output rows, and none below half that share.

    Scans once and shuffles only sketches. A frequent-items sketch of ``m`` entries has a count
    error of less than ``6 / m`` of its rows, here a quarter of ``min_share``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    sketch_size = lit(round(24 / min_share))
    frequent_items = call_function(
        "approx_top_k", col("address"), sketch_size, sketch_size
    )
    return (
        ledger.filter_outputs_with_address(vout)
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(frequent_items.alias("frequent"), count("*").alias("rows"))
        .withColumn("total_outputs", F.sum("rows").over(Window.partitionBy()))
        .select(inline("frequent").alias("address", "outputs"), "total_outputs")
        .groupBy("address")
        .agg(
            F.sum("outputs").alias("outputs"),
            F.max("total_outputs").alias("total_outputs"),
        )
        .filter(col("outputs") >= 0.75 * min_share * col("total_outputs"))
    )


def approx_donor_counts(
    vout: DataFrame, vin: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Estimate how many other addresses funded each distinct ``address`` in ``recipients``.

    Builds one sender sketch per transaction and merges the sketches per recipient, avoiding a
    many-to-many join between senders and recipients.
    """
    candidates, recipients = prefilter_join(
        ledger.paid_addresses(vout), recipients, ["address"]
    )
    payments = materialize_if_expensive(
        skew_join(candidates.distinct(), recipients, ["address"])
    )
    spent_outputs = ledger.outputs_spent_by(
        payments.select("txid").distinct(),
        vin,
        ledger.filter_outputs_with_address(vout),
    )
    senders = prepare_shuffle_reuse(spent_outputs.select("txid", "address").distinct())
    sketches = senders.groupBy("txid").agg(_address_sketch().alias("sketch"))
    flagged_payments = payments.join(
        senders.withColumn("itself", lit(1)), ["txid", "address"], "left"
    )
    donor_count = _merged_estimate() - coalesce(F.max("itself"), lit(0))
    counts = (
        skew_join(flagged_payments, sketches, ["txid"])
        .groupBy("address")
        .agg(donor_count.alias("donors"))
    )
    return recipients.join(counts, "address", "left").fillna(0, ["donors"])


def _address_sketch() -> Column:
    # Hash the address first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("address"), _LOG2_BUCKETS)


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
