"""Data quality checks for ledger issues that would inflate or reduce join results and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, min_by, when

from ledgerloom.functions.addresses import (
    COINBASE_INDEX,
    references_output,
    is_coinbase,
)
from ledgerloom.functions.amounts import TOTAL_TYPE, total
from ledgerloom.functions.ordering import nulls_last_key
from ledgerloom.operators import ledger
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join, selective_join, prefilter_join
from ledgerloom.plans.scratch import prepare_shuffle_reuse, materialize_if_expensive


def integrity_audit(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Run ten checks for duplicates, missing or conflicting values, and broken references.

    Returns ``(check_name, violations)`` for every check, including those with no violations.
    Each table is aggregated to one row per join key before it is joined.
    """
    row_count = F.count("*").alias("copies")
    duplicate_count = F.sum(col("copies") - 1)

    tx_stats = transactions.groupBy(col("tx_hash").alias("hash")).agg(
        row_count, F.min("tx_time").alias("earliest"), F.max("tx_time").alias("latest")
    )
    outputs = prepare_shuffle_reuse(
        vout.groupBy(*OUTPUT_KEY).agg(row_count), OUTPUT_KEY
    )
    output_stats = outputs.groupBy("hash").agg(
        F.count("*").alias("outputs"), duplicate_count.alias("surplus")
    )
    tx_exists = col("copies").isNotNull()
    transaction_checks = _aggregate_checks(
        tx_stats.join(output_stats, "hash", "full"),
        repeated_tx=duplicate_count,
        untimed_tx=count_if(tx_exists & col("earliest").isNull()),
        conflicting_times=count_if(col("earliest") != col("latest")),
        repeated_outputs=F.sum("surplus"),
        orphan_outputs=F.sum(when(~tx_exists, col("outputs"))),
    )

    input_stats = (
        ledger.input_references(vin)
        .groupBy("txid", *OUTPUT_KEY)
        .agg(row_count)
        .groupBy(*OUTPUT_KEY)
        .agg(F.count("*").alias("inputs"), duplicate_count.alias("surplus"))
    )
    is_unresolved = col("copies").isNull() & ~col("n").eqNullSafe(COINBASE_INDEX)
    input_checks = _aggregate_checks(
        input_stats.join(outputs, OUTPUT_KEY, "left"),
        repeated_inputs=F.sum("surplus"),
        unresolved_inputs=F.sum(when(is_unresolved, col("inputs"))),
    )

    distinct_blocks = blocks.groupBy("height", "block_hash").agg(row_count)
    height_checks = _aggregate_checks(
        distinct_blocks.groupBy("height").agg(
            F.count("*").alias("rivals"), duplicate_count.alias("surplus")
        ),
        repeated_blocks=F.sum("surplus"),
        contested_heights=count_if(col("rivals") > 1),
    )

    block_references = union_by_name(
        transactions.filter(col("block_hash").isNotNull()).select("block_hash"),
        blocks.select("block_hash", "height"),
    )
    block_checks = _aggregate_checks(
        block_references.groupBy("block_hash").agg(F.count("height").alias("headers")),
        unknown_blocks=count_if(col("headers") == 0),
    )
    return union_by_name(transaction_checks, input_checks, height_checks, block_checks)


def double_spends(
    vin: DataFrame, vout: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return all spends of each output spent by multiple transactions, flagging the earliest."""
    spends = ledger.input_references(vin.filter(references_output()))
    double_spent_keys = (
        spends.groupBy(*OUTPUT_KEY)
        .agg((F.min("txid") != F.max("txid")).alias("is_contested"))
        .filter("is_contested")
        .select(*OUTPUT_KEY)
    )
    conflicts = selective_join(spends, double_spent_keys, OUTPUT_KEY).distinct()
    conflicts = materialize_if_expensive(
        ledger.with_tx_time_for_subset(conflicts, transactions, "left")
    )
    first_spends = conflicts.groupBy(*OUTPUT_KEY).agg(
        min_by("txid", nulls_last_key("tx_time", "txid")).alias("winner")
    )
    vout, first_spends = prefilter_join(vout, first_spends, OUTPUT_KEY)
    first_spends_with_value = first_spends.join(
        ledger.distinct_outputs(vout, "value_btc"), OUTPUT_KEY, "left"
    )
    return skew_join(conflicts, first_spends_with_value, OUTPUT_KEY).select(
        col("hash").alias("tx_hash"),
        col("n").alias("vout"),
        "txid",
        col("tx_time").alias("spend_time"),
        (col("txid") == col("winner")).alias("is_first"),
        "value_btc",
    )


def transaction_fees(vin: DataFrame, vout: DataFrame) -> DataFrame:
    """Compute each transaction's fee from its deduplicated inputs and outputs.

    The fee is null unless ``status`` is ``complete``: the transaction has no coinbase input, has
    at least one output, and the value of every input and output is known.
    """
    outputs = ledger.reusable_outputs(vout, "value_btc")
    is_value_missing = col("value_btc").isNull().alias("is_unknown")
    is_reference_missing = col("tx_hash").isNull() | col("vout").isNull()
    inputs_and_outputs = union_by_name(
        vin.filter(is_coinbase() | is_reference_missing).select(
            "txid",
            is_coinbase().alias("mints"),
            is_reference_missing.alias("is_unknown"),
        ),
        skew_join(
            ledger.non_coinbase_inputs(vin).distinct(), outputs, OUTPUT_KEY, "left"
        ).select(
            "txid",
            lit(False).alias("mints"),
            is_value_missing,
            col("value_btc").alias("spent"),
        ),
        ledger.key_outputs_by_txid(outputs).select(
            "txid", is_value_missing, col("value_btc").alias("paid")
        ),
    )
    status = (
        when(bool_or("mints"), "minting")
        .when(bool_or("is_unknown") | (F.count("paid") == 0), "incomplete")
        .otherwise("complete")
    )
    fee = when(col("status") == "complete", col("input_btc") - col("output_btc"))
    return (
        inputs_and_outputs.groupBy("txid")
        .agg(
            F.count("mints").alias("inputs"),
            status.alias("status"),
            total("spent").alias("input_btc"),
            total("paid").alias("output_btc"),
        )
        .filter(col("inputs") > 0)
        .select(
            "txid",
            "status",
            "input_btc",
            "output_btc",
            fee.cast(TOTAL_TYPE).alias("fee_btc"),
        )
    )


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    """Return one ``(check_name, violations)`` row per aggregate expression."""
    totals = df.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "violations")
