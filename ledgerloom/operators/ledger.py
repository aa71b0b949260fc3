"""Shared joins between transactions, outputs and inputs, used by the other analyses.

An input references only the output it spends, and an output only its transaction. Looking up an
input's address and value, or the timestamp of either, therefore requires a join. In the results,
``txid`` identifies a transaction and ``(hash, n)`` identifies an output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    least,
    lit,
    struct,
    when,
)

from ledgerloom.functions.addresses import COINBASE_HASH, COINBASE_INDEX
from ledgerloom.functions.dates import utc_day
from ledgerloom.functions.hashes import is_hex_hash, pack_hashes, unpack_hash
from ledgerloom.plans.joins import (
    skew_join,
    skew_join_with_duplicates,
    selective_join,
    merge_duplicates,
    prefilter_join,
)
from ledgerloom.plans.scratch import prepare_shuffle_reuse

OUTPUT_KEY = ["hash", "n"]


def transaction_times(transactions: DataFrame) -> DataFrame:
    """Return ``(txid, tx_time)`` with the earliest non-null timestamp of each transaction."""
    return (
        transactions.filter(col("tx_time").isNotNull())
        .groupBy(col("tx_hash").alias("txid"))
        .agg(F.min("tx_time").alias("tx_time"))
    )


def with_tx_time(
    df: DataFrame, transactions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the earliest ``tx_time`` of each row's ``txid``."""
    return skew_join(df, transaction_times(transactions), ["txid"], how)


def with_tx_time_for_subset(
    df: DataFrame, transactions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``with_tx_time`` to a subset of the ledger, prefiltering the transactions."""
    filtered_transactions, df = prefilter_join(
        transactions.withColumn("txid", col("tx_hash")), df, ["txid"]
    )
    return with_tx_time(df, filtered_transactions, how)


def distinct_outputs(vout: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate outputs by ``(hash, n)``, keeping the key and the given columns."""
    # Unlike dropDuplicates, an explicit aggregate lets branches of a plan share later shuffles.
    agg_exprs = [first(name).alias(name) for name in columns]
    return (
        vout.groupBy(*OUTPUT_KEY).agg(*agg_exprs)
        if agg_exprs
        else vout.select(*OUTPUT_KEY).distinct()
    )


def reusable_outputs(vout: DataFrame, *columns: str) -> DataFrame:
    """Prepare ``distinct_outputs`` for shuffle reuse when read as both payments and spends."""
    return prepare_shuffle_reuse(distinct_outputs(vout, *columns), OUTPUT_KEY)


def packed_outputs(vout: DataFrame, *columns: str) -> DataFrame:
    """Return ``distinct_outputs`` with a packed ``hash``, shuffling only potential duplicates."""
    outputs = merge_duplicates(
        vout, OUTPUT_KEY, lambda df: distinct_outputs(df, *columns)
    )
    return pack_hashes(outputs, "hash")


def packed_inputs(vin: DataFrame) -> DataFrame:
    """Pack both hash columns of the inputs for joining with ``packed_outputs``."""
    return pack_hashes(vin, "txid", "tx_hash")


def filter_outputs_with_value(vout: DataFrame) -> DataFrame:
    """Return the outputs with a non-null value."""
    return vout.filter(col("value_btc").isNotNull())


def filter_outputs_with_address(vout: DataFrame) -> DataFrame:
    """Return the outputs with a non-null address."""
    return vout.filter(col("address").isNotNull())


def key_outputs_by_txid(outputs: DataFrame) -> DataFrame:
    """Rename ``hash`` to ``txid`` to key outputs by the transaction that created them."""
    return outputs.withColumnRenamed("hash", "txid")


def input_references(vin: DataFrame) -> DataFrame:
    """Return each input's ``txid`` and the ``(hash, n)`` of the output it references."""
    return vin.select("txid", col("tx_hash").alias("hash"), col("vout").alias("n"))


def non_coinbase_inputs(vin: DataFrame) -> DataFrame:
    """Return ``input_references`` excluding coinbase inputs and null references.

    All coinbase inputs reference the same placeholder, which would be the hottest key of any join.
    """
    has_reference = col("hash").isNotNull() & col("n").isNotNull()
    coinbase_hash = (
        bytes.fromhex(COINBASE_HASH)
        if ("tx_hash", "binary") in vin.dtypes
        else COINBASE_HASH
    )
    is_placeholder = (col("n") == COINBASE_INDEX) & (col("hash") == coinbase_hash)
    return input_references(vin).filter(has_reference & ~is_placeholder)


def resolve_inputs(vin: DataFrame, vout: DataFrame) -> DataFrame:
    """Add the spent output's address and value to each input. Duplicates fan out in the join."""
    return skew_join_with_duplicates(non_coinbase_inputs(vin), vout, OUTPUT_KEY).select(
        "txid",
        col("hash").alias("tx_hash"),
        col("n").alias("vout"),
        "address",
        "value_btc",
    )


def spent_outputs(vin: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return one row per output and spending ``txid``. ``outputs`` must be deduplicated."""
    return skew_join(non_coinbase_inputs(vin).distinct(), outputs, OUTPUT_KEY)


def outputs_spent_by(
    selected_txs: DataFrame, vin: DataFrame, vout: DataFrame
) -> DataFrame:
    """Return ``spent_outputs`` for ``selected_txs``, preserving its other columns."""
    inputs = selective_join(non_coinbase_inputs(vin), selected_txs, ["txid"]).distinct()
    vout, inputs = prefilter_join(vout, inputs, OUTPUT_KEY)
    return skew_join(inputs, distinct_outputs(vout, "address", "value_btc"), OUTPUT_KEY)


def spending_addresses(vin: DataFrame, vout: DataFrame) -> DataFrame:
    """Return ``(txid, address)`` per input with a known address. May contain duplicates."""
    outputs = distinct_outputs(filter_outputs_with_address(vout), "address")
    return skew_join(non_coinbase_inputs(vin), outputs, OUTPUT_KEY).select(
        "txid", "address"
    )


def paid_addresses(vout: DataFrame) -> DataFrame:
    """Return ``(txid, address)`` per output with a known address. May contain duplicates."""
    return key_outputs_by_txid(filter_outputs_with_address(vout)).select(
        "txid", "address"
    )


def transaction_volumes(vout: DataFrame) -> DataFrame:
    """Return ``(txid, volume_btc)``, summing the deduplicated outputs with a non-null value."""
    outputs = key_outputs_by_txid(
        distinct_outputs(filter_outputs_with_value(vout), "value_btc")
    )
    return outputs.groupBy("txid").agg(F.sum("value_btc").alias("volume_btc"))


def timestamp_outputs(vout: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``tx_time`` and UTC ``date`` to each output, once per timestamped transaction record."""
    tx_times = transactions.filter(col("tx_time").isNotNull()).select(
        col("tx_hash").alias("hash"), "tx_time", utc_day("tx_time").alias("date")
    )
    return skew_join_with_duplicates(vout, tx_times, ["hash"])


def coin_histories(
    transactions: DataFrame, vout: DataFrame, vin: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Enrich each output of a consolidated ledger with its timestamp, block height and spender.

    ``claims`` counts the transactions that reference the output. ``spent_by`` is the earliest of
    them, with null timestamps last and ties broken by the lowest hash. Missing values are null.
    """
    packed_txs = pack_hashes(transactions, "tx_hash", "block_hash")
    heights = pack_hashes(blocks, "block_hash").select("block_hash", "height")
    creating_txs = skew_join(
        packed_txs.withColumnRenamed("tx_hash", "hash"), heights, ["block_hash"], "left"
    )
    tx_times = packed_txs.select(col("tx_hash").alias("txid"), "tx_time")
    input_refs = pack_hashes(
        input_references(vin).dropna(subset=OUTPUT_KEY), "txid", "hash"
    )
    spenders = _get_earliest_claims(skew_join(input_refs, tx_times, ["txid"], "left"))
    outputs = skew_join(pack_hashes(vout, "hash"), creating_txs, ["hash"], "left")
    return outputs.join(spenders, OUTPUT_KEY, "left").select(
        unpack_hash(col("hash")).alias("hash"),
        "n",
        "address",
        "value_btc",
        "tx_time",
        "height",
        coalesce("claims", lit(0)).alias("claims"),
        col("spender.txid").alias("spent_by"),
        col("spender.tx_time").alias("spent_time"),
    )


def _get_earliest_claims(input_refs: DataFrame) -> DataFrame:
    """Count each output's packed references as ``claims`` and unpack the earliest as ``spender``.

    Hex hashes are compared in packed form. Only the earliest is unpacked and compared with the
    non-hex IDs.
    """
    txid = col("txid")
    sort_key = struct(isnull("tx_time").alias("untimed"), "tx_time", txid)
    earliest_hex = F.min(when(is_hex_hash(txid), sort_key))
    earliest_non_hex = F.min(
        when(~is_hex_hash(txid), sort_key.withField("txid", unpack_hash(txid)))
    )
    earliest = least(
        earliest_hex.withField("txid", unpack_hash(earliest_hex.txid)), earliest_non_hex
    )
    return input_refs.groupBy(*OUTPUT_KEY).agg(
        count("*").alias("claims"), earliest.alias("spender")
    )
