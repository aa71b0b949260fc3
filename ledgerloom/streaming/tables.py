"""Streaming jobs. Each stores its output table and checkpoint under ``folder``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from ledgerloom.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, multiply_amount, total
from ledgerloom.functions.dates import day_count_sketch, utc_day, within_days
from ledgerloom.operators import activity, donors, ledger
from ledgerloom.operators.ledger import OUTPUT_KEY
from ledgerloom.operators.series import join_as_of
from ledgerloom.plans.buckets import BucketedTable
from ledgerloom.plans.frames import union_by_name
from ledgerloom.plans.joins import skew_join, prefilter_join
from ledgerloom.plans.scratch import (
    materialize,
    materialize_if_expensive,
    temporary_scratch,
)
from ledgerloom.sources.exports import (
    OUTPUTS,
    TRANSACTIONS,
    classify_lines,
    rejected_lines,
    valid_rows,
)
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import OUTPUT_SCHEMA
from ledgerloom.streaming.live_table import LiveTable
from ledgerloom.streaming.running_state import RunningState


def monthly_activity(
    lines: DataFrame,
    folder: str,
    start: str = activity.FIRST_MONTH,
    end: str = activity.LAST_MONTH,
) -> LiveTable:
    """Count valid transaction export lines per UTC month, including duplicates."""
    counts = activity.monthly_activity(
        valid_rows(classify_lines(lines, TRANSACTIONS)), start, end
    )
    return _upsert_aggregate(counts, ["month"], folder)


def weekly_activity(
    transactions: DataFrame, folder: str, window_days: int = 7
) -> LiveTable:
    """Count distinct ``(tx_hash, tx_time)`` pairs in windows of whole UTC days, sliding daily."""
    schema = "start_date date, end_date date, number_transactions bigint"
    table = _create_keyed_table(transactions, folder, schema, ["start_date"])
    # Spark's window() returns timestamps, whose dates would depend on the session time zone.
    window_starts = array(
        *(date_sub(utc_day("tx_time"), offset) for offset in range(window_days))
    )
    derived_columns = {"end_date": date_add("start_date", window_days - 1)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = batch_df.select(explode(window_starts).alias("start_date")).groupBy(
            "start_date"
        )
        counts = windows.agg(count("*").alias("number_transactions"))
        table.add(counts, batch_id, "number_transactions", derived_columns)

    tx_times = transactions.filter(within_days("tx_time")).select("tx_hash", "tx_time")
    return _build_deduplicated_live_table(tx_times, table, write_batch, folder)


def daily_block_stats(blocks: DataFrame, folder: str) -> LiveTable:
    """Maintain the distinct block count and the total and mean difficulty per UTC day."""
    schema = activity.daily_block_stats(blocks).schema.toNullable().toDDL()
    table = _create_keyed_table(blocks, folder, schema, ["date"])
    derived_columns = {
        "average_difficulty": col("combined_difficulty") / col("number_blocks")
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            activity.daily_block_stats(batch_df),
            batch_id,
            "number_blocks",
            derived_columns,
        )

    return _build_deduplicated_live_table(blocks, table, write_batch, folder)


def load_outputs(lines: DataFrame, folder: str) -> LiveTable:
    """Load deduplicated outputs from the export. Rejected lines go to ``folder/quarantine``."""
    classified = classify_lines(lines, OUTPUTS)
    outputs = valid_rows(classified)
    table = _create_keyed_table(lines, folder, OUTPUT_SCHEMA, outputs.columns)
    live_table = _build_deduplicated_live_table(outputs, table, table.append, folder)
    quarantine_writer = rejected_lines(classified).writeStream.format("parquet")
    quarantine_writer = quarantine_writer.options(
        path=f"{folder}/quarantine",
        checkpointLocation=f"{folder}/quarantine-checkpoint",
    )
    return LiveTable(table.spark, [*live_table.writers, quarantine_writer], table.read)


def daily_volume(transactions: DataFrame, vout: DataFrame, folder: str) -> LiveTable:
    """Maintain the count and total value of outputs joined to transactions by hash, per UTC day.

    Outputs without a value and transactions without a valid timestamp are excluded. The state for
    each hash holds its output count and sum, and a ``day_count_sketch`` of its transaction rows.
    """
    epoch_day = unix_date(utc_day("tx_time"))
    events = union_by_name(
        transactions.filter(within_days("tx_time")).select(
            col("tx_hash").alias("hash"), epoch_day.alias("day")
        ),
        ledger.filter_outputs_with_value(vout).select("hash", "value_btc"),
    )
    state = RunningState(
        ["hash"],
        {
            "days": day_count_sketch("day"),
            "outputs": count("value_btc"),
            "btc": total("value_btc"),
        },
    )
    table = _create_keyed_table(
        vout, folder, f"date date, outputs bigint, volume_btc {TOTAL_TYPE}", ["date"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_new_pairs_by_day(state.changes(batch_df)), batch_id, "outputs")

    return _build_live_table(state.track(events), table, write_batch, folder)


def unspent_balances(vout: DataFrame, vin: DataFrame, folder: str) -> LiveTable:
    """Maintain the UTXO count and balance per address. A spend may arrive before its output."""
    events = union_by_name(
        ledger.filter_outputs_with_address(vout),
        ledger.non_coinbase_inputs(vin).select(*OUTPUT_KEY, lit(1).alias("spend")),
    )
    state = RunningState(
        OUTPUT_KEY,
        {
            "arrivals": count("address"),
            "spends": count("spend"),
            "address": F.max("address"),
            "value_btc": F.max("value_btc"),
        },
    )
    schema = f"address string, unspent_outputs bigint, balance_btc {TOTAL_TYPE}"
    table = _create_keyed_table(vout, folder, schema, ["address"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            _compute_balance_deltas(state.changes(batch_df)),
            batch_id,
            "unspent_outputs",
        )

    return _build_live_table(state.track(events), table, write_batch, folder)


def donor_totals(
    vin: DataFrame, folder: str, stored_vout: DataFrame, target: str
) -> LiveTable:
    """Incrementally maintain ``operators.donors.donor_totals`` over all inputs received.

    The totals are additive, so each batch adds its partial sums and no other state is needed. The
    stored outputs are bucketed when the job is built, and each batch reads only matching buckets.
    """
    outputs = BucketedTable.store(stored_vout, "hash")
    target_hashes = donors.outputs_to_address(stored_vout, target).select("hash")
    target_outputs = BucketedTable.store(materialize(target_hashes), "hash")
    table = _create_keyed_table(
        vin,
        folder,
        f"address string, pairings bigint, total_btc {TOTAL_TYPE}",
        ["address"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = _rebind_to_table_session(batch_df, table)
        inputs = materialize(
            donors.funding_inputs(target_outputs.near(batch_df, "txid"), batch_df)
        )
        table.add(
            donors.total_by_address(inputs, outputs.near(inputs, "hash")),
            batch_id,
            "pairings",
        )

    return _build_live_table(vin, table, write_batch, folder)


def donation_alerts(
    vout: DataFrame,
    folder: str,
    watched: DataFrame,
    stored_transactions: DataFrame,
    prices: DataFrame,
    min_btc: int = 1,
) -> LiveTable:
    """Emit one alert, with its date and USD value, per large output to a ``watched`` address.

    A watchlist of up to two million addresses prefilters outputs before they enter the state store.
    The stored transactions are bucketed once, and each batch reads only matching buckets.
    """
    large_outputs = ledger.filter_outputs_with_address(vout).filter(
        col("value_btc") >= min_btc
    )
    large_outputs, watched = prefilter_join(
        large_outputs, watched.select("address").distinct(), ["address"]
    )
    tx_times = BucketedTable.store(
        stored_transactions.select("tx_hash", "tx_time"), "tx_hash"
    )
    schema = f"hash string, n int, address string, value_btc {AMOUNT_TYPE}, date date, value_usd double"
    table = _create_keyed_table(vout, folder, schema, OUTPUT_KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = skew_join(
            _rebind_to_table_session(batch_df, table), watched, ["address"]
        )
        alerts = materialize_if_expensive(alerts.withColumn("txid", col("hash")))
        alerts_with_time = ledger.with_tx_time_for_subset(
            alerts, tx_times.near(alerts, "txid"), "left"
        )
        alerts_with_price = join_as_of(
            alerts_with_time.withColumn("date", utc_day("tx_time")), prices, "value_usd"
        )
        value_usd = col("value_btc").cast("double") * col("value_usd")
        table.append(alerts_with_price.withColumn("value_usd", value_usd), batch_id)

    return _build_deduplicated_live_table(large_outputs, table, write_batch, folder)


def _new_pairs_by_day(changes: DataFrame) -> DataFrame:
    """Aggregate a micro-batch's new transaction-output pairs by day.

    The join delta pairs all transaction rows with new outputs, and new transaction rows with
    outputs from earlier batches.
    """

    def build_join_delta(
        days_col: str, output_count: Column, total_btc: Column
    ) -> Column:
        return struct(
            col(days_col),
            output_count.alias("outputs"),
            total_btc.cast(TOTAL_TYPE).alias("btc"),
        )

    join_deltas = array(
        build_join_delta("total.days", col("new.outputs"), col("new.btc")),
        build_join_delta(
            "new.days", _previous_value("outputs"), _previous_value("btc")
        ),
    )
    return (
        changes.select(inline(join_deltas))
        .filter(col("outputs") > 0)
        .select("outputs", "btc", inline("days").alias("day", "listings"))
        .filter(isnotnull("day"))
        .groupBy(date_from_unix_date("day").alias("date"))
        .agg(
            F.sum(col("outputs") * col("listings")).alias("outputs"),
            total(multiply_amount("btc", "listings")).alias("volume_btc"),
        )
    )


def _compute_balance_deltas(changes: DataFrame) -> DataFrame:
    """Compute a micro-batch's net change in UTXO count and balance per address."""
    is_unspent = (col("total.arrivals") > 0) & (col("total.spends") == 0)
    was_unspent = (_previous_value("arrivals") > 0) & (_previous_value("spends") == 0)
    sign = when(is_unspent, 1).otherwise(-1)
    return (
        changes.filter(is_unspent != was_unspent)
        .groupBy("total.address")
        .agg(
            F.sum(sign).alias("unspent_outputs"),
            total(sign * col("total.value_btc")).alias("balance_btc"),
        )
    )


def _previous_value(aggregate_name: str) -> Column:
    """Return the pre-batch value of a count or sum from ``RunningState.changes``."""
    return col("total")[aggregate_name] - col("new")[aggregate_name]


def _create_keyed_table(
    stream: DataFrame, folder: str, schema: str, keys: list[str]
) -> KeyedTable:
    return KeyedTable(stream.sparkSession, f"{folder}/table", schema, keys)


def _upsert_aggregate(
    aggregate_df: DataFrame, keys: list[str], folder: str
) -> LiveTable:
    """Persist a streaming aggregation by upserting the groups updated in each micro-batch."""
    table = _create_keyed_table(
        aggregate_df, folder, aggregate_df.schema.toNullable().toDDL(), keys
    )
    return _build_live_table(aggregate_df, table, table.upsert, folder)


def _rebind_to_table_session(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Rebind a batch to the table's session, as the streaming session lacks skew join handling."""
    return materialize(batch_df, table.spark)


def _build_deduplicated_live_table(
    stream: DataFrame,
    table: KeyedTable,
    write_fn: Callable[[DataFrame, int], None],
    folder: str,
) -> LiveTable:
    """Pass each distinct row to ``write_fn`` once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, counting occurrences combines duplicates before the shuffle.
    """
    state = RunningState(stream.columns, {"arrivals": count("arrival")})

    def write_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        write_fn(
            state.changes(batch_df)
            .filter(_previous_value("arrivals") == 0)
            .select(*stream.columns),
            batch_id,
        )

    tracked_stream = state.track(stream.withColumn("arrival", lit(1)))
    return _build_live_table(tracked_stream, table, write_new_rows, folder)


def _build_live_table(
    stream: DataFrame,
    table: KeyedTable,
    write_fn: Callable[[DataFrame, int], None],
    folder: str,
) -> LiveTable:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(table.spark):
            write_fn(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    checkpointed_writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    return LiveTable(table.spark, [checkpointed_writer], table.read)
