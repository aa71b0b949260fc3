"""Merge raw exports into a stored ledger that ``Tables`` can read like any data directory.

A backfill is applied to each of the four tables in one commit containing only the backfill's rows.
Applying it is idempotent, so a job interrupted between tables can be completed by rerunning it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators import backfill, ledger
from ledgerloom.plans.frames import run_concurrently, union_by_name
from ledgerloom.plans.joins import merge_duplicates
from ledgerloom.sources import exports
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.text import scan_numbered_lines


@dataclass(frozen=True)
class _TableSpec:
    """Consolidation settings for a ledger table, including its name and export layout.

    ``loaded`` returns the table's initial rows, and ``once`` deduplicates them by key.
    """

    table: str
    layout: exports.Layout
    loaded: Callable[[Tables], DataFrame]
    once: Callable[[DataFrame], DataFrame]


_TABLE_SPECS = (
    _TableSpec(
        "ledger_tx",
        exports.TRANSACTIONS,
        lambda t: t.transactions,
        backfill.earliest_listings,
    ),
    _TableSpec(
        "ledger_vout",
        exports.OUTPUTS,
        lambda t: t.vout,
        lambda df: ledger.distinct_outputs(df, "value_btc", "address"),
    ),
    _TableSpec("ledger_vin", exports.INPUTS, lambda t: t.vin, lambda df: df.distinct()),
    _TableSpec(
        "ledger_blocks",
        exports.BLOCKS,
        lambda t: t.blocks,
        lambda df: df.dropDuplicates(["block_hash"]),
    ),
)


def quarantine_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table of rejected backfill lines, with their line numbers and reject reasons."""
    schema = "export string, line_no bigint, raw_line string, reason string"
    return KeyedTable(
        spark, f"{store}/quarantine", schema, ["export", "line_no", "raw_line"]
    )


def consolidate_ledger(
    base_tables: Tables, store: str, transactions: str, vout: str, vin: str, blocks: str
) -> Tables:
    """Upsert the four raw exports at the given paths into the ledger in ``store`` and return it.

    Missing tables are initialized from ``base_tables``, keeping the earliest record of each
    transaction. The last valid line for a transaction, output or block overwrites its stored row,
    and inputs are inserted. All other rows, including those from earlier backfills, are preserved.
    """
    spark = base_tables.spark
    target_tables = Tables(base_tables.spark, store)

    def read_export(spec: _TableSpec, path: str) -> DataFrame:
        return exports.classify_numbered_lines(
            scan_numbered_lines(spark, path), spec.layout
        )

    def upsert_export(spec: _TableSpec, lines: DataFrame) -> None:
        table = target_tables.consolidated(spec.table)
        if not table.exists():
            table.upsert(
                merge_duplicates(spec.loaded(base_tables), table.keys, spec.once)
            )
        keep_last_per_key = partial(backfill.last_lines, keys=table.keys)
        table.upsert(
            merge_duplicates(exports.valid_rows(lines), table.keys, keep_last_per_key)
        )

    # Read all four exports before writing, so an invalid path leaves the ledger unchanged.
    sources = zip(_TABLE_SPECS, (transactions, vout, vin, blocks), strict=True)
    classified = run_concurrently(
        spark, *(partial(read_export, *source) for source in sources)
    )
    updates = list(zip(_TABLE_SPECS, classified, strict=True))
    rejects = union_by_name(
        *(_select_rejected_lines(spec.layout, lines) for spec, lines in updates)
    )
    run_concurrently(
        spark,
        partial(quarantine_table(spark, store).upsert, rejects),
        *(partial(upsert_export, *update) for update in updates),
    )
    return target_tables


def _select_rejected_lines(layout: exports.Layout, lines: DataFrame) -> DataFrame:
    return lines.filter(exports.is_rejected()).select(
        lit(layout.name).alias("export"),
        "line_no",
        "raw_line",
        col("outcome").alias("reason"),
    )
