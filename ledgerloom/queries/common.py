"""Shared query helpers: the default target address, export unpacking and daily features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.activity import daily_features
from ledgerloom.plans.frames import run_concurrently
from ledgerloom.plans.scratch import scratch_path
from ledgerloom.sources.exports import Layout
from ledgerloom.sources.tables import Tables
from ledgerloom.sources.text import write_lines

# Default recipient address for the donation queries.
TARGET_ADDRESS = "{1GiveQ7mPvK4tR9sWb2YhNc5LgE8uZfX3d}"


def unpack_exports(
    spark: SparkSession, data_dir: str, *layouts: Layout, in_order: bool = False
) -> list[str]:
    """Restore archived exports to the text files that the jobs read, and return their paths.

    The header, if any, is always written first. Other lines are sorted only if ``in_order`` is set.
    """
    tables = Tables(spark, data_dir)
    paths = [scratch_path(spark, layout.name) for layout in layouts]
    sort_modes = (
        "first" if layout.starts_with_header else "none" for layout in layouts
    )
    write_tasks = (
        partial(
            write_lines,
            tables.lines(layout.name),
            path,
            "all" if in_order else sort_mode,
        )
        for layout, path, sort_mode in zip(layouts, paths, sort_modes, strict=True)
    )
    run_concurrently(spark, *write_tasks)
    return paths


def build_ledger_features(tables: Tables) -> DataFrame:
    """Build the daily features from the ledger tables."""
    return daily_features(tables.transactions, tables.blocks, tables.vout)
