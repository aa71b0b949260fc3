"""Replay stored tables through a streaming job to rebuild its output or test the job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.plans.frames import run_concurrently
from ledgerloom.plans.scratch import scratch_path
from ledgerloom.plans.sizing import estimate_num_partitions
from ledgerloom.streaming.arrivals import FileStreamSource
from ledgerloom.streaming.live_table import LiveTable


def replay(
    job: Callable[..., LiveTable], *tables: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Stream all rows of ``tables`` through ``job(*streams, folder=...)`` and return its table.

    Rows are randomly split into ``num_batches`` batches. The job stops after each and resumes from
    its checkpoint for the next. A table with only a ``raw_line`` column is streamed as text files.
    """
    spark = tables[0].sparkSession
    folder = scratch_path(spark, "stream")
    sources = [
        FileStreamSource(f"{folder}/inbox-{index}", _get_schema_ddl(table))
        for index, table in enumerate(tables)
    ]
    table_splits = [
        table.randomSplit([1.0] * num_batches, seed)
        for seed, table in enumerate(tables)
    ]
    live_table = None
    for batch_dfs in zip(*table_splits, strict=True):
        run_concurrently(
            spark, *map(partial, (source.deliver for source in sources), batch_dfs)
        )
        live_table = live_table or job(
            *(source.read(spark) for source in sources), folder=folder
        )
        live_table.run(state_partitions=estimate_num_partitions(*tables))
    return live_table.read()


def _get_schema_ddl(df: DataFrame) -> str | None:
    return None if df.columns == ["raw_line"] else df.schema.toDDL()
