"""Match two streams by key without a stream-stream join.

A stream-stream join stores every row for a key and joins them in a single task. A streaming
aggregation stores one row per key and partially aggregates before the shuffle, but emits only the
updated state. Unioning that state with the micro-batch's events exposes the batch's delta.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, struct

from ledgerloom.plans.frames import union_by_name


@dataclass(frozen=True)
class RunningState:
    """Named per-key aggregates over an event stream. The aggregates must ignore all-null rows."""

    keys: Sequence[str]
    aggregates: Mapping[str, Column]

    def track(self, events: DataFrame) -> DataFrame:
        """Union events with their totals. Write in update mode and pass batches to ``changes``."""
        return union_by_name(
            events, events.groupBy(*self.keys).agg(self._summary().alias("total"))
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return cumulative (``total``) and batch (``new``) aggregates for each updated key."""
        total = any_value("total", ignoreNulls=True)
        return batch_df.groupBy(*self.keys).agg(
            total.alias("total"), self._summary().alias("new")
        )

    def _summary(self) -> Column:
        return struct(*(column.alias(name) for name, column in self.aggregates.items()))
