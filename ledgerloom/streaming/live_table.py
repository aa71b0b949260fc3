"""Run the streaming queries that maintain a table."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Without watermarks, state grows with the ledger. RocksDB stores it off-heap and checkpoints only
# each batch's changelog. Values set explicitly on the session take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by streaming writers and queried with ``read()``.

    The writers resume from their checkpoints, so they can be stopped and restarted at any time.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` or with ``availableNow`` if it is unset.

        The number of state partitions cannot change after the first start. It defaults to the
        session's number of shuffle partitions.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _QUERY_START_LOCK:
            conf = self.spark.conf
            settings = {
                key: conf.get(key, default) for key, default in STATE_DEFAULTS.items()
            }
            if state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(state_partitions)
            with _temporary_settings(self.spark, settings):
                return [writer.trigger(**trigger).start() for writer in self.writers]

    def run(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> None:
        """Start the queries and await termination. If one fails, stop the others and re-raise."""
        active_queries = self.start(interval, state_partitions)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
