"""Intermediate results, kept as Parquet in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor and cuts the lineage of iterative jobs. It also tells the
optimizer its true size, so Spark broadcasts it only when it really is small.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, isnotnull, struct

from ledgerloom.plans import files
from ledgerloom.plans.sizing import has_broadcastable_sources

# Paths allocated inside the innermost ``temporary_scratch`` block, if there is one.
_TEMPORARY_PATHS: ContextVar[list[str] | None] = ContextVar(
    "temporary_paths", default=None
)

# Storage path of each DataFrame returned by ``materialize``.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the scratch directory."""
    path = f"{_get_scratch_root(spark)}/ledgerloom-{label}-{uuid.uuid4().hex}"
    if (temp_paths := _TEMPORARY_PATHS.get()) is not None:
        temp_paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch paths that were created inside the block.

    Results may lazily read those paths, so write or collect them inside the block.
    """
    temp_paths: list[str] = []
    token = _TEMPORARY_PATHS.set(temp_paths)
    try:
        yield
    finally:
        _TEMPORARY_PATHS.reset(token)
        for path in temp_paths:
            _delete_path(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each action's shuffle files as soon as it completes.

    Otherwise they remain until the next garbage collection and accumulate across steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Eagerly write ``df`` to the scratch directory and read it back, using ``spark`` if given."""
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, compression=compression)
    materialized = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    return materialized


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized, observation.get["rows"]


def release(*dfs: DataFrame) -> None:
    """Delete the files behind DataFrames returned by ``materialize``; ignore any others.

    Call this only once nothing reads them any more.
    """
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            _delete_path(df.sparkSession, path)


def prepare_shuffle_reuse(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add an optimizer barrier so that branches of one plan reuse the shuffles of ``df``.

    Spark reuses a shuffle only between identical plans, and per-branch predicate pushdown and
    column pruning would make them differ. A generator blocks both optimizations.

    ``keys``, which must not be null, bypass the generator so that partitioning is preserved.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    for key in keys:
        df = df.filter(isnotnull(key))
    return df.select(*keys, inline(array(payload)))


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse across actions, unless it is cheap to recompute."""
    if df in _MATERIALIZED_PATHS:
        return df
    return (
        prepare_shuffle_reuse(df) if has_broadcastable_sources(df) else materialize(df)
    )


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the scratch directory for local-mode sessions; Python removes it on exit."""
    return tempfile.TemporaryDirectory(prefix="ledgerloom-", ignore_cleanup_errors=True)
