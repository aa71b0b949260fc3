"""A versioned Parquet table with atomic, crash-safe upserts.

Each version is a new directory containing either a full snapshot or only new and changed rows. It
is committed once Spark writes its ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted,
so readers see either the old or the new version, even on object stores. Concurrent writers are
not supported.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct
from pyspark.sql.types import StructType

from ledgerloom.functions.hashes import HASH_COMPRESSION
from ledgerloom.plans import files
from ledgerloom.plans.frames import create_literal_df, union_by_name
from ledgerloom.plans.joins import prefilter_join, anti_join
from ledgerloom.plans.scratch import materialize

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_APPENDED = "appended"
_KEY_METADATA = {"key": True}


@dataclass(frozen=True)
class _Commit:
    version: int
    kind: str
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null key.

    A full snapshot is written every ``snapshot_every`` versions to limit read amplification.

    Set ``bulk`` for infrequent, large upserts. It enables stronger compression and makes reads
    prefilter the rows that later versions may replace, so the remaining rows avoid a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    snapshot_every: int = 16
    bulk: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored schema and key columns."""
        commits = _get_active_commits(cls(spark, path, schema="", keys=[])._commits())
        if not commits:
            raise FileNotFoundError(f"{path} holds no keyed table")
        stored_schema = spark.read.parquet(files.escape_glob(commits[0].folder)).schema
        keys = [
            field.name for field in stored_schema if field.metadata == _KEY_METADATA
        ]
        return cls(spark, path, stored_schema.toDDL(), keys)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits())

    def read(self) -> DataFrame:
        """Read the latest version (empty if none exists). Later writes do not affect the result."""
        return self._read(_get_active_commits(self._commits()))

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key), deleting the keys of rows that match ``delete_where``.

        Streaming jobs pass their batch ID as ``version``. Rewriting the latest version is
        idempotent, so a batch replayed after a restart is applied only once.
        """
        version, base_commits = self._next(version)
        self._commit(rows, version, base_commits, delete_where)

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows without reading or rewriting existing data.

        Their keys must never have been present in the table.
        """
        self._write(rows.to(StructType.fromDDL(self.schema)), version, _APPENDED)

    def add(
        self,
        increments: DataFrame,
        version: int | None,
        count_column: str,
        derived_cols: dict[str, Column] | None = None,
    ) -> None:
        """Add ``increments`` to each key's stored totals, deleting keys whose count reaches zero.

        Totals are read from the version before ``version``, so replays are idempotent.
        ``derived_cols``, such as means, are computed from the updated totals.
        """
        version, base_commits = self._next(version)
        derived_cols = derived_cols or {}
        existing_df, increments = prefilter_join(
            self._read(base_commits), increments, self.keys
        )
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in existing_df.schema
            if field.name not in [*self.keys, *derived_cols]
        ]
        totals = (
            union_by_name(existing_df, increments.withColumn("_changed", lit(True)))
            .groupBy(*self.keys)
            .agg(*sum_exprs, bool_or("_changed").alias("_changed"))
            .filter("_changed")
            .withColumns(derived_cols)
        )
        self._commit(totals, version, base_commits, col(count_column) == 0)

    def superseded(self) -> list[str]:
        """List committed directories the latest version does not need, for retention cleanup."""
        commits = self._commits(snapshots=None)
        active_commits = _get_active_commits(commits)
        return [commit.folder for commit in commits if commit not in active_commits]

    def _commits(self, snapshots: int | None = 2) -> list[_Commit]:
        """List commits in version order, going back ``snapshots`` snapshots (all if ``None``).

        A replay may need the last two snapshots.
        """
        commits, snapshot_versions = [], set()
        for folder in reversed(
            files.glob(self.spark, f"{files.escape_glob(self.path)}/v[0-9]*-*-*")
        ):
            if len(snapshot_versions) == snapshots:
                break
            if files.glob(
                self.spark, f"{files.escape_glob(folder)}/{files.SUCCESS_MARKER}"
            ):
                version, kind, _ = folder.rsplit("/v", 1)[1].split("-")
                commits.append(_Commit(int(version), kind, folder))
                snapshot_versions |= {version} if kind == _SNAPSHOT else set()
        return commits[::-1]

    def _next(self, version: int | None) -> tuple[int, list[_Commit]]:
        """Return the version to write and the commits that make up the previous version."""
        commits = self._commits()
        latest = commits[-1].version if commits else -1
        if version is None:
            version = latest + 1
        if version < latest:
            raise ValueError(
                f"cannot write version {version}: {self.path} is already at {latest}"
            )
        return version, _get_active_commits(
            [commit for commit in commits if commit.version < version]
        )

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        base_commits: list[_Commit],
        delete_where: Column | None,
    ) -> None:
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_cols = {"_version": lit(version), "_deleted": is_deleted}
        changes = rows.withColumns(metadata_cols).to(self._change_schema())
        if not base_commits:
            kind, df = _SNAPSHOT, _drop_deleted_rows(changes)
        elif len(base_commits) >= self.snapshot_every:
            kind = _SNAPSHOT
            df = self._apply(self._read(base_commits), materialize(changes))
        else:
            kind, df = _CHANGES, changes
        self._write(df, version, kind)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        for key in self.keys:
            df = df.withMetadata(key, _KEY_METADATA)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(
            f"{self.path}/v{version:012d}-{kind}-{uuid.uuid4().hex}",
            compression=HASH_COMPRESSION if self.bulk else None,
        )

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_literal_df(self.spark, [], self.schema)
        base_paths = [
            files.escape_glob(commit.folder)
            for commit in commits
            if commit.kind != _CHANGES
        ]
        change_paths = [
            files.escape_glob(commit.folder)
            for commit in commits
            if commit.kind == _CHANGES
        ]
        rows = self.spark.read.schema(self.schema).parquet(*base_paths)
        if not change_paths:
            return rows
        changes = self.spark.read.schema(self._change_schema()).parquet(*change_paths)
        if len(change_paths) > 1:
            latest_change = max_by(struct(*changes.columns), "_version").alias("newest")
            changes = changes.groupBy(*self.keys).agg(latest_change).select("newest.*")
        return self._apply(rows, changes)

    def _apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        if self.bulk:
            unchanged_df = anti_join(rows, changes, self.keys)
        else:
            unchanged_df = rows.join(changes, self.keys, "left_anti")
        return union_by_name(unchanged_df, _drop_deleted_rows(changes)).select(
            *rows.columns
        )

    def _change_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, _version bigint, _deleted boolean")


def _drop_deleted_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("_deleted")).drop("_version", "_deleted")


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the latest snapshot and all later commits, deduplicated by version."""
    active_commits: list[_Commit] = []
    for commit in {commit.version: commit for commit in commits}.values():
        active_commits = (
            [commit] if commit.kind == _SNAPSHOT else [*active_commits, commit]
        )
    return active_commits
