"""Test the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerloom.plans import scratch
from ledgerloom.plans.frames import run_concurrently


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_results_are_materialized_in_configured_checkpoint_dir(spark):
    materialized_df, row_count = scratch.materialize_counted(spark.range(5))
    assert row_count == materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_session_without_checkpoint_dir("yarn"), "table")


def test_local_mode_falls_back_to_temp_dir():
    path = scratch.scratch_path(
        mock_session_without_checkpoint_dir("local[2]"), "table"
    )
    assert path.startswith("file:")


def test_temporary_scratch_removes_only_tables_created_in_its_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = scratch.materialize(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.temporary_scratch(spark):
        scratch.materialize(spark.range(3))
        run_concurrently(spark, lambda: scratch.materialize(spark.range(4)))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths and existing_df.count() == 2


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    spark.range(3).write.parquet(f"{tmp_path}/source")
    source_df = spark.read.parquet(f"{tmp_path}/source")
    initial_paths = set(checkpoint_dir.iterdir())
    scratch.release(source_df, scratch.materialize(source_df))
    assert set(checkpoint_dir.iterdir()) == initial_paths and source_df.count() == 3


def test_materialize_if_expensive_writes_only_for_large_sources(spark, large_scale):
    assert not scratch.materialize_if_expensive(spark.range(5)).inputFiles()
    assert scratch.materialize_if_expensive(large_scale.range(5)).inputFiles()
