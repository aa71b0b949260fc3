"""Test KeyedTable upserts, replays and interrupted writes."""

import random

import pytest
from pyspark.sql.functions import col

from ledgerloom.plans.frames import create_literal_df
from ledgerloom.sources.keyed_table import KeyedTable

SCHEMA = "key string, amount bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "a [table]"), SCHEMA, ["key"], snapshot_every=3
    )


def rows(table, **amounts):
    return create_literal_df(table.spark, amounts.items(), SCHEMA)


def read_sorted_rows(table):
    return sorted(table.read().collect())


def test_upserts_and_deletes_match_reference_dict_across_snapshots(table):
    assert not table.exists() and read_sorted_rows(table) == []
    rng, expected = random.Random(0), {}
    for _ in range(8):
        changes = {key: rng.randrange(3) for key in rng.sample("abcdef", 3)}
        table.upsert(rows(table, **changes), delete_where=col("amount") == 0)
        expected = {
            key: amount for key, amount in {**expected, **changes}.items() if amount
        }
        assert read_sorted_rows(table) == sorted(expected.items())
    assert len(table.superseded()) == 6


def test_add_is_idempotent_for_replayed_versions(table):
    for version in range(5):
        for _ in range(2):
            table.add(rows(table, a=1, b=1 if version < 4 else -4), version, "amount")
    assert read_sorted_rows(table) == [("a", 5)]


def test_upsert_rejects_older_version(table):
    table.upsert(rows(table, a=1), version=5)
    with pytest.raises(ValueError, match="already at 5"):
        table.upsert(rows(table, a=2), version=0)


def test_write_without_success_marker_is_ignored(table, tmp_path):
    table.upsert(rows(table, a=1))
    table.upsert(rows(table, a=2, b=2))
    [success_marker] = tmp_path.glob("*/*changes*/_SUCCESS")
    success_marker.unlink()
    assert read_sorted_rows(table) == [("a", 1)]
    table.upsert(rows(table, a=2, b=2))
    assert read_sorted_rows(table) == [("a", 2), ("b", 2)]


def test_read_is_isolated_from_later_writes(table):
    table.upsert(rows(table, a=1))
    snapshot_df = table.read()
    table.upsert(rows(table, a=2))
    assert snapshot_df.collect() == [("a", 1)]


def test_append_is_idempotent_and_never_compacts(table, tmp_path):
    for version, key in [*enumerate("abcde"), (4, "e")]:
        table.append(rows(table, **{key: version}), version)
    assert read_sorted_rows(KeyedTable.open(table.spark, table.path)) == [
        *zip("abcde", range(5))
    ]
    assert not list(tmp_path.glob("*/*snapshot*"))
